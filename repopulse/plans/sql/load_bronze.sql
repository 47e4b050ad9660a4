-- The daily ingest job replayed over runs 0..41: mode and stored rows per table.
with runs as (select unnest(range(0, 42))::integer as run),
raw_repositories_seen as (select *, case when split_part(regexp_replace(split_part(source_file, '/', -1), '\.csv$', ''), '_', -1) = 'history' then 0 else greatest(date_diff('day', date '2026-01-01', try_cast(split_part(regexp_replace(split_part(source_file, '/', -1), '\.csv$', ''), '_', -1) as date)) + 1, 1) end as seen_by from raw_repositories),
raw_repositories_start as (select min(seen_by) as first_run from raw_repositories_seen),
raw_commits_seen as (select *, case when split_part(regexp_replace(split_part(source_file, '/', -1), '\.csv$', ''), '_', -1) = 'history' then 0 else greatest(date_diff('day', date '2026-01-01', try_cast(split_part(regexp_replace(split_part(source_file, '/', -1), '\.csv$', ''), '_', -1) as date)) + 1, 1) end as seen_by from raw_commits),
raw_commits_start as (select min(seen_by) as first_run from raw_commits_seen),
raw_commits_first as (select sha, min(seen_by) as first_run from raw_commits_seen where sha is not null group by sha),
raw_commits_kept as (select s.seen_by from raw_commits_seen s join raw_commits_first f on s.sha = f.sha and s.seen_by = f.first_run),
raw_pull_requests_seen as (select *, case when split_part(regexp_replace(split_part(source_file, '/', -1), '\.csv$', ''), '_', -1) = 'history' then 0 else greatest(date_diff('day', date '2026-01-01', try_cast(split_part(regexp_replace(split_part(source_file, '/', -1), '\.csv$', ''), '_', -1) as date)) + 1, 1) end as seen_by from raw_pull_requests),
raw_pull_requests_start as (select min(seen_by) as first_run from raw_pull_requests_seen),
raw_pull_requests_first as (select repo_full_name, pr_number, min(seen_by) as first_run from raw_pull_requests_seen where repo_full_name is not null and pr_number is not null group by repo_full_name, pr_number),
raw_pull_requests_kept as (select s.seen_by from raw_pull_requests_seen s join raw_pull_requests_first f on s.repo_full_name = f.repo_full_name and s.pr_number = f.pr_number and s.seen_by = f.first_run),
raw_issues_seen as (select *, case when split_part(regexp_replace(split_part(source_file, '/', -1), '\.csv$', ''), '_', -1) = 'history' then 0 else greatest(date_diff('day', date '2026-01-01', try_cast(split_part(regexp_replace(split_part(source_file, '/', -1), '\.csv$', ''), '_', -1) as date)) + 1, 1) end as seen_by from raw_issues),
raw_issues_start as (select min(seen_by) as first_run from raw_issues_seen),
raw_issues_first as (select repo_full_name, issue_number, min(seen_by) as first_run from raw_issues_seen where repo_full_name is not null and issue_number is not null group by repo_full_name, issue_number),
raw_issues_kept as (select s.seen_by from raw_issues_seen s join raw_issues_first f on s.repo_full_name = f.repo_full_name and s.issue_number = f.issue_number and s.seen_by = f.first_run)
select r.run, 'raw_repositories' as table_name,
    case when st.first_run is null or r.run < st.first_run then 'SKIP'
         when r.run = st.first_run then 'CREATE' else 'REPLACE' end as mode,
    case when st.first_run is null or r.run < st.first_run then 0 else (select count(*) from raw_repositories_seen s where s.seen_by <= r.run) end::bigint as row_count
from runs r cross join raw_repositories_start st
union all
select r.run, 'raw_commits' as table_name,
    case when st.first_run is null or r.run < st.first_run then 'SKIP'
         when r.run = st.first_run then 'CREATE' else 'APPEND' end as mode,
    case when st.first_run is null or r.run < st.first_run then 0 else (select count(*) from raw_commits_kept k where k.seen_by <= r.run) + coalesce((select sum(r.run - s.seen_by + 1) from raw_commits_seen s where (sha is null) and s.seen_by <= r.run), 0) end::bigint as row_count
from runs r cross join raw_commits_start st
union all
select r.run, 'raw_pull_requests' as table_name,
    case when st.first_run is null or r.run < st.first_run then 'SKIP'
         when r.run = st.first_run then 'CREATE' else 'APPEND' end as mode,
    case when st.first_run is null or r.run < st.first_run then 0 else (select count(*) from raw_pull_requests_kept k where k.seen_by <= r.run) + coalesce((select sum(r.run - s.seen_by + 1) from raw_pull_requests_seen s where (repo_full_name is null or pr_number is null) and s.seen_by <= r.run), 0) end::bigint as row_count
from runs r cross join raw_pull_requests_start st
union all
select r.run, 'raw_issues' as table_name,
    case when st.first_run is null or r.run < st.first_run then 'SKIP'
         when r.run = st.first_run then 'CREATE' else 'APPEND' end as mode,
    case when st.first_run is null or r.run < st.first_run then 0 else (select count(*) from raw_issues_kept k where k.seen_by <= r.run) + coalesce((select sum(r.run - s.seen_by + 1) from raw_issues_seen s where (repo_full_name is null or issue_number is null) and s.seen_by <= r.run), 0) end::bigint as row_count
from runs r cross join raw_issues_start st
