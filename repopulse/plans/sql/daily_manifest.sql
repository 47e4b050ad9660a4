-- Landed rows and files per entity and batch.
with landed as (
    select 'repositories' as entity, source_file from raw_repositories
    union all
    select 'commits' as entity, source_file from raw_commits
    union all
    select 'pull_requests' as entity, source_file from raw_pull_requests
    union all
    select 'issues' as entity, source_file from raw_issues
),
batched as (
    select entity, source_file,
        split_part(regexp_replace(split_part(source_file, '/', -1), '\.csv$', ''), '_', -1) as batch
    from landed
),
spine as (
    select 'history' as batch
    union all
    select strftime(unnest(generate_series(date '2026-01-01', date '2026-02-10', interval 1 day)), '%Y-%m-%d')
),
entities as (select distinct entity from (values ('repositories'), ('commits'), ('pull_requests'), ('issues')) v(entity))
select e.entity, s.batch, count(b.batch)::bigint as rows, count(distinct b.source_file)::bigint as files
from entities e cross join spine s
left join batched b on b.entity = e.entity and b.batch = s.batch
group by e.entity, s.batch
