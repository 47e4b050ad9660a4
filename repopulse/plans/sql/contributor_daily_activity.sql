-- Per login and day: commits, pull requests opened and repositories touched.
with stacked as (
    select coalesce(author_login, 'Unknown') as login, cast(author_date as date) as activity_date,
           repo_full_name as repo, true as is_commit
    from raw_commits where sha is not null
    union all
    select user_login, cast(created_at as date), repo_full_name, false
    from raw_pull_requests where pr_number is not null
)
select login, activity_date,
    count(*) filter (where is_commit)::bigint as commits,
    count(*) filter (where not is_commit)::bigint as prs_opened,
    count(distinct repo)::bigint as repositories
from stacked
where login is not null and login <> 'Unknown' and activity_date is not null
group by login, activity_date
