-- Contributor dimension from commit and pull-request authorship.
with stacked as (
    select coalesce(author_login, 'Unknown') as login, repo_full_name as repo, author_date as ts
    from raw_commits where sha is not null
    union all
    select user_login, repo_full_name, created_at
    from raw_pull_requests where pr_number is not null
)
select
    login as contributor_id,
    login,
    min(ts) as first_contribution_at,
    count(distinct repo)::bigint as repos_contributed_to,
    count(*)::bigint as total_activities
from stacked
where login is not null and login <> 'Unknown'
group by login
