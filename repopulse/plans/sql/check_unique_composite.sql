-- Repeated per-repository numbers of pull requests and issues.
select 'stg_pull_requests' as table_name, repo_full_name, pr_number::bigint as number, count(*)::bigint as n
from raw_pull_requests
where pr_number is not null and repo_full_name is not null
group by repo_full_name, pr_number having count(*) > 1
union all
select 'stg_issues', repo_full_name, issue_number::bigint, count(*)::bigint
from raw_issues
where issue_number is not null and repo_full_name is not null
  and not coalesce(lower(is_pull_request) in ('true', 't', '1', 'yes', 'y'), false)
group by repo_full_name, issue_number having count(*) > 1
