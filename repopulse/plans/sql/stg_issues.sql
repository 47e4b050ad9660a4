-- Silver issues: numbered issues that are not pull requests.
select
    cast(issue_number as integer) as issue_number,
    title,
    state,
    created_at,
    updated_at,
    closed_at,
    false as is_pull_request,
    (24 * (cast(closed_at as date) - cast(created_at as date)) + hour(closed_at) - hour(created_at))::bigint
        as time_to_close_hours
from raw_issues
where issue_number is not null
  and not coalesce(lower(is_pull_request) in ('true', 't', '1', 'yes', 'y'), false)
