-- Silver pull requests: state from close time, merge flag, hours to close.
select
    cast(pr_number as integer) as pr_number,
    created_at,
    merged_at,
    closed_at,
    case when closed_at is not null then 'closed' else 'open' end as pr_state,
    merged_at is not null as is_merged,
    draft as is_draft,
    case
        when merged_at is not null
            then 24 * (cast(merged_at as date) - cast(created_at as date)) + hour(merged_at) - hour(created_at)
        when closed_at is not null
            then 24 * (cast(closed_at as date) - cast(created_at as date)) + hour(closed_at) - hour(created_at)
    end::bigint as time_to_close_hours,
    user_login,
    repo_full_name
from raw_pull_requests
where pr_number is not null
