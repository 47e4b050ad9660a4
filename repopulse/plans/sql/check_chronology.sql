-- Pull requests closed or merged before they were created.
select repo_full_name as repo_id, cast(pr_number as integer) as pr_number, created_at, closed_at, merged_at
from raw_pull_requests
where pr_number is not null
  and (coalesce(closed_at < created_at, false) or coalesce(merged_at < created_at, false))
