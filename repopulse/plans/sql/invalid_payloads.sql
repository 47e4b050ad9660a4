-- Payloads that are not one valid JSON object.
select payload_id, endpoint, repo_full_name, fetched_at, length(payload)::bigint as length
from api_payloads
where not coalesce(case when json_valid(payload) then json_type(payload) = 'OBJECT' else false end, false)
