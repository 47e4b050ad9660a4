-- Issue payloads flattened into the landing columns.
select
    payload_id,
    repo_full_name,
    (payload->'$.number')::bigint as issue_number,
    coalesce(substring(payload->>'$.title', 1, 300), '') as title,
    payload->>'$.state' as state,
    coalesce(payload->>'$.user.login', 'unknown') as user_login,
    payload->>'$.created_at' as created_at,
    payload->>'$.updated_at' as updated_at,
    payload->>'$.closed_at' as closed_at,
    case when list_contains(json_keys(payload), 'comments') then (payload->'$.comments')::bigint else 0 end as comments,
    case when list_contains(json_keys(payload), 'labels') and json_type(payload, '$.labels') = 'ARRAY' then to_json(list_transform(cast(payload->'$.labels' as json[]), lambda x: coalesce(x->>'name', '')))::varchar else '[]' end as labels,
    list_contains(json_keys(payload), 'pull_request') as is_pull_request
from (select * replace (case when json_valid(payload) then payload end as payload) from api_payloads)
where endpoint = 'issues' and json_valid(payload) and json_type(payload) = 'OBJECT'
