-- Repository payloads flattened into the landing columns.
select
    payload_id,
    payload->>'$.full_name' as full_name,
    payload->>'$.name' as name,
    payload->>'$.owner.login' as owner_login,
    coalesce(substring(payload->>'$.description', 1, 500), '') as description,
    payload->>'$.language' as language,
    payload->>'$.created_at' as created_at,
    payload->>'$.updated_at' as updated_at,
    payload->>'$.pushed_at' as pushed_at,
    case when list_contains(json_keys(payload), 'stargazers_count') then (payload->'$.stargazers_count')::bigint else 0 end as stargazers_count,
    case when list_contains(json_keys(payload), 'watchers_count') then (payload->'$.watchers_count')::bigint else 0 end as watchers_count,
    case when list_contains(json_keys(payload), 'forks_count') then (payload->'$.forks_count')::bigint else 0 end as forks_count,
    case when list_contains(json_keys(payload), 'open_issues_count') then (payload->'$.open_issues_count')::bigint else 0 end as open_issues_count,
    case when list_contains(json_keys(payload), 'size') then (payload->'$.size')::bigint else 0 end as size,
    payload->>'$.default_branch' as default_branch,
    case when list_contains(json_keys(payload), 'has_wiki') then (payload->'$.has_wiki')::boolean else false end as has_wiki,
    case when list_contains(json_keys(payload), 'has_pages') then (payload->'$.has_pages')::boolean else false end as has_pages,
    case when list_contains(json_keys(payload), 'archived') then (payload->'$.archived')::boolean else false end as archived,
    case when list_contains(json_keys(payload), 'disabled') then (payload->'$.disabled')::boolean else false end as disabled,
    coalesce(payload->>'$.license.spdx_id', 'Unknown') as license_name,
    case when not list_contains(json_keys(payload), 'topics') then '[]'
         when json_type(payload, '$.topics') = 'NULL' then null
         else (payload->'$.topics')::varchar end as topics,
    case when list_contains(json_keys(payload), 'network_count') then (payload->'$.network_count')::bigint else 0 end as network_count,
    case when list_contains(json_keys(payload), 'subscribers_count') then (payload->'$.subscribers_count')::bigint else 0 end as subscribers_count
from (select * replace (case when json_valid(payload) then payload end as payload) from api_payloads)
where endpoint = 'repos' and json_valid(payload) and json_type(payload) = 'OBJECT'
