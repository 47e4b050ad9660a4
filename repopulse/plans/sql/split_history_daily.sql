-- Flattened pull requests routed to the history or a daily batch.
with pulls as (
    select
        payload_id,
        repo_full_name,
        (payload->'$.number')::bigint as pr_number,
        coalesce(substring(payload->>'$.title', 1, 300), '') as title,
        payload->>'$.state' as state,
        coalesce(payload->>'$.user.login', 'unknown') as user_login,
        payload->>'$.created_at' as created_at,
        payload->>'$.updated_at' as updated_at,
        payload->>'$.closed_at' as closed_at,
        payload->>'$.merged_at' as merged_at,
        case when list_contains(json_keys(payload), 'draft') then (payload->'$.draft')::boolean else false end as draft,
        case when list_contains(json_keys(payload), 'comments') then (payload->'$.comments')::bigint else 0 end as comments,
        case when list_contains(json_keys(payload), 'review_comments') then (payload->'$.review_comments')::bigint else 0 end as review_comments,
        case when list_contains(json_keys(payload), 'labels') and json_type(payload, '$.labels') = 'ARRAY' then to_json(list_transform(cast(payload->'$.labels' as json[]), lambda x: coalesce(x->>'name', '')))::varchar else '[]' end as labels
    from (select * replace (case when json_valid(payload) then payload end as payload) from api_payloads)
    where endpoint = 'pulls' and json_valid(payload) and json_type(payload) = 'OBJECT'
),
dated as (select *, case when regexp_full_match(created_at, '\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?)?') then try_cast(substring(created_at, 1, 10) as date) end as d from pulls),
routed as (select *, case when d is null or d between date '2025-10-01' and date '2025-12-31' then 'history' when d > date '2025-12-31' and d <= date '2026-02-10' then strftime(d, '%Y-%m-%d') end as batch from dated)
select payload_id, repo_full_name, pr_number, created_at, batch
from routed
where batch is not null
