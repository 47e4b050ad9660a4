-- Rows per entity and landing batch from tracked repositories' payloads.
with repos as (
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
),
commits as (
    select
        payload_id,
        repo_full_name,
        payload->>'$.sha' as sha,
        coalesce(payload->>'$.author.login', 'unknown') as author_login,
        payload->>'$.commit.author.date' as author_date,
        coalesce(payload->>'$.committer.login', 'unknown') as committer_login,
        payload->>'$.commit.committer.date' as committer_date,
        replace(substring(coalesce(payload->>'$.commit.message', ''), 1, 300), chr(10), ' ') as message
    from (select * replace (case when json_valid(payload) then payload end as payload) from api_payloads)
    where endpoint = 'commits' and json_valid(payload) and json_type(payload) = 'OBJECT'
),
pulls as (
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
issues as (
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
),
tracked as (select distinct full_name from tracked_repositories where full_name is not null),
routed as (
    select 'repositories' as entity, 'history' as batch from repos where full_name in (select full_name from tracked)
    union all
    select 'commits', batch from (select case when d is null or d between date '2025-10-01' and date '2025-12-31' then 'history' when d > date '2025-12-31' and d <= date '2026-02-10' then strftime(d, '%Y-%m-%d') end as batch from (select case when regexp_full_match(author_date, '\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?)?') then try_cast(substring(author_date, 1, 10) as date) end as d from commits where repo_full_name in (select full_name from tracked)))
    union all
    select 'pull_requests', batch from (select case when d is null or d between date '2025-10-01' and date '2025-12-31' then 'history' when d > date '2025-12-31' and d <= date '2026-02-10' then strftime(d, '%Y-%m-%d') end as batch from (select case when regexp_full_match(created_at, '\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?)?') then try_cast(substring(created_at, 1, 10) as date) end as d from pulls where repo_full_name in (select full_name from tracked)))
    union all
    select 'issues', batch from (select case when d is null or d between date '2025-10-01' and date '2025-12-31' then 'history' when d > date '2025-12-31' and d <= date '2026-02-10' then strftime(d, '%Y-%m-%d') end as batch from (select case when regexp_full_match(created_at, '\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?)?') then try_cast(substring(created_at, 1, 10) as date) end as d from issues where repo_full_name in (select full_name from tracked)))
),
spine as (
    select 'history' as batch
    union all
    select strftime(unnest(generate_series(date '2026-01-01', date '2026-02-10', interval 1 day)), '%Y-%m-%d')
),
entities as (select entity from (values ('repositories'), ('commits'), ('pull_requests'), ('issues')) v(entity))
select e.entity, s.batch, count(r.batch)::bigint as rows
from entities e cross join spine s
left join routed r on r.entity = e.entity and r.batch = s.batch
group by e.entity, s.batch
