-- Flattened commits dated in the history window, or undated.
with commits as (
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
dated as (select *, case when regexp_full_match(author_date, '\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?)?') then try_cast(substring(author_date, 1, 10) as date) end as d from commits)
select payload_id, repo_full_name, sha, author_date
from dated
where d is null or d between date '2025-10-01' and date '2025-12-31'
