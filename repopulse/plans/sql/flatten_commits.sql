-- Commit payloads flattened into the landing columns.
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
