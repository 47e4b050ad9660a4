-- Silver commits: every bronze commit with a sha, defaults and weekday/hour.
select
    sha as commit_sha,
    repo_full_name as repo_id,
    coalesce(author_login, 'Unknown') as author_login,
    author_date,
    committer_date,
    cast(dayofweek(author_date) as bigint) as day_of_week,
    cast(hour(author_date) as bigint) as hour_of_day,
    substring(message, 1, 200) as message
from raw_commits
where sha is not null
