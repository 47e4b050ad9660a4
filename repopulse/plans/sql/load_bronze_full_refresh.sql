-- Row counts of the four bronze tables after a full refresh.
select 'raw_repositories' as table_name, 'FULL' as mode, count(*)::bigint as row_count from raw_repositories
union all select 'raw_commits', 'FULL', count(*)::bigint from raw_commits
union all select 'raw_pull_requests', 'FULL', count(*)::bigint from raw_pull_requests
union all select 'raw_issues', 'FULL', count(*)::bigint from raw_issues
