-- Commits of tracked repositories.
select * from raw_commits c
where exists (select 1 from tracked_repositories t where t.full_name = c.repo_full_name)
