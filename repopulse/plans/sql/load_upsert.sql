-- Regular-folder pull requests upserted with the incremental folder's rows.
with stored as (select * from raw_pull_requests where split_part(source_file, '/', 1) = 'pull_requests'),
incoming as (select * from raw_pull_requests where split_part(source_file, '/', 1) = 'incremental')
select * from stored s
where not exists (
    select 1 from incoming i where i.repo_full_name = s.repo_full_name and i.pr_number = s.pr_number
)
union all
select * from incoming
