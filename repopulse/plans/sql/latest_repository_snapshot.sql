-- Each repository's distinct rows from the latest landing file holding it.
with ranked as (
    select *,
        case when regexp_extract(source_file, '_([^_]*)\.csv$', 1) = 'history' then 0
             else cast(strftime(try_cast(regexp_extract(source_file, '_([^_]*)\.csv$', 1) as date), '%Y%m%d') as bigint)
        end * 10 + case when split_part(source_file, '/', 1) = 'incremental' then 1 else 0 end as file_rank
    from raw_repositories
),
picked as (
    select *, row_number() over (partition by full_name order by file_rank desc, name desc nulls last, owner_login desc nulls last, description desc nulls last, language desc nulls last, created_at desc nulls last, updated_at desc nulls last, pushed_at desc nulls last, stargazers_count desc nulls last, watchers_count desc nulls last, forks_count desc nulls last, open_issues_count desc nulls last, size desc nulls last, default_branch desc nulls last, has_wiki desc nulls last, has_pages desc nulls last, archived desc nulls last, disabled desc nulls last, license_name desc nulls last, topics desc nulls last, network_count desc nulls last, subscribers_count desc nulls last, snapshot_date desc nulls last) as pick
    from ranked
)
select
    full_name, name, owner_login, description, language, created_at, updated_at, pushed_at, stargazers_count, watchers_count, forks_count, open_issues_count, size, default_branch, has_wiki, has_pages, archived, disabled, license_name, topics, network_count, subscribers_count, snapshot_date
from picked
where pick = 1
