-- Row counts of the four silver models.
with stg_repositories as (
    with ranked as (
        select *,
            case when regexp_extract(source_file, '_([^_]*)\.csv$', 1) = 'history' then 0
                 else cast(strftime(try_cast(regexp_extract(source_file, '_([^_]*)\.csv$', 1) as date), '%Y%m%d') as bigint)
            end * 10 + case when split_part(source_file, '/', 1) = 'incremental' then 1 else 0 end as file_rank
        from raw_repositories
    ),
    latest as (
        select * exclude (source_file, file_rank, pick) from (
            select *, row_number() over (
                partition by full_name order by file_rank desc, name desc nulls last, owner_login desc nulls last, description desc nulls last, language desc nulls last, created_at desc nulls last, updated_at desc nulls last, pushed_at desc nulls last, stargazers_count desc nulls last, watchers_count desc nulls last, forks_count desc nulls last, open_issues_count desc nulls last, size desc nulls last, default_branch desc nulls last, has_wiki desc nulls last, has_pages desc nulls last, archived desc nulls last, disabled desc nulls last, license_name desc nulls last, topics desc nulls last, network_count desc nulls last, subscribers_count desc nulls last, snapshot_date desc nulls last
            ) as pick
            from ranked
        ) where pick = 1
    )
    select
        full_name as repo_id,
        created_at, updated_at, pushed_at,
        cast(stargazers_count as integer) as stargazers_count,
        cast(watchers_count as integer) as watchers_count,
        cast(open_issues_count as integer) as open_issues_count,
        cast(forks_count as integer) as forks_count,
        cast(size as integer) as size,
        coalesce(description, 'No description') as description,
        coalesce(language, 'Unknown') as language,
        license_name, default_branch, has_wiki, has_pages,
        (date '2026-02-10' - cast(created_at as date))::bigint as repo_age_days,
        archived
    from latest
    where archived = false
),
stg_commits as (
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
),
stg_pull_requests as (
    select
        cast(pr_number as integer) as pr_number,
        created_at,
        merged_at,
        closed_at,
        case when closed_at is not null then 'closed' else 'open' end as pr_state,
        merged_at is not null as is_merged,
        draft as is_draft,
        case
            when merged_at is not null
                then 24 * (cast(merged_at as date) - cast(created_at as date)) + hour(merged_at) - hour(created_at)
            when closed_at is not null
                then 24 * (cast(closed_at as date) - cast(created_at as date)) + hour(closed_at) - hour(created_at)
        end::bigint as time_to_close_hours,
        user_login,
        repo_full_name
    from raw_pull_requests
    where pr_number is not null
),
stg_issues as (
    select
        cast(issue_number as integer) as issue_number,
        title,
        state,
        created_at,
        updated_at,
        closed_at,
        false as is_pull_request,
        (24 * (cast(closed_at as date) - cast(created_at as date)) + hour(closed_at) - hour(created_at))::bigint
            as time_to_close_hours
    from raw_issues
    where issue_number is not null
      and not coalesce(lower(is_pull_request) in ('true', 't', '1', 'yes', 'y'), false)
)
select 'stg_repositories' as table_name, count(*)::bigint as row_count from stg_repositories
union all
select 'stg_commits' as table_name, count(*)::bigint as row_count from stg_commits
union all
select 'stg_pull_requests' as table_name, count(*)::bigint as row_count from stg_pull_requests
union all
select 'stg_issues' as table_name, count(*)::bigint as row_count from stg_issues
