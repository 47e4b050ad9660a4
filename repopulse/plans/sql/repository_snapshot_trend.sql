-- Per repository and snapshot file: counters and their change since the previous file.
with ranked as (
    select *, case when regexp_extract(source_file, '_([^_]*)\.csv$', 1) = 'history' then 0 else cast(strftime(try_cast(regexp_extract(source_file, '_([^_]*)\.csv$', 1) as date), '%Y%m%d') as bigint) end * 10 + case when split_part(source_file, '/', 1) = 'incremental' then 1 else 0 end as file_rank from raw_repositories where full_name is not null
),
candidates as (
    select * from (
        select *, row_number() over (
            partition by full_name, source_file
            order by updated_at desc nulls last, stargazers_count desc nulls last,
                     forks_count desc nulls last, open_issues_count desc nulls last
        ) as rn
        from ranked
    ) where rn = 1
)
select full_name, source_file,
    row_number() over (partition by full_name order by file_rank, source_file)::integer as snapshot_index,
    stargazers_count, forks_count, open_issues_count,
    stargazers_count - lag(stargazers_count) over (partition by full_name order by file_rank, source_file) as stargazers_count_change,
    forks_count - lag(forks_count) over (partition by full_name order by file_rank, source_file) as forks_count_change,
    open_issues_count - lag(open_issues_count) over (partition by full_name order by file_rank, source_file) as open_issues_count_change
from candidates
