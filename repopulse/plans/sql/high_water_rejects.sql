-- Landed commits the strict high-water merge drops, with the mark that rejected each.
with cleaned as (
    select sha, source_file, author_date, case when regexp_extract(source_file, '_([^_]*)\.csv$', 1) = 'history' then 0 else cast(strftime(try_cast(regexp_extract(source_file, '_([^_]*)\.csv$', 1) as date), '%Y%m%d') as bigint) end * 10 + case when split_part(source_file, '/', 1) = 'incremental' then 1 else 0 end as file_rank from raw_commits where sha is not null
),
files as (select source_file, min(file_rank) as file_rank, max(author_date) as latest from cleaned group by source_file),
ordered as (select *, row_number() over (order by file_rank, source_file) - 1 as run from files),
marks as (
    select source_file, run, max(latest) over (order by run rows between unbounded preceding and 1 preceding) as mark
    from ordered
)
select c.sha as commit_sha, c.source_file, c.author_date, m.mark as high_water_mark
from cleaned c join marks m using (source_file)
where m.run > 0 and (c.author_date is null or m.mark is null or c.author_date <= m.mark)
