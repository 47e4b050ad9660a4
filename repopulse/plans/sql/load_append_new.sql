-- Stored commits plus incoming commits whose sha is NULL or not stored.
with stored as (
    select * from raw_commits where split_part(regexp_replace(source_file, '\.csv$', ''), '_', -1) = 'history' or split_part(regexp_replace(source_file, '\.csv$', ''), '_', -1) <= '2026-01-20'
),
incoming as (
    select * from raw_commits where split_part(regexp_replace(source_file, '\.csv$', ''), '_', -1) <> 'history' and split_part(regexp_replace(source_file, '\.csv$', ''), '_', -1) >= '2026-01-15'
)
select * from stored
union all
select * from incoming i
where i.sha is null or not exists (select 1 from stored s where s.sha = i.sha)
