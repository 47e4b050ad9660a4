-- The bronze repository table after a full replace.
select * from raw_repositories
