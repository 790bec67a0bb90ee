-- Each archived record once.
select distinct * from log_records
