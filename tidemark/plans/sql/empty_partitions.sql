-- Broker partitions empty on the broker or in the archive.
with rec as (select distinct * from log_records), s as (select topic, "partition", count(*) as n from rec group by all)
select b.topic, b."partition", b.earliest_offset = b.latest_offset as broker_empty, coalesce(s.n, 0) as archived
from partition_bounds b left join s using (topic, "partition")
where b.earliest_offset = b.latest_offset or s.n is null
