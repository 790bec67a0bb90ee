-- Keys found in two or more partitions of a topic.
with rec as (select distinct * from log_records)
select topic, "key", count(distinct "partition") as partitions, count(*) as records
from rec where "key" is not null group by all having count(distinct "partition") >= 2
