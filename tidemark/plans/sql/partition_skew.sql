-- Records per broker partition, share of its topic, and ratio to the topic mean.
with rec as (select distinct * from log_records), n as (select topic, "partition", count(*) as n from rec group by all),
p as (select b.topic, b."partition", coalesce(n.n, 0) as records from partition_bounds b left join n using (topic, "partition")),
t as (select topic, sum(records) as tr, count(*) as tp from p group by topic)
select p.topic, p."partition", p.records, case when t.tr > 0 then p.records / t.tr end as share,
  case when t.tr > 0 then p.records / (t.tr / t.tp) end as vs_mean
from p join t using (topic)
