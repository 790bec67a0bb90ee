-- First offset per broker partition at or after a day before the snapshot.
with t as (select max(observed_at) - interval 24 hour as at from partition_bounds),
f as (select topic, "partition", min("offset") as o from log_records, t where "timestamp" >= t.at group by all)
select b.topic, b."partition", f.o as "offset" from partition_bounds b left join f using (topic, "partition")
