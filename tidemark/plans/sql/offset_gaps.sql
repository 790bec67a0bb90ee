-- Runs of absent offsets between each partition's lowest and highest archived offset.
with o as (select distinct topic, "partition", "offset" from log_records),
l as (select *, lag("offset") over (partition by topic, "partition" order by "offset") as prev from o)
select topic, "partition", prev + 1 as from_offset, "offset" as until_offset, "offset" - prev - 1 as missing from l where "offset" - prev > 1
