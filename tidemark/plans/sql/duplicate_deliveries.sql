-- Archived records processed by more than one retired batch of a group.
with ent as (select group_id, batch_key, topic, "partition", from_offset, until_offset, status, seq, written_at from (select *, row_number() over (partition by group_id, batch_key, topic, "partition", from_offset, until_offset order by seq desc, status desc, written_at desc) rn from batch_journal) where rn = 1), rec as (select distinct * from log_records), d as (select e.group_id, r.topic, r."partition", r."offset", count(distinct e.batch_key) as n
  from ent e join rec r on r.topic = e.topic and r."partition" = e."partition" and r."offset" >= e.from_offset and r."offset" < e.until_offset
  where e.status = 2 group by all)
select group_id, topic, "partition", count(*) as records, sum(n - 1)::bigint as extra from d where n >= 2 group by all
