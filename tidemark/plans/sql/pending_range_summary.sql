-- Per pending entry holding archived records: count and payload bytes.
with ent as (select group_id, batch_key, topic, "partition", from_offset, until_offset, status, seq, written_at from (select *, row_number() over (partition by group_id, batch_key, topic, "partition", from_offset, until_offset order by seq desc, status desc, written_at desc) rn from batch_journal) where rn = 1), rec as (select distinct * from log_records)
select e.group_id, e.batch_key, e.topic, e."partition", e.from_offset, e.until_offset, count(*) as n_records,
  coalesce(sum(octet_length(r.value)), 0)::bigint as value_bytes
from ent e join rec r on r.topic = e.topic and r."partition" = e."partition" and r."offset" >= e.from_offset and r."offset" < e.until_offset
where e.status = 1 group by all
