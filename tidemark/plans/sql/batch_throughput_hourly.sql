-- Per group and hour of retirement: fully retired batches, their ranges, offsets and archived records inside them.
with ent as (select group_id, batch_key, topic, "partition", from_offset, until_offset, status from
   (select *, row_number() over (partition by group_id, batch_key, topic, "partition", from_offset, until_offset order by seq desc, status desc, written_at desc) rn from batch_journal) where rn = 1),
done as (select e.group_id, e.batch_key from ent e group by all having min(status) = 2),
t as (select group_id, batch_key, date_trunc('hour', max(written_at) filter (where status = 2)) as hour from batch_journal group by all),
rec as (select distinct topic, "partition", "offset" from log_records),
e as (select ent.*, t.hour, (select count(*) from rec r where r.topic = ent.topic and r."partition" = ent."partition"
        and r."offset" >= ent.from_offset and r."offset" < ent.until_offset) as n
      from ent join done using (group_id, batch_key) join t using (group_id, batch_key))
select group_id, hour, count(distinct batch_key) as batches, count(*) as ranges, sum(until_offset - from_offset)::bigint as offsets,
  sum(n)::bigint as records
from e group by all
