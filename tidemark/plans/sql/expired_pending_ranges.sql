-- Pending non-empty ranges starting below the earliest offset.
with ent as (select group_id, batch_key, topic, "partition", from_offset, until_offset, status, seq, written_at from (select *, row_number() over (partition by group_id, batch_key, topic, "partition", from_offset, until_offset order by seq desc, status desc, written_at desc) rn from batch_journal) where rn = 1)
select e.group_id, e.batch_key, e.topic, e."partition", e.from_offset, e.until_offset, b.earliest_offset,
  least(e.until_offset, b.earliest_offset) - e.from_offset as lost
from ent e join partition_bounds b using (topic, "partition")
where e.status = 1 and e.from_offset < e.until_offset and e.from_offset < b.earliest_offset
