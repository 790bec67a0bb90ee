-- Positions below the earliest offset, offsets skipped, and distinct archived offsets in between.
with pos as (select group_id, topic, "partition", next_offset, seq, committed_at, metadata from (select *, row_number() over (partition by group_id, topic, "partition" order by seq desc, next_offset desc, committed_at desc, metadata desc) rn from group_offsets) where rn = 1)
select p.group_id, p.topic, p."partition", p.next_offset, b.earliest_offset, b.earliest_offset - p.next_offset as skipped,
  (select count(distinct r."offset") from log_records r where r.topic = p.topic and r."partition" = p."partition"
     and r."offset" >= p.next_offset and r."offset" < b.earliest_offset) as archived
from pos p join partition_bounds b using (topic, "partition") where p.next_offset < b.earliest_offset
