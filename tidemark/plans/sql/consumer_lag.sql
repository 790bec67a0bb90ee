-- Lag of each position behind its partition's log end, and its state.
with pos as (select group_id, topic, "partition", next_offset, seq, committed_at, metadata from (select *, row_number() over (partition by group_id, topic, "partition" order by seq desc, next_offset desc, committed_at desc, metadata desc) rn from group_offsets) where rn = 1)
select p.group_id, p.topic, p."partition", p.next_offset, b.earliest_offset, b.latest_offset,
  b.latest_offset - p.next_offset as lag,
  case when p.next_offset < b.earliest_offset then 'expired' when p.next_offset > b.latest_offset then 'ahead'
       when p.next_offset = b.latest_offset then 'caught_up' else 'behind' end as state
from pos p join partition_bounds b using (topic, "partition")
