-- Current position and its seq per group partition.
select group_id, topic, "partition", next_offset, seq from (
  select *, row_number() over (partition by group_id, topic, "partition" order by seq desc, next_offset desc) rn from group_offsets) where rn = 1
