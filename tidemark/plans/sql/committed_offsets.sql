-- Current position per group partition: highest seq, then larger next_offset, then latest commit time.
with pos as (select group_id, topic, "partition", next_offset, seq, committed_at, metadata from (select *, row_number() over (partition by group_id, topic, "partition" order by seq desc, next_offset desc, committed_at desc, metadata desc) rn from group_offsets) where rn = 1)
select group_id, topic, "partition", next_offset, committed_at, metadata from pos
