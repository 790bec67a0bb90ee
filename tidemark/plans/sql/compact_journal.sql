-- The journal reduced to its pending entries.
with ent as (select group_id, batch_key, topic, "partition", from_offset, until_offset, status, seq, written_at from (select *, row_number() over (partition by group_id, batch_key, topic, "partition", from_offset, until_offset order by seq desc, status desc, written_at desc) rn from batch_journal) where rn = 1)
select group_id, batch_key, topic, "partition", from_offset, until_offset, status, seq, written_at from ent where status = 1
