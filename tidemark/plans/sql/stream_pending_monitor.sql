-- Pending entries, their batches and the oldest pending time per group with journal rows.
with ent as (select group_id, batch_key, topic, "partition", from_offset, until_offset, status, seq, written_at from (select *, row_number() over (partition by group_id, batch_key, topic, "partition", from_offset, until_offset order by seq desc, status desc, written_at desc) rn from batch_journal) where rn = 1)
select group_id, count(*) filter (where status = 1) as pending_entries,
  count(distinct batch_key) filter (where status = 1) as pending_batches,
  min(written_at) filter (where status = 1) as oldest_pending
from ent group by group_id
