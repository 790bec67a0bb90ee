-- Fully retired batches with begin time, retire time and latency.
with ent as (select group_id, batch_key, topic, "partition", from_offset, until_offset, status, seq, written_at from (select *, row_number() over (partition by group_id, batch_key, topic, "partition", from_offset, until_offset order by seq desc, status desc, written_at desc) rn from batch_journal) where rn = 1), done as (select group_id, batch_key, count(*) as ranges from ent group by all having min(status) = 2),
t as (select group_id, batch_key, min(written_at) filter (where status = 1) as begun_at, max(written_at) filter (where status = 2) as retired_at
  from batch_journal group by all)
select d.group_id, d.batch_key, d.ranges, t.begun_at, t.retired_at, ((epoch_us(t.retired_at) - epoch_us(t.begun_at)) // 1000)::bigint as latency_ms
from done d join t using (group_id, batch_key)
