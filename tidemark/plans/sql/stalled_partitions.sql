-- Positions with backlog whose last commit is more than 24 hours older than the snapshot.
with pos as (select group_id, topic, "partition", next_offset, seq, committed_at, metadata from (select *, row_number() over (partition by group_id, topic, "partition" order by seq desc, next_offset desc, committed_at desc, metadata desc) rn from group_offsets) where rn = 1)
select p.group_id, p.topic, p."partition", p.next_offset, b.latest_offset, p.committed_at as last_commit,
  (epoch_us(b.observed_at) - epoch_us(p.committed_at)) / 3600000000.0 as idle_hours
from pos p join partition_bounds b using (topic, "partition")
where greatest(p.next_offset, b.earliest_offset) < b.latest_offset
  and epoch_us(b.observed_at) - epoch_us(p.committed_at) > 24 * 3600 * 1000000::bigint
