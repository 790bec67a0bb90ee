-- Per group and topic: partitions, positions, total and worst lag, expired positions.
with pos as (select group_id, topic, "partition", next_offset, seq, committed_at, metadata from (select *, row_number() over (partition by group_id, topic, "partition" order by seq desc, next_offset desc, committed_at desc, metadata desc) rn from group_offsets) where rn = 1), parts as (select topic, count(*) as partitions from partition_bounds group by topic)
select p.group_id, p.topic, any_value(pt.partitions) as partitions, count(*) as with_position,
  sum(greatest(0, b.latest_offset - greatest(p.next_offset, b.earliest_offset)))::bigint as total_lag,
  max(greatest(0, b.latest_offset - greatest(p.next_offset, b.earliest_offset)))::bigint as max_lag,
  count(*) filter (where p.next_offset < b.earliest_offset) as expired
from pos p join partition_bounds b using (topic, "partition") join parts pt on pt.topic = p.topic
group by p.group_id, p.topic
