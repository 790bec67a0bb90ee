-- Per group partition with backlog on a delete-policy topic: the next unread archived record and when retention removes it.
with pos as (select group_id, topic, "partition", next_offset from (select *, row_number() over (partition by group_id, topic, "partition" order by seq desc, next_offset desc) rn from group_offsets) where rn = 1),
p as (select pos.*, b.earliest_offset, b.latest_offset, b.observed_at, greatest(pos.next_offset, b.earliest_offset) as s, c.retention_hours
  from pos join partition_bounds b using (topic, "partition") join topic_configs c on c.topic = pos.topic
  where c.cleanup_policy = 'delete' and c.retention_hours >= 0 and greatest(pos.next_offset, b.earliest_offset) < b.latest_offset),
n as (select p.*, (select min_by(r."timestamp", r."offset") from log_records r where r.topic = p.topic and r."partition" = p."partition" and r."offset" >= p.s) as oldest from p)
select group_id, topic, "partition", next_offset, latest_offset - s as backlog, oldest as oldest_unread_at, retention_hours,
  oldest + to_hours(retention_hours) as expires_at,
  (epoch_us(oldest + to_hours(retention_hours)) - epoch_us(observed_at)) / 3600000000.0 as hours_left
from n
