-- Lag and retention loss of each group partition at every broker snapshot since its first commit.
with snapshots as (select distinct topic, "partition", observed_at, earliest_offset, latest_offset from bounds_history),
held as (
  select g.group_id, s.*, g.next_offset,
    row_number() over (partition by g.group_id, s.topic, s."partition", s.observed_at order by g.seq desc, g.next_offset desc) as rn
  from snapshots s join group_offsets g on g.topic = s.topic and g."partition" = s."partition" and g.committed_at <= s.observed_at)
select group_id, topic, "partition", observed_at, next_offset, latest_offset - next_offset as lag,
  greatest(earliest_offset - next_offset, 0) as expired
from held where rn = 1
