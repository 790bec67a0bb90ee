-- Lag of each current position behind the latest broker snapshot of its partition.
with pos as (select * from (select *, row_number() over (partition by group_id, topic, "partition" order by seq desc, next_offset desc) as rn from group_offsets) where rn = 1),
snap as (select * from (select *, row_number() over (partition by topic, "partition" order by observed_at desc) as rn from bounds_history) where rn = 1)
select p.group_id, p.topic, p."partition", p.next_offset, s.latest_offset, s.latest_offset - p.next_offset as lag, s.observed_at
from pos p join snap s on s.topic = p.topic and s."partition" = p."partition"
