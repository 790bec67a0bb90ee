-- Every group moved on its subscribed topics to the first record at or after a day before the snapshot.
with pos as (select group_id, topic, "partition", next_offset, seq, committed_at, metadata from (select *, row_number() over (partition by group_id, topic, "partition" order by seq desc, next_offset desc, committed_at desc, metadata desc) rn from group_offsets) where rn = 1), t as (select max(observed_at) - interval 24 hour as at from partition_bounds),
subs as (select distinct group_id, unnest(subscribed_topics) as topic from consumer_groups),
f as (select topic, "partition", min("offset") as o from log_records, t where "timestamp" >= t.at group by all)
select s.group_id, s.topic, b."partition", p.next_offset as previous_offset, coalesce(f.o, b.latest_offset) as next_offset
from subs s join partition_bounds b on b.topic = s.topic left join f on f.topic = b.topic and f."partition" = b."partition"
left join pos p on p.group_id = s.group_id and p.topic = b.topic and p."partition" = b."partition"
