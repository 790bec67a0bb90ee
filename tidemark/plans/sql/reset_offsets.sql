-- Groups with a configured policy reset on their subscribed topics: 'smallest' to earliest, else latest.
with pos as (select group_id, topic, "partition", next_offset, seq, committed_at, metadata from (select *, row_number() over (partition by group_id, topic, "partition" order by seq desc, next_offset desc, committed_at desc, metadata desc) rn from group_offsets) where rn = 1), req as (select distinct group_id, unnest(subscribed_topics) as topic, lower(auto_offset_reset) as policy
  from consumer_groups where auto_offset_reset is not null)
select r.group_id, r.topic, b."partition", p.next_offset as previous_offset,
  case when r.policy = 'smallest' then b.earliest_offset else b.latest_offset end as next_offset
from req r join partition_bounds b on b.topic = r.topic
left join pos p on p.group_id = r.group_id and p.topic = b.topic and p."partition" = b."partition"
