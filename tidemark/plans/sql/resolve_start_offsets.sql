-- Start offset and decision per group and partition of its subscribed topics (groups with unknown topics excluded).
with pos as (select group_id, topic, "partition", next_offset, seq, committed_at, metadata from (select *, row_number() over (partition by group_id, topic, "partition" order by seq desc, next_offset desc, committed_at desc, metadata desc) rn from group_offsets) where rn = 1), subs as (select distinct g.group_id, unnest(g.subscribed_topics) as topic from consumer_groups g),
bad as (select distinct group_id from subs where topic not in (select topic from partition_bounds)),
g as (select group_id, lower(auto_offset_reset) as policy, lower(on_missing) as on_missing from consumer_groups where group_id not in (select group_id from bad)),
p as (select s.group_id, s.topic, b."partition", b.earliest_offset, b.latest_offset, g.policy, g.on_missing, pos.next_offset as position
      from subs s join g using (group_id) join partition_bounds b on b.topic = s.topic
      left join pos on pos.group_id = s.group_id and pos.topic = b.topic and pos."partition" = b."partition"),
a as (select *, bool_and(position is not null) over (partition by group_id, topic) as all_have from p),
d as (select *, case when not all_have and coalesce(on_missing = 'earliest', false) = false then 'init_latest'
   when position is null then 'init_earliest' when policy = 'smallest' then 'reset_earliest'
   when policy is not null then 'reset_latest' when position < earliest_offset then 'clamp' else 'keep' end as action from a)
select group_id, topic, "partition",
  case when action in ('init_latest', 'reset_latest') then latest_offset
       when action in ('init_earliest', 'reset_earliest', 'clamp') then earliest_offset else position end as start_offset, action
from d
