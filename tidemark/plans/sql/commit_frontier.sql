-- End of the gap-free retired run from the first position, and the highest retired end.
with ent as (select group_id, batch_key, topic, "partition", from_offset, until_offset, status, seq, written_at from (select *, row_number() over (partition by group_id, batch_key, topic, "partition", from_offset, until_offset order by seq desc, status desc, written_at desc) rn from batch_journal) where rn = 1), base as (select group_id, topic, "partition", next_offset as base_offset from
   (select *, row_number() over (partition by group_id, topic, "partition" order by seq, next_offset) rn from group_offsets) where rn = 1),
r as (select group_id, topic, "partition", from_offset, until_offset from ent where status = 2 and from_offset < until_offset),
s as (select *, max(until_offset) over (partition by group_id, topic, "partition" order by from_offset, until_offset rows between unbounded preceding and 1 preceding) as reach from r),
g as (select *, sum(case when reach is null or from_offset > reach then 1 else 0 end) over (partition by group_id, topic, "partition" order by from_offset, until_offset rows unbounded preceding) as run from s),
m as (select group_id, topic, "partition", min(from_offset) as f, max(until_offset) as u from g group by group_id, topic, "partition", run),
top as (select group_id, topic, "partition", max(until_offset) as t from ent where status = 2 group by all)
select b.group_id, b.topic, b."partition", b.base_offset,
  coalesce((select max(m.u) from m where m.group_id = b.group_id and m.topic = b.topic and m."partition" = b."partition" and m.f <= b.base_offset and m.u > b.base_offset), b.base_offset) as frontier,
  greatest(b.base_offset, coalesce(top.t, b.base_offset)) as highest
from base b left join top using (group_id, topic, "partition")
