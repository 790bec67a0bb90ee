-- Forward-only commit of retired entries' largest end per group partition.
with pos as (select group_id, topic, "partition", next_offset, seq, committed_at, metadata from (select *, row_number() over (partition by group_id, topic, "partition" order by seq desc, next_offset desc, committed_at desc, metadata desc) rn from group_offsets) where rn = 1), ent as (select group_id, batch_key, topic, "partition", from_offset, until_offset, status, seq, written_at from (select *, row_number() over (partition by group_id, batch_key, topic, "partition", from_offset, until_offset order by seq desc, status desc, written_at desc) rn from batch_journal) where rn = 1), ends as (select group_id, topic, "partition", max(until_offset) as e from ent where status = 2 group by all)
select coalesce(p.group_id, e.group_id) as group_id, coalesce(p.topic, e.topic) as topic, coalesce(p."partition", e."partition") as "partition",
  greatest(p.next_offset, e.e) as next_offset,
  (p.next_offset is null or greatest(p.next_offset, e.e) <> p.next_offset) as changed
from pos p full join ends e on p.group_id = e.group_id and p.topic = e.topic and p."partition" = e."partition"
