-- Retired ranges overtaken by a later range of the same partition that finished first.
with ent as (select group_id, batch_key, topic, "partition", from_offset, until_offset, status, seq, written_at from (select *, row_number() over (partition by group_id, batch_key, topic, "partition", from_offset, until_offset order by seq desc, status desc, written_at desc) rn from batch_journal) where rn = 1), e as (select * from ent where status = 2 and from_offset < until_offset),
d as (select group_id, batch_key, topic, "partition", from_offset, until_offset, min(seq) as done_seq from batch_journal where status = 2 group by all),
x as (select e.group_id, e.batch_key, e.topic, e."partition", e.from_offset, e.until_offset, d.done_seq from e join d using (group_id, batch_key, topic, "partition", from_offset, until_offset))
select a.group_id, a.batch_key, a.topic, a."partition", a.from_offset, a.until_offset, a.done_seq, count(*) as overtaken_by
from x a join x b on a.group_id = b.group_id and a.topic = b.topic and a."partition" = b."partition" and b.from_offset > a.from_offset and b.done_seq < a.done_seq
group by all
