-- Retired non-empty ranges merged into maximal intervals per group partition.
with ent as (select group_id, batch_key, topic, "partition", from_offset, until_offset, status, seq, written_at from (select *, row_number() over (partition by group_id, batch_key, topic, "partition", from_offset, until_offset order by seq desc, status desc, written_at desc) rn from batch_journal) where rn = 1), r as (select group_id, topic, "partition", from_offset, until_offset from ent where status = 2 and from_offset < until_offset),
s as (select *, max(until_offset) over (partition by group_id, topic, "partition" order by from_offset, until_offset rows between unbounded preceding and 1 preceding) as reach from r),
g as (select *, sum(case when reach is null or from_offset > reach then 1 else 0 end) over (partition by group_id, topic, "partition" order by from_offset, until_offset rows unbounded preceding) as run from s)
select group_id, topic, "partition", min(from_offset) as from_offset, max(until_offset) as until_offset from g group by group_id, topic, "partition", run
