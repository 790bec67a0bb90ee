-- Forward commits (history order) with the offsets of their step no retired range of the group covered.
with ent as (select group_id, batch_key, topic, "partition", from_offset, until_offset, status, seq from (select *, row_number() over (partition by group_id, batch_key, topic, "partition", from_offset, until_offset order by seq desc, status desc) rn from batch_journal) where rn = 1),
r as (select group_id, topic, "partition", from_offset, until_offset from ent where status = 2 and from_offset < until_offset),
s as (select *, max(until_offset) over (partition by group_id, topic, "partition" order by from_offset, until_offset rows between unbounded preceding and 1 preceding) as reach from r),
g as (select *, sum(case when reach is null or from_offset > reach then 1 else 0 end) over (partition by group_id, topic, "partition" order by from_offset, until_offset rows unbounded preceding) as run from s),
cov as (select group_id, topic, "partition", min(from_offset) as f, max(until_offset) as u from g group by group_id, topic, "partition", run),
h as (select distinct * from group_offsets),
st as (select *, lag(next_offset) over (partition by group_id, topic, "partition" order by seq, next_offset, committed_at, metadata nulls first) as previous_offset from h),
steps as (select * from st where next_offset > previous_offset),
j as (select s.group_id, s.topic, s."partition", s.seq, s.previous_offset, s.next_offset, s.committed_at, s.metadata,
        (s.next_offset - s.previous_offset) - coalesce(sum(case when c.f is null then 0 else greatest(0, least(c.u, s.next_offset) - greatest(c.f, s.previous_offset)) end), 0) as uncovered
      from steps s left join cov c on c.group_id = s.group_id and c.topic = s.topic and c."partition" = s."partition"
        and c.f < s.next_offset and c.u > s.previous_offset
      group by s.group_id, s.topic, s."partition", s.seq, s.previous_offset, s.next_offset, s.committed_at, s.metadata)
select group_id, topic, "partition", seq, previous_offset, next_offset, uncovered::bigint as uncovered, committed_at, metadata from j where uncovered > 0
