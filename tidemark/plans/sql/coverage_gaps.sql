-- Intervals between the first and current position that no retired non-empty range covered, with archived records.
with pos as (select group_id, topic, "partition", next_offset, seq, committed_at, metadata from (select *, row_number() over (partition by group_id, topic, "partition" order by seq desc, next_offset desc, committed_at desc, metadata desc) rn from group_offsets) where rn = 1), ent as (select group_id, batch_key, topic, "partition", from_offset, until_offset, status, seq, written_at from (select *, row_number() over (partition by group_id, batch_key, topic, "partition", from_offset, until_offset order by seq desc, status desc, written_at desc) rn from batch_journal) where rn = 1), rec as (select distinct * from log_records), base as (select group_id, topic, "partition", next_offset as base_offset from
   (select *, row_number() over (partition by group_id, topic, "partition" order by seq, next_offset) rn from group_offsets) where rn = 1),
sp as (select b.group_id, b.topic, b."partition", b.base_offset as lo, p.next_offset as hi from base b join pos p using (group_id, topic, "partition")),
r as (select group_id, topic, "partition", from_offset, until_offset from ent where status = 2 and from_offset < until_offset),
s as (select *, max(until_offset) over (partition by group_id, topic, "partition" order by from_offset, until_offset rows between unbounded preceding and 1 preceding) as reach from r),
g as (select *, sum(case when reach is null or from_offset > reach then 1 else 0 end) over (partition by group_id, topic, "partition" order by from_offset, until_offset rows unbounded preceding) as run from s),
m as (select group_id, topic, "partition", min(from_offset) as f, max(until_offset) as u from g group by group_id, topic, "partition", run),
c as (select m.group_id, m.topic, m."partition", greatest(m.f, sp.lo) as f, least(m.u, sp.hi) as u from m join sp using (group_id, topic, "partition") where greatest(m.f, sp.lo) < least(m.u, sp.hi)),
l as (select *, lag(u) over (partition by group_id, topic, "partition" order by f) as pu from c),
gaps as (select l.group_id, l.topic, l."partition", coalesce(l.pu, sp.lo) as from_offset, l.f as until_offset from l join sp using (group_id, topic, "partition")
  union all
  select sp.group_id, sp.topic, sp."partition", coalesce((select max(c.u) from c where c.group_id = sp.group_id and c.topic = sp.topic and c."partition" = sp."partition"), sp.lo), sp.hi from sp)
select g.group_id, g.topic, g."partition", g.from_offset, g.until_offset,
  (select count(*) from rec r where r.topic = g.topic and r."partition" = g."partition" and r."offset" >= g.from_offset and r."offset" < g.until_offset) as records
from gaps g where g.from_offset < g.until_offset
