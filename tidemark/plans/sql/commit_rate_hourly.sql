-- Commits and offsets advanced per group, topic and UTC hour.
with h as (select distinct * from group_offsets),
s as (select *, lag(next_offset) over (partition by group_id, topic, "partition" order by seq, next_offset, committed_at, metadata) as prev from h)
select group_id, topic, date_trunc('hour', committed_at) as hour, count(*) as commits,
  sum(case when prev is null then 0 else greatest(0, next_offset - prev) end)::bigint as advanced
from s group by all
