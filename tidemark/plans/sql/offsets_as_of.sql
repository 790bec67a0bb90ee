-- Positions as of a day before the latest commit.
with t as (select max(committed_at) - interval 24 hour as at from group_offsets),
past as (select g.* from group_offsets g, t where g.committed_at <= t.at)
select group_id, topic, "partition", next_offset from (
  select *, row_number() over (partition by group_id, topic, "partition" order by seq desc, next_offset desc) rn from past) where rn = 1
