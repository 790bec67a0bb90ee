-- Commits below the largest position written before them (history rows, exact repeats once).
with h as (select distinct * from group_offsets),
s as (select *, max(next_offset) over (partition by group_id, topic, "partition" order by seq, next_offset
        rows between unbounded preceding and 1 preceding) as previous_max from h)
select group_id, topic, "partition", seq, next_offset, previous_max, committed_at, metadata from s where next_offset < previous_max
