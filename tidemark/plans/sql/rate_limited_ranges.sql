-- Backlog of every position cut into slices of at most the group's per-partition cap.
with pos as (select group_id, topic, "partition", next_offset, seq, committed_at, metadata from (select *, row_number() over (partition by group_id, topic, "partition" order by seq desc, next_offset desc, committed_at desc, metadata desc) rn from group_offsets) where rn = 1), b as (
  select p.group_id, p.topic, p."partition", greatest(p.next_offset, pb.earliest_offset) as s, pb.latest_offset as e,
    greatest(1, floor(g.max_rate_per_partition * g.batch_interval_ms / 1000))::bigint as cap
  from pos p join partition_bounds pb using (topic, "partition") join consumer_groups g using (group_id)),
n as (select *, unnest(range(0::bigint, ((e - s + cap - 1) // cap)::bigint)) as slice_no from b where s < e)
select group_id, topic, "partition", slice_no, s + slice_no * cap as from_offset, least(s + (slice_no + 1) * cap, e) as until_offset from n
