-- Per group and subscribed topic: partitions, positions held, and whether all are held.
with pos as (select group_id, topic, "partition", next_offset, seq, committed_at, metadata from (select *, row_number() over (partition by group_id, topic, "partition" order by seq desc, next_offset desc, committed_at desc, metadata desc) rn from group_offsets) where rn = 1), subs as (select distinct group_id, unnest(subscribed_topics) as topic from consumer_groups),
c as (select s.group_id, s.topic, count(b."partition") as partitions, count(p.next_offset) as with_position
      from subs s left join partition_bounds b on b.topic = s.topic
      left join pos p on p.group_id = s.group_id and p.topic = b.topic and p."partition" = b."partition" group by all)
select group_id, topic, partitions, with_position, case when partitions = 0 then null else with_position = partitions end as consumed from c
