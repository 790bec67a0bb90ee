-- Each pending batch classified by recovery's next step.
with pos as (select group_id, topic, "partition", next_offset, seq, committed_at, metadata from (select *, row_number() over (partition by group_id, topic, "partition" order by seq desc, next_offset desc, committed_at desc, metadata desc) rn from group_offsets) where rn = 1), ent as (select group_id, batch_key, topic, "partition", from_offset, until_offset, status, seq, written_at from (select *, row_number() over (partition by group_id, batch_key, topic, "partition", from_offset, until_offset order by seq desc, status desc, written_at desc) rn from batch_journal) where rn = 1), p as (select e.*, pos.next_offset as position, b.earliest_offset from ent e
   left join pos on pos.group_id = e.group_id and pos.topic = e.topic and pos."partition" = e."partition"
   left join partition_bounds b on b.topic = e.topic and b."partition" = e."partition" where e.status = 1),
a as (select group_id, batch_key, count(*) as ranges,
   bool_or(coalesce(from_offset < until_offset and from_offset < earliest_offset, false)) as expired,
   bool_and(coalesce(until_offset <= position, false)) as committed from p group by all),
o as (select distinct group_id, batch_key from output_manifest where has_success)
select a.group_id, a.batch_key, a.ranges, o.batch_key is not null as has_output, a.committed,
  case when a.expired then 'fail_expired' when a.committed then 'retire' when o.batch_key is not null then 'commit_and_retire' else 'replay' end as action
from a left join o using (group_id, batch_key)
