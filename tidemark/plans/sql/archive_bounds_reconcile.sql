-- Archive extent per broker partition against its bounds.
with rec as (select distinct * from log_records), s as (select r.topic, r."partition", count(*) as archived, min(r."offset") as archive_first, max(r."offset") + 1 as archive_end,
  count(*) filter (where r."offset" < b.earliest_offset) as below_earliest
  from rec r join partition_bounds b using (topic, "partition") group by all)
select b.topic, b."partition", b.earliest_offset, b.latest_offset, coalesce(s.archived, 0) as archived, s.archive_first, s.archive_end,
  coalesce(s.below_earliest, 0) as below_earliest,
  case when s.archive_end is null then b.latest_offset - b.earliest_offset when s.archive_end < b.latest_offset then b.latest_offset - s.archive_end else 0 end as unarchived_tail
from partition_bounds b left join s using (topic, "partition")
