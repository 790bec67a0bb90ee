-- A verdict per replay request and the smallest identical other request.
with r as (select q.*, exists (select 1 from partition_bounds b where b.topic = q.topic) as topic_ok, b.earliest_offset, b.latest_offset
  from range_requests q left join partition_bounds b on b.topic = q.topic and b."partition" = q."partition")
select r.request_id,
  case when not topic_ok then 'unknown_topic' when earliest_offset is null then 'unknown_partition'
       when from_offset < 0 then 'negative' when until_offset is not null and until_offset < from_offset then 'reversed'
       when from_offset < earliest_offset then 'below_earliest'
       when from_offset > latest_offset or (until_offset is not null and until_offset > latest_offset) then 'past_latest'
       when until_offset is not null and until_offset = from_offset then 'empty' else 'valid' end as verdict,
  (select min(o.request_id) from range_requests o where o.request_id <> r.request_id and o.topic = r.topic and o."partition" = r."partition"
     and o.from_offset = r.from_offset and o.until_offset is not distinct from r.until_offset) as duplicate_of
from r
