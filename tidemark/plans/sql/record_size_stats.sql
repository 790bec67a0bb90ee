-- Record counts and payload sizes per topic.
with rec as (select distinct * from log_records)
select topic, count(*) as records, count(*) filter (where value is null) as null_values,
  count(*) filter (where octet_length(value) = 0) as empty_values, count(*) filter (where "key" is null) as null_keys,
  coalesce(sum(octet_length(value)), 0)::bigint as value_bytes, max(octet_length(value))::int as max_value_bytes,
  avg(octet_length(value)) as avg_value_bytes
from rec group by topic
