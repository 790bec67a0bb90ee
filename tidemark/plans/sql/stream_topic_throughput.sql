-- Records and payload bytes per topic and one-minute window of record time, each record once.
with rec as (select distinct topic, "partition", "offset", "timestamp", value from log_records)
select topic, time_bucket(interval 1 minute, "timestamp") as window_start, count(*) as records,
  coalesce(sum(octet_length(value)), 0)::bigint as value_bytes
from rec group by all
