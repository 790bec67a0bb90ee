-- Records more than five minutes behind the newest timestamp at lower offsets.
with o as (select distinct topic, "partition", "offset", "timestamp" from log_records),
m as (select *, max("timestamp") over (partition by topic, "partition" order by "offset" rows between unbounded preceding and 1 preceding) as newest from o)
select topic, "partition", "offset", "timestamp", ((epoch_us(newest) - epoch_us("timestamp")) // 1000)::bigint as lateness_ms
from m where epoch_us(newest) - epoch_us("timestamp") > 300000000
