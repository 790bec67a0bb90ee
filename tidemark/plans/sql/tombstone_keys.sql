-- Keys whose latest record in a partition is a deletion marker.
with rec as (select distinct * from log_records), w as (select *, row_number() over (partition by topic, "partition", "key" order by "offset" desc) rn,
  count(value) over (partition by topic, "partition", "key") as vals from rec where "key" is not null)
select topic, "partition", "key", "offset" as deleted_at_offset, "timestamp" as deleted_at, vals as earlier_values
from w where rn = 1 and value is null
