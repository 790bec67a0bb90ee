-- Per archived partition: lowest offset, highest + 1, distinct offsets.
select topic, "partition", min("offset") as earliest_offset, max("offset") + 1 as latest_offset, count(distinct "offset") as records
from log_records group by all
