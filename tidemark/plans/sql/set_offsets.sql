-- All positions after pulling every position past the log end back to the log end.
with pos as (select group_id, topic, "partition", next_offset, seq, committed_at, metadata from (select *, row_number() over (partition by group_id, topic, "partition" order by seq desc, next_offset desc, committed_at desc, metadata desc) rn from group_offsets) where rn = 1)
select p.group_id, p.topic, p."partition", case when p.next_offset > b.latest_offset then b.latest_offset else p.next_offset end as next_offset
from pos p left join partition_bounds b using (topic, "partition")
