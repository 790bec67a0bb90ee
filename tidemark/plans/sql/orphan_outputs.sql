-- Output folders of unknown batches or failed attempts.
with m as (select distinct * from output_manifest),
k as (select distinct group_id, batch_key from batch_journal),
c as (select m.*, case when k.batch_key is null then 'unknown_batch' when not m.has_success then 'failed_attempt' end as reason
  from m left join k using (group_id, batch_key))
select path, any_value(group_id) as group_id, any_value(batch_key) as batch_key, any_value(attempt) as attempt, min(reason) as reason
from c where reason is not null group by path
