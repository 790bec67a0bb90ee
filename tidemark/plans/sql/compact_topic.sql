-- Latest value per (partition, key) of inventory.snapshot, tombstoned keys removed.
with w as (select topic, "partition", "key", "offset", value,
  row_number() over (partition by topic, "partition", "key" order by "offset" desc) rn
  from log_records where topic = 'inventory.snapshot' and "key" is not null)
select topic, "partition", "key", "offset", value from w where rn = 1 and value is not null
