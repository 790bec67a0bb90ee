-- Records whose key or value is not well-formed UTF-8, with the value as hex.
with rec as (select distinct * from log_records), f as (select *, ("key" is not null and try(decode("key")) is null) as bad_key, (value is not null and try(decode(value)) is null) as bad_value from rec)
select topic, "partition", "offset", bad_key, bad_value, lower(hex(value)) as value_hex from f where bad_key or bad_value
