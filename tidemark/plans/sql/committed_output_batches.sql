-- Per batch, the latest successful attempt.
with m as (select distinct * from output_manifest where has_success),
w as (select *, row_number() over (partition by group_id, batch_key order by attempt desc, written_at desc, path desc) rn from m)
select group_id, batch_key, attempt, path, written_at from w where rn = 1
