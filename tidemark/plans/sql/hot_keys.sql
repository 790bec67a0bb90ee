-- Top ten non-null keys by record count per topic (ties by key bytes).
with rec as (select distinct * from log_records), tot as (select topic, count(*) as n from rec group by topic),
c as (select topic, "key", count(*) as records from rec where "key" is not null group by all),
r as (select *, row_number() over (partition by topic order by records desc, "key") as rank from c)
select r.topic, r.rank::int as rank, r."key", r.records, r.records / tot.n as share from r join tot using (topic) where r.rank <= 10
