"""Approximate figures stay within their stated error of the exact answers."""

from __future__ import annotations

import pytest

from tests.compare import duck
from tidemark.plans import archive, journal


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_distinct_keys_within_error(spark, request, dataset):
    d = request.getfixturevalue(dataset)
    exact = dict(((t, p), n) for t, p, n in duck(d).sql(
        'select topic, "partition", count(distinct "key") from log_records group by all').fetchall())
    got = {(r[0], r[1]): r[2] for r in archive.approx_distinct_keys(spark, d).collect()}
    assert set(got) == set(exact)
    errs = [abs(got[k] - n) / max(n, 1) for k, n in exact.items()]
    assert max(errs) <= 0.10
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_hot_keys_cover_every_one_percent_key(spark, request, dataset):
    d = request.getfixturevalue(dataset)
    rows = duck(d).sql('''with r as (select distinct topic, "partition", "offset", "key" from log_records),
        t as (select topic, count(*) n from r group by topic)
        select r.topic, r."key", count(*) c, any_value(t.n) n from r join t using (topic) where r."key" is not null group by all''').fetchall()
    got = {(r[0], bytes(r[1])): r[2] for r in archive.approx_hot_keys(spark, d).collect()}
    for t, k, c, n in rows:
        if c >= 0.01 * n:
            assert (t, bytes(k)) in got
            assert abs(got[(t, bytes(k))] - c) <= 0.001 * n
        if c < 0.009 * n:
            assert (t, bytes(k)) not in got


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_size_quantiles_rank_error(spark, request, dataset):
    d = request.getfixturevalue(dataset)
    rows = duck(d).sql('''select topic, list(octet_length(value) order by octet_length(value)) from
        (select distinct topic, "partition", "offset", value from log_records) where value is not null group by topic''').fetchall()
    got = {r[0]: (r[1], r[2], r[3]) for r in archive.approx_record_size_quantiles(spark, d).collect()}
    for topic, sizes in rows:
        n = len(sizes)
        for q, v in zip((0.5, 0.9, 0.99), got[topic]):
            exact_rank = q * n
            lo = sum(s < v for s in sizes)
            hi = sum(s <= v for s in sizes)
            assert lo - 0.01 * n <= exact_rank <= hi + 0.01 * n


def test_latency_quantiles_rank_error(spark, sf001):
    lat = journal.batch_latency(spark, sf001).where("latency_ms is not null")
    exact = {}
    for r in lat.collect():
        exact.setdefault(r["group_id"], []).append(r["latency_ms"])
    got = {r[0]: r for r in journal.approx_batch_latency_quantiles(spark, sf001).collect()}
    assert set(got) == set(exact)
    for g, vals in exact.items():
        vals.sort()
        n = len(vals)
        assert got[g]["batches"] == n
        for q, v in ((0.5, got[g]["p50_ms"]), (0.95, got[g]["p95_ms"])):
            lo = sum(x < v for x in vals)
            hi = sum(x <= v for x in vals)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1
