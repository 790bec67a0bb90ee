"""Jobs that return decoded text, against Python's own UTF-8 decoding of the raw rows."""

from __future__ import annotations

import pytest

from tests.compare import duck, rows_of
from tests.expected import text
from tidemark.plans import archive, journal


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_decode_records_keeps_every_row(spark, request, dataset):
    d = request.getfixturevalue(dataset)
    raw = duck(d).sql('select topic, "partition", "offset", "timestamp", "key", value from log_records').fetchall()
    want = sorted(((t, p, o, text(k), text(v)) for t, p, o, _ts, k, v in raw), key=repr)
    got = rows_of(archive.decode_records(spark, d).select("topic", "partition", "offset", "key", "value"))
    assert got == want


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_read_requested_ranges_against_brute_force(spark, request, dataset):
    d = request.getfixturevalue(dataset)
    con = duck(d)
    bounds = {(t, p): (e, l) for t, p, e, l in con.sql('select topic, "partition", earliest_offset, latest_offset from partition_bounds').fetchall()}
    reqs = []
    for _id, t, p, f, u in con.sql('select request_id, topic, "partition", from_offset, until_offset from range_requests').fetchall():
        if u is None or f < 0 or f >= u or (t, p) not in bounds:
            continue
        e, l = bounds[(t, p)]
        if e <= f and u <= l:
            reqs.append((t, p, f, u))
    recs = con.sql('select distinct topic, "partition", "offset", "key", value from log_records').fetchall()
    want = []
    for t, p, o, k, v in recs:
        n = sum(1 for rt, rp, f, u in reqs if rt == t and rp == p and f <= o < u)
        if n:
            want.append((t, p, o, text(k), text(v), n))
    got = rows_of(journal.read_requested_ranges(spark, d))
    assert got == sorted(want, key=repr)


def test_daily_loads_deliver_what_the_log_gained(spark, sf0001, tmp_path):
    from tests.compare import duck, rows_of
    from tests.expected import text
    from tidemark.plans.consume import daily_incremental_load

    con = duck(sf0001)
    days = con.sql('''select cast(observed_at as date), topic, "partition", max(earliest_offset), max(latest_offset)
        from bounds_history group by all order by 1''').fetchall()
    records = con.sql('select distinct topic, "partition", "offset", "key", value from log_records').fetchall()
    saved, expected = {}, []
    for day, topic, partition, earliest, latest in days:
        begin = max(saved.get((topic, partition), earliest), earliest)
        expected += [(day, t, p, o, text(k), text(v)) for t, p, o, k, v in records if (t, p) == (topic, partition) and begin <= o < latest]
        saved[topic, partition] = max(begin, latest)
    state = str(tmp_path / "loads")
    assert rows_of(daily_incremental_load(spark, sf0001, state)) == sorted(expected, key=repr)
    assert rows_of(daily_incremental_load(spark, sf0001, state)) == sorted(expected, key=repr)
