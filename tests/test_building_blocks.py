"""Scans, range joins and interval merging against brute force on small, odd inputs."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import rows_of
from tidemark.functions.ranges import join_records_to_ranges, merge_intervals
from tidemark.functions.scan import prefix_scan

KEYS = ["k"]


def _df(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


@pytest.mark.parametrize("how", ["max", "min", "sum", "last"])
@pytest.mark.parametrize("descending", [False, True])
def test_prefix_scan_matches_a_plain_loop(spark, how, descending):
    rnd = random.Random(7)
    rows = []
    for k in ("a", "b", "hot"):
        n = 400 if k == "hot" else 15
        offs = sorted(rnd.sample(range(0, 5000), n))
        rows += [(k, o, rnd.randint(-50, 50)) for o in offs]
    df = _df(spark, rows, "k string, o long, v long")
    got = rows_of(prefix_scan(df, KEYS, ["o"], "v", "r", how=how, descending=descending, width=64).select("k", "o", "r"))
    want = []
    for k in ("a", "b", "hot"):
        seq = sorted([r for r in rows if r[0] == k], key=lambda r: r[1], reverse=descending)
        for i, r in enumerate(seq):
            before = [x[2] for x in seq[:i]]
            if how == "last":
                res = before[-1] if before else None
            elif how == "sum":
                res = sum(before)
            elif not before:
                res = None
            else:
                res = max(before) if how == "max" else min(before)
            want.append((k, r[1], res))
    assert got == sorted(want, key=repr)


intervals = st.lists(
    st.tuples(st.sampled_from(["x", "y"]), st.integers(0, 300), st.integers(0, 80)), min_size=0, max_size=40
)


@settings(max_examples=15, deadline=None)
@given(intervals)
def test_merge_intervals_is_the_union(spark, ivs):
    rows = [(k, a, a + n) for k, a, n in ivs]
    df = _df(spark, rows, "k string, from_offset long, until_offset long")
    got = rows_of(merge_intervals(df, KEYS).select("k", "from_offset", "until_offset"))
    want = []
    for k in ("x", "y"):
        pts = sorted({o for kk, a, b in rows if kk == k for o in range(a, b)})
        run = None
        for o in pts:
            if run and o == run[1]:
                run[1] = o + 1
            else:
                if run:
                    want.append((k, run[0], run[1]))
                run = [o, o + 1]
        if run:
            want.append((k, run[0], run[1]))
    assert got == sorted(want, key=repr)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(-5, 400), st.integers(0, 300)), max_size=25))
def test_range_join_finds_every_containing_range(spark, ranges):
    recs = [("t", p, o) for p in range(3) for o in range(0, 400, 3)] + [("t", 1, 7)]  # a repeated row
    rdf = _df(spark, [("t", p, a, a + n, i) for i, (p, a, n) in enumerate(ranges)],
              "topic string, partition int, from_offset long, until_offset long, rid int")
    df = _df(spark, recs, "topic string, partition int, offset long")
    got = rows_of(join_records_to_ranges(df, rdf).select("partition", "offset", "rid"))
    want = sorted(
        [(p, o, i) for (_t, p, o) in recs for i, (rp, a, n) in enumerate(ranges) if rp == p and a <= o < a + n], key=repr
    )
    assert got == want
    semi = rows_of(join_records_to_ranges(df, rdf, how="left_semi").select("partition", "offset"))
    assert semi == sorted([(p, o) for (_t, p, o) in recs if any(rp == p and a <= o < a + n for rp, a, n in ranges)], key=repr)


def test_long_range_spreads_over_many_join_keys(spark):
    from tidemark.functions.ranges import bucket_ranges

    ranges = spark.createDataFrame([("t", 0, 0, 10**9), ("t", 0, 5, 15)], "topic string, partition int, from_offset long, until_offset long")
    buckets = {r[0]: r[1] for r in bucket_ranges(ranges).groupBy("until_offset").count().collect()}
    assert 500 < buckets[10**9] <= 1026 and buckets[15] <= 2


def test_overlap_of_a_long_and_a_short_batch(spark):
    from tidemark import schemas
    from tidemark.operators.journal import overlapping_batches

    rows = [("g", "a", "t", 0, 0, 10**9, 2, 1, None), ("g", "b", "t", 0, 77, 78, 2, 2, None), ("g", "c", "t", 0, 10**9 - 3, 10**9 + 5, 2, 3, None)]
    found = overlapping_batches(spark.createDataFrame(rows, schemas.JOURNAL)).select("batch_a", "batch_b", "overlap").collect()
    assert sorted(map(tuple, found)) == [("a", "b", 1), ("a", "c", 3)]


def test_repeated_open_ended_request_names_the_other(spark):
    from tidemark.operators.ranges import validate_range_requests

    requests = spark.createDataFrame([(i, "t", 0, 5, None) for i in (1, 2, 3)] + [(4, "t", 0, 6, 7)],
                                     "request_id long, topic string, partition int, from_offset long, until_offset long")
    bounds = spark.createDataFrame([("t", 0, 0, 100)], "topic string, partition int, earliest_offset long, latest_offset long")
    found = {r.request_id: r.duplicate_of for r in validate_range_requests(requests, bounds).collect()}
    assert found == {1: 2, 2: 1, 3: 1, 4: None}


def test_printed_record_stays_on_one_line(spark, tmp_path):
    from tidemark.sinks.output import print_lines

    print_lines(spark.createDataFrame([("a\nb", "c\\n\r"), (None, "d")], "key string, value string"), f"{tmp_path}/lines")
    lines = sorted(r.value for r in spark.read.text(f"{tmp_path}/lines").collect())
    assert lines == ["key=a\\nb value=c\\\\n\\r", "key=null value=d"]
