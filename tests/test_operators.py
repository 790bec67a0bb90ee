"""Operators on small hand-made inputs, including the documented edge cases."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.compare import rows_of
from tidemark import schemas
from tidemark.functions.text import decode_utf8, is_valid_utf8
from tidemark.operators import journal as jops
from tidemark.operators import ranges as rops
from tidemark.operators import start as sops
from tidemark.sources import kafka

T0 = dt.datetime(2026, 3, 1)


def journal(spark, rows):
    """Rows of (group, batch, topic, partition, from, until, status, seq)."""
    return spark.createDataFrame([(*r, T0 + dt.timedelta(seconds=r[7])) for r in rows], schemas.JOURNAL)


def offsets(spark, rows):
    """Rows of (group, topic, partition, next_offset, seq)."""
    return spark.createDataFrame([(*r, T0, None) for r in rows], schemas.OFFSETS)


def bounds(spark, rows):
    return spark.createDataFrame([(*r, T0) for r in rows], schemas.BOUNDS)


def test_decode_keeps_nulls_and_replaces_bad_bytes(spark):
    df = spark.createDataFrame([(None,), (bytearray(b""),), (bytearray(b"a\xff"),), (bytearray("é".encode()),)], "b binary")
    got = [tuple(r) for r in df.select(decode_utf8("b"), is_valid_utf8("b")).collect()]
    assert got == [(None, True), ("", True), ("a�", False), ("é", True)]


@pytest.mark.parametrize(
    "finished, frontier, highest",
    [
        ([(0, 10), (10, 20), (30, 40)], 20, 40),
        ([(10, 20)], 0, 20),
        ([(0, 15), (5, 10), (15, 25)], 25, 25),
    ],
)
def test_commit_frontier_examples(spark, finished, frontier, highest):
    j = journal(spark, [("g", f"b{i}", "t", 0, a, b, 2, i + 1) for i, (a, b) in enumerate(finished)])
    o = offsets(spark, [("g", "t", 0, 0, 0)])
    r = jops.commit_frontier(o, j).collect()[0]
    assert (r["base_offset"], r["frontier"], r["highest"]) == (0, frontier, highest)


def test_rate_limited_slices_tile_the_backlog(spark):
    b = spark.createDataFrame([("g", "t", 0, 10, 0, 25)], "group_id string, topic string, partition int, cap long, start long, end long")
    got = [(r["slice_no"], r["from_offset"], r["until_offset"]) for r in rops.slice_ranges(b, ["group_id", "topic", "partition"]).orderBy("slice_no").collect()]
    assert got == [(0, 0, 10), (1, 10, 20), (2, 20, 25)]


def test_long_backlog_is_sliced_exactly(spark):
    b = spark.createDataFrame([("g", "t", 0, 3, 5, 100_005)], "group_id string, topic string, partition int, cap long, start long, end long")
    s = rops.slice_ranges(b, ["group_id", "topic", "partition"])
    agg = s.selectExpr("count(*)", "sum(until_offset - from_offset)", "min(from_offset)", "max(until_offset)").first()
    assert tuple(agg) == (33334, 100_000, 5, 100_005)


def test_clamp_only_changes_expired_positions(spark):
    o = offsets(spark, [("g", "t", 0, 4, 1), ("g", "t", 1, 5, 1), ("g", "t", 2, 6, 1)])
    b = bounds(spark, [("t", p, 5, 50) for p in range(3)])
    got = [(r["partition"], r["next_offset"]) for r in sops.clamp_expired_offsets(b, o).collect()]
    assert got == [(0, 5)]


@pytest.mark.parametrize("stored, end, want", [(20, 10, 20), (20, 20, 20), (20, 30, 30), (None, 10, 10)])
def test_commit_is_forward_only(spark, stored, end, want):
    o = offsets(spark, [("g", "t", 0, stored, 1)] if stored is not None else [])
    j = journal(spark, [("g", "b", "t", 0, 0, end, 2, 1)]).select("group_id", "topic", "partition", "until_offset")
    r = sops.commit_offsets(o, j).collect()[0]
    assert r["next_offset"] == want
    assert r["changed"] == (stored is None or want != stored)


def test_retiring_a_different_range_leaves_the_entry_pending(spark):
    j = journal(spark, [("g", "b", "t", 0, 0, 10, 1, 1), ("g", "b", "t", 0, 0, 9, 2, 2)])
    pend = [(r["from_offset"], r["until_offset"]) for r in jops.journal_pending(j).collect()]
    assert pend == [(0, 10)]


def test_equal_seq_retired_wins(spark):
    j = journal(spark, [("g", "b", "t", 0, 0, 10, 1, 3), ("g", "b", "t", 0, 0, 10, 2, 3)])
    assert jops.journal_pending(j).count() == 0


def test_reset_policy_is_lowercased_but_not_trimmed(spark):
    b = bounds(spark, [("t", 0, 5, 50)])
    o = offsets(spark, [("g", "t", 0, 20, 1)])
    req = spark.createDataFrame([("g", "t", "SMALLEST"), ("h", "t", "earliest"), ("i", "t", " smallest")], "group_id string, topic string, policy string")
    got = {r["group_id"]: r["next_offset"] for r in sops.reset_offsets(b, o, req).collect()}
    assert got == {"g": 5, "h": 50, "i": 50}


def test_resolve_start_decision_table(spark):
    groups = spark.createDataFrame(
        [
            ("keep", ["t"], None, None, 10, 500, 1, None, T0),
            ("smallest", ["t"], "SMALLEST", None, 10, 500, 1, None, T0),
            ("earliest", ["t"], "earliest", None, 10, 500, 1, None, T0),
            ("partial", ["t"], None, None, 10, 500, 1, None, T0),
            ("missing", ["t"], None, "earliest", 10, 500, 1, None, T0),
            ("bad", ["t", "nope"], None, None, 10, 500, 1, None, T0),
        ],
        schemas.GROUPS,
    )
    b = bounds(spark, [("t", 0, 5, 50), ("t", 1, 5, 50)])
    o = offsets(spark, [
        ("keep", "t", 0, 3, 1), ("keep", "t", 1, 70, 1),
        ("smallest", "t", 0, 20, 1), ("smallest", "t", 1, 20, 1),
        ("earliest", "t", 0, 20, 1), ("earliest", "t", 1, 20, 1),
        ("partial", "t", 0, 20, 1),
        ("missing", "t", 0, 20, 1),
    ])
    got = {(r["group_id"], r["partition"]): (r["start_offset"], r["action"]) for r in sops.resolve_start_offsets(groups, b, o).collect()}
    assert got == {
        ("keep", 0): (5, "clamp"), ("keep", 1): (70, "keep"),
        ("smallest", 0): (5, "reset_earliest"), ("smallest", 1): (5, "reset_earliest"),
        ("earliest", 0): (50, "reset_latest"), ("earliest", 1): (50, "reset_latest"),
        ("partial", 0): (50, "init_latest"), ("partial", 1): (50, "init_latest"),
        ("missing", 0): (20, "keep"), ("missing", 1): (5, "init_earliest"),
    }


def test_list_partitions_rejects_unknown_topic(spark):
    b = bounds(spark, [("t", 0, 5, 50), ("u", 0, 1, 1)])
    assert sorted(tuple(r) for r in sops.list_partitions(b, ["t", "u"]).collect()) == [("t", 0), ("u", 0)]
    with pytest.raises(sops.UnknownTopicError):
        sops.list_partitions(b, ["t", "T"])


def test_overlapping_batches_counts_each_shared_offset_once(spark):
    j = journal(spark, [
        ("g", "a", "t", 0, 0, 100, 2, 1),
        ("g", "b", "t", 0, 50, 60, 2, 2),
        ("g", "b", "t", 0, 55, 70, 2, 3),   # overlaps its own batch's other range
        ("g", "c", "t", 0, 100, 110, 1, 4),  # touches but does not overlap
        ("g", "d", "t", 0, 5, 5, 1, 5),      # empty
    ])
    got = rows_of(jops.overlapping_batches(j).select("batch_a", "batch_b", "overlap"))
    assert got == [("a", "b", 20)]


def test_out_of_order_completions_counts_overtakers(spark):
    # done order: [10,20) first, then [0,10), then [20,30); [0,10) was overtaken once
    j = journal(spark, [
        ("g", "a", "t", 0, 0, 10, 2, 5), ("g", "b", "t", 0, 10, 20, 2, 3), ("g", "c", "t", 0, 20, 30, 2, 7),
        ("g", "d", "t", 0, 30, 30, 2, 1),
    ])
    got = rows_of(jops.out_of_order_completions(j).select("batch_key", "done_seq", "overtaken_by"))
    assert got == [("a", 5, 1)]


def test_kafka_options_are_well_formed():
    opts = kafka.stream_options("b:9092", [("t", 1, 5), ("t", 0, 7), ("u", 2, 0)], 1000)
    assert opts["assign"] == '{"t": [0, 1], "u": [2]}'
    assert opts["startingOffsets"] == '{"t": {"0": 7, "1": 5}, "u": {"2": 0}}'
    assert opts["maxOffsetsPerTrigger"] == "1000"
    r = kafka.range_read_options("b:9092", [("t", 0, 0, 10), ("t", 0, 5, 15), ("t", 1, 0, 1)])
    assert r["startingOffsets"] == '{"t": {"0": 0, "1": 0}}'
    assert r["endingOffsets"] == '{"t": {"0": 15, "1": 1}}'


def test_out_of_order_counts_match_brute_force_across_leaves(spark):
    import random

    rnd = random.Random(3)
    rows = []
    seq = 0
    for i in range(300):
        f = rnd.randint(0, 200) * 10
        seq += rnd.randint(1, 3)
        rows.append(("g", f"b{i}", "t", i % 2, f, f + 10, 2, seq))
    j = journal(spark, rows)
    got = {(r["batch_key"]): r["overtaken_by"] for r in jops.out_of_order_completions(j, leaf=8).collect()}
    want = {}
    for a in rows:
        n = sum(1 for b in rows if b[3] == a[3] and b[4] > a[4] and b[7] < a[7])
        if n:
            want[a[1]] = n
    assert got == want


def test_range_read_pushes_offsets_to_the_scan_and_broadcasts_ranges(spark, sf0001):
    from tidemark.sources.tables import LogTables

    recs = LogTables(spark, sf0001).records()
    df = rops.read_offset_ranges(recs, [("shop.orders.v2", 0, 100, 110), ("shop.orders.v2", 1, 0, 1)], spark)
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    plan = buf.getvalue()
    assert "GreaterThanOrEqual(offset,100)" in plan and "LessThan(offset,110)" in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def _uncovered(lo, hi, merged):
    return (hi - lo) - sum(max(0, min(u, hi) - max(f, lo)) for f, u in merged)


def _merge(ranges):
    out = []
    for f, u in sorted(r for r in ranges if r[0] < r[1]):
        if out and f <= out[-1][1]:
            out[-1][1] = max(out[-1][1], u)
        else:
            out.append([f, u])
    return out


def test_commit_gap_audit_examples(spark):
    o = offsets(spark, [
        ("g", "t", 0, 0, 1),
        ("g", "t", 0, 10, 2),    # [0,10) retired by two overlapping ranges
        ("g", "t", 0, 30, 3),    # [10,30): [20,30) only pending -> 10 uncovered
        ("g", "t", 0, 30, 3),    # exact repeat
        ("g", "t", 0, 5, 4),     # rewind: not a step
        ("g", "t", 0, 20, 5),    # [5,20) covered again by the earlier ranges
        ("g", "t", 1, 7, 1),
        ("g", "t", 1, 9, 1),     # equal seq, larger position: step [7,9) uncovered
        ("h", "t", 0, 100, 1),
        ("h", "t", 0, 200, 2),   # another group's batches do not count
    ])
    j = journal(spark, [
        ("g", "a", "t", 0, 0, 6, 2, 1),
        ("g", "b", "t", 0, 4, 20, 2, 2),
        ("g", "c", "t", 0, 20, 30, 1, 3),
        ("g", "d", "t", 0, 30, 30, 2, 4),
        ("g", "e", "t", 0, 100, 200, 2, 5),
    ])
    got = rows_of(jops.commit_gap_audit(o, j).select("group_id", "partition", "seq", "previous_offset", "next_offset", "uncovered"))
    assert got == [("g", 0, 3, 10, 30, 10), ("g", 1, 1, 7, 9, 2), ("h", 0, 2, 100, 200, 100)]


def test_commit_gap_audit_matches_brute_force_across_buckets(spark):
    import random

    rnd = random.Random(11)
    hist, jrows = [], []
    for p in range(3):
        pos, seq = rnd.randint(0, 10) * 30_000, 0
        for _ in range(60):
            seq += rnd.randint(0, 2)
            step = rnd.choice([0, 7, 30_000, 70_000, 200_000, -40_000])
            pos = max(0, pos + step)
            hist.append(("g", "t", p, pos, seq))
        for i in range(80):
            f = rnd.randint(0, 120) * 25_000 + rnd.randint(0, 3)
            jrows.append(("g", f"b{p}-{i}", "t", p, f, f + rnd.choice([0, 5, 25_000, 90_000]), rnd.choice([1, 2, 2]), i))
    hist += hist[:5]
    o, j = offsets(spark, hist), journal(spark, jrows)
    got = {(r["partition"], r["seq"], r["next_offset"]): (r["previous_offset"], r["uncovered"])
           for r in jops.commit_gap_audit(o, j).collect()}
    want = {}
    for p in range(3):
        merged = _merge([(r[4], r[5]) for r in jrows if r[3] == p and r[6] == 2])
        rows = sorted({h for h in hist if h[2] == p}, key=lambda h: (h[4], h[3]))
        for prev, cur in zip(rows, rows[1:]):
            if cur[3] > prev[3]:
                n = _uncovered(prev[3], cur[3], merged)
                if n > 0:
                    want[(p, cur[4], cur[3])] = (prev[3], n)
    assert want and got == want


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_commit_gaps_add_up_to_coverage_gaps_without_rewinds(spark, request, dataset):
    from pyspark.sql import functions as F

    from tidemark.plans import journal as jplans
    from tidemark.plans import positions as pplans

    tables_dir = request.getfixturevalue(dataset)
    keys = ["group_id", "topic", "partition"]
    rewound = pplans.backward_commits(spark, tables_dir).select(*keys).distinct()
    by_commit = jplans.commit_gap_audit(spark, tables_dir).groupBy(*keys).agg(F.sum("uncovered").alias("n"))
    by_gap = jplans.coverage_gaps(spark, tables_dir).groupBy(*keys).agg(
        F.sum(F.col("until_offset") - F.col("from_offset")).alias("n")
    )
    got = rows_of(by_commit.join(rewound, keys, "left_anti"))
    want = rows_of(by_gap.join(rewound, keys, "left_anti"))
    assert got and got == want
