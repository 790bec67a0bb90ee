"""A group that a second consumer takes over while the first is still writing."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from tests.compare import rows_of
from tests.expected import records_from, starts
from tidemark.plans import consume
from tidemark.sinks.fence import Fence, FencedError
from tidemark.sinks.output import LostRowsError, read_batches
from tidemark.sinks.state import AppendOnlyTable, StateStore
from tidemark.streaming.consumer import OUTPUT_SCHEMA, GroupConfig, JournaledConsumer, keeps_records, text_records

AT = datetime.datetime(2026, 3, 1, tzinfo=datetime.timezone.utc)


def test_only_the_last_holder_of_a_fence_can_go_on(spark, tmp_path):
    first = Fence(spark, f"{tmp_path}/steps", above=7)
    assert first.first and first.epoch == 8
    assert [first.step() for _ in range(4)] == [9, 10, 11, 12]
    second = Fence(spark, f"{tmp_path}/steps", above=7)
    assert not second.first and second.epoch == 13
    for _ in range(3):
        second.step()
        with pytest.raises(FencedError):
            first.step()
    assert Fence(spark, f"{tmp_path}/steps").epoch == 17


@pytest.mark.parametrize("change", range(1, 7))
def test_takeover_during_any_change_of_a_batch_loses_and_repeats_nothing(spark, tmp_path, monkeypatch, change):
    """The first consumer has begun its n-th change when the second takes over, and finishes that write only afterwards.

    Begun entries, output, delivered offsets, positions and retired entries are one change each.  The records are made up.
    """
    bounds = spark.createDataFrame([("t", 0, 0, 20, AT)], "topic string, partition int, earliest_offset long, latest_offset long, observed_at timestamp")
    rows = [(None, str(o).encode(), "t", 0, o, AT, 0) for o in range(20)]
    records = spark.createDataFrame(
        rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestamp_type int")

    def consumer():
        c = JournaledConsumer(spark, GroupConfig("g", ["t"], 10), StateStore(spark, f"{tmp_path}/state"), bounds, f"{tmp_path}/out",
                              batches_per_job=1)
        c.load_state()
        c.positions.setdefault(("t", 0), 0)
        c.starts.setdefault(("t", 0), 0)
        return c

    def output():
        return sorted(r.offset for r in read_batches(spark, f"{tmp_path}/out", OUTPUT_SCHEMA).collect())

    old = consumer()
    old.store.starts.append_rows([("g", "t", 0, 0, 1)])
    place, begun, new = AppendOnlyTable._for_append, [], []

    def interrupted(table):
        path = place(table)
        if table.fence is old.fence:
            begun.append(path)
            if len(begun) == change:
                new.append(consumer())
                new[0].recover(records)
        return path

    monkeypatch.setattr(AppendOnlyTable, "_for_append", interrupted)
    with pytest.raises(FencedError):
        old.process(records)
    assert len(begun) == change
    new[0].process(records)
    assert output() == list(range(20))
    with pytest.raises(FencedError):
        old.process(records)
    assert output() == list(range(20))
    last = consumer()
    assert last.positions == {("t", 0): 20} and not last.pending()


def test_redeployed_group_delivers_each_record_once(spark, sf0001):
    out = consume.take_over_running_group(spark, sf0001)
    assert rows_of(out) == records_from(sf0001, starts(sf0001, consume.DEFAULT_GROUP))


def test_output_that_lost_records_is_not_committed(spark, tmp_path):
    """Made-up records go through handlers that lose some, or the batch they belong to."""
    bounds = spark.createDataFrame([("t", 0, 0, 20, AT)], "topic string, partition int, earliest_offset long, latest_offset long, observed_at timestamp")
    rows = [(None, str(o).encode(), "t", 0, o, AT, 0) for o in range(20)]
    records = spark.createDataFrame(
        rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestamp_type int")
    c = JournaledConsumer(spark, GroupConfig("g", ["t"], 10), StateStore(spark, f"{tmp_path}/state"), bounds, f"{tmp_path}/out")
    c.load_state()
    c.positions[("t", 0)] = c.starts[("t", 0)] = 0

    def even(batch):
        return text_records(batch).where("offset % 2 = 0")

    def strayed(batch):
        return text_records(batch).withColumn("batch_key", F.when(F.col("offset") != 3, F.col("batch_key")))

    def offsets():
        return sorted(r.offset for r in read_batches(spark, f"{tmp_path}/out", OUTPUT_SCHEMA).collect())

    for handler, message in ((keeps_records(lambda b: even(b)), "20 records became 10"), (strayed, "1 of 20 output rows"),
                             (keeps_records(lambda b: even(b).limit(0)), "20 records became 0")):
        c.handler = handler
        with pytest.raises(LostRowsError, match=message):
            c.process(records)
        assert c.pending() and not offsets() and c.positions == {("t", 0): 0}
    c.handler = even  # filters on purpose
    assert c.recover(records) == 2
    assert offsets() == list(range(0, 20, 2)) and not c.pending()
