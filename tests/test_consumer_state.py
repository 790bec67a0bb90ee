"""What a consumer keeps: output made valid by its manifest, bitmaps of offsets, tables that compact themselves."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from tidemark.functions.bitmaps import block_of, in_bits, offsets_as_bits
from tidemark.sinks import files
from tidemark.sinks.output import manifest, read_batches, write_batches
from tidemark.sinks.state import AppendOnlyTable, StateStore
from tidemark.streaming.consumer import OUTPUT_SCHEMA, GroupConfig, JournaledConsumer

ROWS = StructType([StructField("n", IntegerType()), StructField("batch_key", StringType())])


def test_output_is_switched_whole_by_the_manifest(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "out")

    def rows(*values):
        return spark.createDataFrame(list(values), ROWS)

    def seen():
        return sorted(map(tuple, read_batches(spark, root, ROWS).collect()))

    assert seen() == []
    write_batches(rows((1, "0012"), (2, "0012"), (3, "b")), root, ["0012", "b"])
    before = [(1, "0012"), (2, "0012"), (3, "b")]
    assert seen() == before
    with monkeypatch.context() as m:
        m.setattr(AppendOnlyTable, "append_rows", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            write_batches(rows((9, "0012")), root, ["0012"])
    assert seen() == before  # all is written, but not yet valid
    write_batches(rows((4, "0012")), root, ["0012", "b"])
    assert seen() == [(4, "0012")]  # and a batch without rows is empty now


def test_bitmaps_hold_exactly_their_offsets(spark):
    offsets = [0, 1, 7, 8, 32767, 32768, 32769, 65536, (1 << 40) + 5]
    kept = spark.createDataFrame([(o,) for o in offsets], "offset long").groupBy(block_of("offset").alias("block")).agg(
        offsets_as_bits("offset").alias("bits"))
    asked = spark.createDataFrame([(o + d,) for o in offsets for d in (0, 2) if o + d >= 0], "offset long").distinct()
    found = asked.withColumn("block", block_of("offset")).join(kept, "block", "left").where(in_bits("offset", "bits"))
    assert {r.offset for r in found.collect()} == set(offsets)


class Stopped(RuntimeError):
    pass


def test_state_stays_small_and_survives_a_stop_while_it_is_compacted(spark, tmp_path, monkeypatch):
    """Twelve micro-batches with late and repeated records, made up here; tables are compacted at four files."""
    at = datetime.datetime(2026, 3, 1, tzinfo=datetime.timezone.utc)
    bounds = spark.createDataFrame([("t", 0, 0, 100, at)], "topic string, partition int, earliest_offset long, latest_offset long, observed_at timestamp")
    monkeypatch.setattr(JournaledConsumer.compact_state, "__defaults__", (4,))

    def consumer():
        c = JournaledConsumer(spark, GroupConfig("g", ["t"], 10), StateStore(spark, f"{tmp_path}/state"), bounds, f"{tmp_path}/out")
        c.load_state()
        c.positions.setdefault(("t", 0), 0)
        c.starts.setdefault(("t", 0), 0)
        return c

    def records(offsets):
        rows = [(None, str(o).encode(), "t", 0, o, at, 0) for o in offsets]
        return spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestamp_type int")

    c = consumer()
    c.store.starts.append_rows([("g", "t", 0, 0, 1)])
    sent = [range(5 * i, 5 * i + 5, 1 + i % 2) for i in range(6)] + [range(30)]
    for i, offsets in enumerate(sent):
        if i == 4:
            with monkeypatch.context() as m:
                m.setattr(AppendOnlyTable, "replace", lambda *_: (_ for _ in ()).throw(Stopped()))
                with pytest.raises(Stopped):
                    c.compact_state(1)
            c = consumer()
        c.process(records(offsets))
    delivered = [r.offset for r in read_batches(spark, f"{tmp_path}/out", OUTPUT_SCHEMA).collect()]
    assert sorted(delivered) == list(range(30))
    c = consumer()
    assert c.positions[("t", 0)] == 30 and not c.pending()
    tables = (c.store.journal, c.store.offsets, c.store.delivered, manifest(spark, f"{tmp_path}/out"))
    assert all(files.count_files(spark, t.current_path()) <= 8 for t in tables)
    # One row per block and compaction, however many records.
    assert c.store.delivered.read().count() <= 4
    begun = c.store.journal.read().unionByName(c.store.retired.read())
    assert begun.where(F.col("status") == 2).select("batch_key").distinct().count() >= len(sent)
