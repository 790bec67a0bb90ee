"""Steps over many records must not hold a task's whole input, or tables far larger than it, in memory."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from tests.compare import rows_of
from tidemark import schemas
from tidemark.operators import archive
from tidemark.sinks.state import AppendOnlyTable, StateStore
from tidemark.streaming.consumer import GroupConfig, JournaledConsumer

AT = datetime.datetime(2026, 3, 1, tzinfo=datetime.timezone.utc)


def steps(df, capsys) -> list[str]:
    """The plan's steps from the last to the first, as ``explain`` prints them; as planned, if the frame has run already."""
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[-1].splitlines()


def place(found: list[str], name: str) -> list[int]:
    return [i for i, step in enumerate(found) if name in step]


@pytest.fixture
def records(spark):
    """Made-up records, each archived twice: key a is deleted at last, b lives on, and offset 4 is not UTF-8."""
    rows = [(b"a", b"1", 0), (b"a", b"2", 1), (b"b", None, 2), (b"b", b"3", 3), (b"c", b"\xff", 4), (b"a", None, 5)]
    return spark.createDataFrame([(k, v, "t", 0, o, AT + datetime.timedelta(seconds=o), 0) for k, v, o in rows] * 2, schemas.RECORDS)


def test_payloads_are_not_compared_within_an_input_split(records, capsys):
    clean, quarantine = archive.utf8_split(records)
    assert sorted(r.offset for r in clean.collect()) == [0, 1, 2, 3, 5]
    assert [(r.offset, r.value_hex) for r in quarantine.collect()] == [(4, "ff")]
    for part in (clean, quarantine):
        found = steps(part, capsys)
        assert max(place(found, "Aggregate")) < min(place(found, "Exchange"))


def test_deleted_keys_are_found_without_sorting(spark, records, capsys):
    out = archive.tombstone_keys(records)
    assert rows_of(out) == rows_of(spark.createDataFrame([("t", 0, b"a", 5, AT + datetime.timedelta(seconds=5), 2)], out.schema))
    assert not place(steps(out, capsys), "Sort")


def test_recovery_shuffles_records_and_not_their_bitmaps(spark, tmp_path, monkeypatch, capsys):
    """Twenty made-up records whose two batches were begun and never written."""
    bounds = spark.createDataFrame([("t", 0, 0, 20, AT)], schemas.BOUNDS)
    rows = spark.createDataFrame([(None, str(o).encode(), "t", 0, o, AT, 0) for o in range(20)], schemas.RECORDS)
    c = JournaledConsumer(spark, GroupConfig("g", ["t"], 10), StateStore(spark, f"{tmp_path}/state"), bounds, f"{tmp_path}/out")
    c.load_state()
    c._append_journal([("one", "t", 0, 0, 10), ("two", "t", 0, 10, 20)], 1)
    append, noted = AppendOnlyTable.append, []

    def watched(table, df, control_rows=True):
        if table is c.store.delivered:
            noted.append((steps(df, capsys), control_rows))
        append(table, df, control_rows)

    monkeypatch.setattr(AppendOnlyTable, "append", watched)
    assert c.recover(rows) == 2
    [(found, in_one_task)] = noted
    assert not in_one_task
    assert max(place(found, "bitmap_construct_agg")) < min(place(found, "Exchange"))
    bits = c.store.delivered.read().groupBy("first_seq").agg(F.sum(F.bitmap_count("bits")))
    assert sorted(map(tuple, bits.collect())) == [(1, 10), (2, 10)]
