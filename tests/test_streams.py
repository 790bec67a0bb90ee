"""Streams restarted on their checkpoint add nothing twice, even when the source redelivers rows."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import duck, norm, rows_of, sql_rows
from tidemark import schemas
from tidemark.plans import streams
from tidemark.streaming import monitors
from tidemark.streaming.unique import add_to_runs


def _write_part(spark, rows, folder, name):
    spark.createDataFrame(rows, schemas.RECORDS).coalesce(1).write.parquet(os.path.join(folder, name))


def test_dedupe_stream_is_exactly_once_across_a_restart(spark, sf0001, tmp_path):
    # The second delivery re-sends rows of the first, as an archive that redelivers does.
    raw = spark.read.parquet(f"{sf0001}/log_records.parquet").collect()
    half = len(raw) // 2
    first, second = raw[:half], raw[half:] + raw[:50]  # the second delivery repeats 50 earlier rows
    src = str(tmp_path / "src")
    out, cp = str(tmp_path / "table"), str(tmp_path / "cp")
    _write_part(spark, first, src, "part=1")
    monitors.run_dedupe_records(spark.readStream.schema(schemas.RECORDS).option("recursiveFileLookup", "true").parquet(src),
                                out, cp, {"availableNow": True}).awaitTermination()
    _write_part(spark, second, src, "part=2")
    q = monitors.run_dedupe_records(spark.readStream.schema(schemas.RECORDS).option("recursiveFileLookup", "true").parquet(src),
                                    out, cp, {"availableNow": True})
    q.awaitTermination()
    # The state has a row per block of offsets and not per record.
    assert 0 < sum(s["numRowsTotal"] for s in q.lastProgress["stateOperators"]) <= 3 * spark.read.parquet(out).select("topic", "partition").distinct().count()
    got = rows_of(spark.read.schema(schemas.RECORDS).parquet(out))
    want = sorted({tuple(r) for r in duck(sf0001).sql("select distinct * from log_records").fetchall()}, key=repr)
    assert got == sorted((tuple(norm(x) for x in r) for r in want), key=repr)


def test_changelog_upsert_ignores_arrival_order(spark, sf0001, tmp_path):
    raw = spark.read.parquet(f"{sf0001}/log_records.parquet").where("topic = 'inventory.snapshot'").collect()
    raw.sort(key=lambda r: -r["offset"])  # newest first: older values arrive after newer ones and tombstones
    src = str(tmp_path / "src")
    for i in range(3):
        _write_part(spark, raw[i::3], src, f"part={i}")
    s = spark.readStream.schema(schemas.RECORDS).option("recursiveFileLookup", "true").option("maxFilesPerTrigger", "1").parquet(src)
    q, table = monitors.run_changelog_upsert(spark, s, "inventory.snapshot", str(tmp_path / "t"), str(tmp_path / "cp"),
                                             {"availableNow": True})
    q.awaitTermination()
    got = rows_of(monitors.changelog_view(table))
    sql = (
        "with w as (select topic, \"partition\", \"key\", \"offset\", value, row_number() over (partition by topic, "
        "\"partition\", \"key\" order by \"offset\" desc) rn from log_records where topic = 'inventory.snapshot' and "
        "\"key\" is not null) select topic, \"partition\", \"key\", \"offset\", value from w where rn = 1 and value is not null"
    )
    assert got == sql_rows(sf0001, sql, ["topic", "partition", "key", "offset", "value"])


def test_merge_that_stops_before_the_switch_loses_nothing(spark, tmp_path, monkeypatch):
    from tidemark.streaming.tables import BucketedMergedTable

    def newest(df):
        return df.groupBy("k").agg(F.max_by("v", "at").alias("v"), F.max("at").alias("at"))

    def rows(*values):
        return spark.createDataFrame(list(values), "k int, v string, at int")

    table = BucketedMergedTable(spark, str(tmp_path / "t"), rows((1, "a", 1)).schema, newest, ["k"], buckets=4)
    table.merge(rows(*[(k, "old", 1) for k in range(20)]))
    with monkeypatch.context() as m:
        m.setattr(table.current, "append", lambda df: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            table.merge(rows((3, "new", 2), (21, "new", 2)))
    assert {r.k: r.v for r in table.read().collect()} == {k: "old" for k in range(20)}
    table.merge(rows((3, "new", 2), (21, "new", 2)))
    assert {r.k: r.v for r in table.read().collect()} == {**{k: "old" for k in range(20)}, 3: "new", 21: "new"}


def test_lag_monitor_goes_on_from_its_table_and_ignores_older_news(spark, sf0001, tmp_path):
    state = str(tmp_path / "state")
    first = rows_of(streams.stream_lag_monitor(spark, sf0001, state))
    assert first and rows_of(streams.stream_lag_monitor(spark, sf0001, state)) == first
    # Every commit again, each in a stream of its own, on the stored table.
    commits = spark.readStream.schema(schemas.OFFSETS).parquet(f"{sf0001}/{{group_offsets.parquet}}")
    ends = spark.readStream.schema(schemas.BOUNDS).parquet(f"{sf0001}/{{bounds_history.parquet}}").where("observed_at < '1970-01-02'")
    q, table = monitors.run_lag_monitor(spark, commits, ends, f"{state}/table", str(tmp_path / "other"), {"availableNow": True})
    q.awaitTermination()
    assert rows_of(table.read()) == first


def test_runs_hold_exactly_the_offsets_seen():
    rnd = np.random.default_rng(1)
    for _ in range(200):
        runs, seen = np.array([], np.int64), set()
        for _ in range(6):
            offsets = rnd.integers(0, 40, rnd.integers(0, 30))
            fresh, runs = add_to_runs(runs, offsets)
            for offset, new in zip(offsets.tolist(), fresh.tolist()):
                assert new == (offset not in seen)
                seen.add(offset)
            assert {o for a, b in runs.reshape(-1, 2).tolist() for o in range(a, b)} == seen
    assert add_to_runs(np.array([], np.int64), np.arange(10**6))[1].tolist() == [0, 10**6]
