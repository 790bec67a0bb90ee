"""Continuously maintained tables, run here until everything available is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark import schemas
from tidemark.plans.archive import DEFAULT_COMPACT_TOPIC
from tidemark.plans.common import tables
from tidemark.session import new_run_dir
from tidemark.sources.tables import read_records_stream, stream_path, stream_reader
from tidemark.streaming import monitors

CATCH_UP = {"availableNow": True}


def _stream(spark: SparkSession, path: str, schema):
    return stream_reader(spark, path, schema).load(stream_path(path))


def _finish(q) -> None:
    q.awaitTermination()
    if q.exception():
        raise q.exception()


def stream_topic_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and payload bytes per topic and minute of record time, kept current from the archive stream."""
    t = tables(spark, tables_dir)
    run = new_run_dir(spark, "throughput")
    q, table = monitors.run_topic_throughput(
        spark, read_records_stream(spark, t.path("log_records")), f"{run}/table", f"{run}/checkpoint", CATCH_UP
    )
    _finish(q)
    return table.read()


def stream_dedupe_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append archive records to a table from a stream so each record lands once despite redeliveries."""
    t = tables(spark, tables_dir)
    run = new_run_dir(spark, "stream-dedupe")
    q = monitors.run_dedupe_records(
        read_records_stream(spark, t.path("log_records")), f"{run}/table", f"{run}/checkpoint", CATCH_UP
    )
    _finish(q)
    return spark.read.schema(schemas.RECORDS).parquet(f"{run}/table")


def stream_changelog_upsert(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_COMPACT_TOPIC) -> DataFrame:
    """Apply a compacted topic's stream as upserts and deletes to a keyed table; return its live rows."""
    t = tables(spark, tables_dir)
    run = new_run_dir(spark, "changelog")
    q, table = monitors.run_changelog_upsert(
        spark, read_records_stream(spark, t.path("log_records")), topic, f"{run}/table", f"{run}/checkpoint", CATCH_UP
    )
    _finish(q)
    return monitors.changelog_view(table)


def stream_committed_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep a table of current group positions from the commit history read as a stream."""
    t = tables(spark, tables_dir)
    run = new_run_dir(spark, "positions")
    q, table = monitors.run_committed_positions(
        spark, _stream(spark, t.path("group_offsets"), schemas.OFFSETS), f"{run}/table", f"{run}/checkpoint", CATCH_UP
    )
    _finish(q)
    return table.read()


def stream_pending_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep running counts of in-flight journal entries and batches per group from the journal stream."""
    t = tables(spark, tables_dir)
    run = new_run_dir(spark, "pending-monitor")
    q, table = monitors.run_pending_monitor(
        spark, _stream(spark, t.path("batch_journal"), schemas.JOURNAL), f"{run}/table", f"{run}/checkpoint", CATCH_UP
    )
    _finish(q)
    return monitors.pending_summary(table.read())


def stream_lag_monitor(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Keep a table of each group partition's lag from the commit history and the broker snapshots, read as streams.

    Called again with the same ``state_dir``, it goes on from the stored table.
    """
    t = tables(spark, tables_dir)
    run = state_dir or new_run_dir(spark, "lag-monitor")
    q, table = monitors.run_lag_monitor(
        spark, _stream(spark, t.path("group_offsets"), schemas.OFFSETS), _stream(spark, t.path("bounds_history"), schemas.BOUNDS),
        f"{run}/table", f"{run}/checkpoint", CATCH_UP
    )
    _finish(q)
    return table.read()
