"""Jobs over the record archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import archive as ops
from tidemark.operators import sketches
from tidemark.plans.common import lookback, tables
from tidemark.session import new_run_dir
from tidemark.sources.archive_index import ArchiveIndex

DEFAULT_COMPACT_TOPIC = "inventory.snapshot"


def decode_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every archived row with its key and value as text."""
    return ops.decode_records(tables(spark, tables_dir).records())


def dedupe_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the archive with each record once, partitioned by topic, and read it back."""
    out = new_run_dir(spark, "dedupe") + "/log_records"
    ops.unique_records(tables(spark, tables_dir).records(), to_files=True).write.partitionBy("topic").parquet(out)
    df = spark.read.parquet(out)
    return df.select("key", "value", "topic", "partition", "offset", "timestamp", "timestamp_type")


def log_offset_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.log_offset_bounds(tables(spark, tables_dir).records())


def offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.offset_gaps(tables(spark, tables_dir).records())


def archive_bounds_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return ops.archive_bounds_reconcile(t.records(), t.bounds())


def empty_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return ops.empty_partitions(t.records(), t.bounds())


def partition_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return ops.partition_skew(t.records(), t.bounds())


def hot_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten message keys by record count in each topic, with their share of the topic."""
    return ops.top_keys(tables(spark, tables_dir).records(), k=10)


def key_partition_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.key_partition_spread(tables(spark, tables_dir).records())


def compact_topic(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_COMPACT_TOPIC) -> DataFrame:
    """Write the compacted view of a topic as a table and read it back."""
    out = new_run_dir(spark, "compact-topic") + "/view"
    ops.compact_topic(tables(spark, tables_dir).records(), topic).write.parquet(out)
    return spark.read.parquet(out).select("topic", "partition", "key", "offset", "value")


def tombstone_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.tombstone_keys(tables(spark, tables_dir).records())


def invalid_utf8_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write valid records to a clean table and the rest to a quarantine; return the quarantine."""
    run = new_run_dir(spark, "utf8")
    clean, quarantine = ops.utf8_split(tables(spark, tables_dir).records())
    clean.write.parquet(f"{run}/clean")
    quarantine.write.parquet(f"{run}/quarantine")
    return spark.read.parquet(f"{run}/quarantine")


def record_size_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.record_size_stats(tables(spark, tables_dir).records())


def late_records(spark: SparkSession, tables_dir: str, limit_seconds: float = 300.0) -> DataFrame:
    return ops.late_records(tables(spark, tables_dir).records(), limit_seconds)


def offsets_for_time(spark: SparkSession, tables_dir: str, at=None) -> DataFrame:
    """First offset at or after ``at`` per partition (default: a day before the broker snapshot)."""
    t = tables(spark, tables_dir)
    return ops.offsets_for_time(t.records(), t.bounds(), at if at is not None else lookback(t))


def archive_file_index(spark: SparkSession, tables_dir: str, index_dir: str | None = None) -> DataFrame:
    """Which offsets and times each archive file holds per partition; an index in ``index_dir`` is extended by new files only."""
    index = ArchiveIndex(spark, tables(spark, tables_dir).path("log_records"), index_dir or new_run_dir(spark, "archive-index"))
    index.extend()
    return index.read()


def approx_distinct_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_distinct_keys(tables(spark, tables_dir).records())


def approx_hot_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_hot_keys(tables(spark, tables_dir).records())


def approx_record_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_record_size_quantiles(tables(spark, tables_dir).records())
