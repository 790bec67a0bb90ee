"""Continuously maintained views of the archive and the state tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.state import PENDING
from tidemark.functions.text import byte_length
from tidemark.schemas import ENTRY_KEY, PARTITION_KEY, POSITION_KEY, RECORD_KEY
from tidemark.sinks.state import AppendOnlyTable
from tidemark.streaming.tables import BucketedMergedTable, MergedTable
from tidemark.streaming.unique import once_per_offset

THROUGHPUT_SCHEMA = "topic string, window_start timestamp, records long, value_bytes long"
POSITIONS_SCHEMA = "group_id string, topic string, partition int, next_offset long, seq long"
SNAPSHOTS_SCHEMA = "topic string, partition int, latest_offset long, observed_at timestamp"
LAG_SCHEMA = (
    "group_id string, topic string, partition int, next_offset long, latest_offset long, lag long, observed_at timestamp"
)
CHANGELOG_SCHEMA = "topic string, partition int, key binary, offset long, value binary"
ENTRIES_SCHEMA = (
    "group_id string, batch_key string, topic string, partition int, from_offset long, "
    "until_offset long, seq long, status int, written_at timestamp"
)


def _ddl(spark: SparkSession, ddl: str):
    return spark.createDataFrame([], ddl).schema


def unique_record_stream(stream: DataFrame, redelivery_window: str | None = None) -> DataFrame:
    """Each (topic, partition, offset) once.

    Exact de-duplication keeps the runs of offsets seen (``streaming.unique``).  When the
    source bounds how late a redelivered copy can arrive, pass that bound: copies
    carry their original timestamp, so de-duplication within a watermark then needs
    no state for older records.
    """
    if redelivery_window:
        return stream.withWatermark("timestamp", redelivery_window).dropDuplicatesWithinWatermark(RECORD_KEY)
    return once_per_offset(stream)


def topic_throughput(stream: DataFrame) -> DataFrame:
    """Records and payload bytes per topic and one-minute window of record time; late records count."""
    rec = unique_record_stream(stream.select(*RECORD_KEY, "timestamp", "value"))
    w = F.window("timestamp", "1 minute")
    return rec.groupBy("topic", w.alias("w")).agg(
        F.count("*").alias("records"),
        F.coalesce(F.sum(byte_length("value")), F.lit(0)).cast("long").alias("value_bytes"),
    ).select("topic", F.col("w.start").alias("window_start"), "records", "value_bytes")


def run_topic_throughput(spark: SparkSession, stream: DataFrame, table_path: str, checkpoint: str, trigger: dict):
    """Keep a table of per-minute topic throughput, replaced with the complete result each trigger."""
    table = AppendOnlyTable(spark, table_path, _ddl(spark, THROUGHPUT_SCHEMA))
    return (
        topic_throughput(stream).writeStream.outputMode("complete")
        .foreachBatch(lambda df, _bid: table.replace(df))
        .option("checkpointLocation", checkpoint).trigger(**trigger).start()
    ), table


def run_dedupe_records(stream: DataFrame, out_path: str, checkpoint: str, trigger: dict, redelivery_window: str | None = None):
    """Append each archive record to a Parquet table once, across restarts (file sink + checkpoint)."""
    return (
        unique_record_stream(stream, redelivery_window).writeStream.format("parquet")
        .option("path", out_path).option("checkpointLocation", checkpoint)
        .trigger(**trigger).start()
    )


def _latest_per_key(df: DataFrame) -> DataFrame:
    w = F.max(F.struct("offset", "value")).alias("w")
    return df.groupBy("topic", "partition", "key").agg(w).select(
        "topic", "partition", "key", "w.offset", "w.value"
    )


def changelog_table(spark: SparkSession, path: str, buckets: int = 256) -> BucketedMergedTable:
    """Per (topic, partition, key) the highest-offset record seen, tombstones included.

    One row per message key can be a large table, so it is kept in key hash buckets
    and each micro-batch rewrites only the buckets it touches.
    """
    return BucketedMergedTable(
        spark, path, _ddl(spark, CHANGELOG_SCHEMA), _latest_per_key, ["topic", "partition", "key"], buckets
    )


def run_changelog_upsert(spark: SparkSession, stream: DataFrame, topic: str, path: str, checkpoint: str, trigger: dict,
                         buckets: int = 256):
    """Apply a compacted topic as changes: upsert each key's newest value, delete on tombstones.

    Tombstones stay in the stored table (so an older value arriving late cannot
    resurrect a deleted key); ``changelog_view`` hides them.
    """
    table = changelog_table(spark, path, buckets)
    s = stream.where((F.col("topic") == F.lit(topic)) & F.col("key").isNotNull()).select(
        "topic", "partition", "key", "offset", "value"
    )
    q = (
        s.writeStream.foreachBatch(table.merge)
        .option("checkpointLocation", checkpoint).trigger(**trigger).start()
    )
    return q, table


def changelog_view(table: BucketedMergedTable) -> DataFrame:
    return table.read().where(F.col("value").isNotNull())


def _position_rule(df: DataFrame) -> DataFrame:
    w = F.max(F.struct("seq", "next_offset")).alias("w")
    return df.groupBy(*POSITION_KEY).agg(w).select(*POSITION_KEY, "w.next_offset", "w.seq")


def run_committed_positions(spark: SparkSession, stream: DataFrame, path: str, checkpoint: str, trigger: dict):
    """Upsert each group partition's current position from the commit history stream."""
    table = MergedTable(spark, path, _ddl(spark, POSITIONS_SCHEMA), _position_rule)
    q = (
        stream.select(*POSITION_KEY, "next_offset", "seq").writeStream.foreachBatch(table.merge)
        .option("checkpointLocation", checkpoint).trigger(**trigger).start()
    )
    return q, table


def _snapshot_rule(df: DataFrame) -> DataFrame:
    w = F.max(F.struct("observed_at", "latest_offset")).alias("w")
    return df.groupBy(*PARTITION_KEY).agg(w).select(*PARTITION_KEY, "w.latest_offset", "w.observed_at")


def run_lag_monitor(spark: SparkSession, commits: DataFrame, snapshots: DataFrame, path: str, checkpoint: str, trigger: dict):
    """Keep each group partition's lag current from commits and broker snapshots, both streams.

    One query reads both, so news on either side updates the table.  What it keeps is one
    row per position and one per partition; the newest of each wins, so late or repeated
    rows change nothing.  A position whose partition has no snapshot yet is left out.
    """
    positions = MergedTable(spark, f"{path}/positions", _ddl(spark, POSITIONS_SCHEMA), _position_rule)
    ends = MergedTable(spark, f"{path}/snapshots", _ddl(spark, SNAPSHOTS_SCHEMA), _snapshot_rule)
    table = AppendOnlyTable(spark, f"{path}/lag", _ddl(spark, LAG_SCHEMA))
    news = commits.select(*POSITION_KEY, "next_offset", "seq").unionByName(
        snapshots.select(*PARTITION_KEY, "latest_offset", "observed_at"), allowMissingColumns=True)

    def update(df: DataFrame, _bid: int) -> None:
        positions.merge(df.where("observed_at IS NULL"))
        ends.merge(df.where("observed_at IS NOT NULL"))
        lag = (F.col("latest_offset") - F.col("next_offset")).alias("lag")
        table.replace(positions.read().join(ends.read(), PARTITION_KEY).select(
            *POSITION_KEY, "next_offset", "latest_offset", lag, "observed_at"))

    return news.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint).trigger(**trigger).start(), table


def _entry_rule(df: DataFrame) -> DataFrame:
    w = F.max(F.struct("seq", "status", "written_at")).alias("w")
    return df.groupBy(*ENTRY_KEY).agg(w).select(*ENTRY_KEY, "w.seq", "w.status", "w.written_at")


def run_pending_monitor(spark: SparkSession, stream: DataFrame, path: str, checkpoint: str, trigger: dict):
    """Keep the current status of every journal entry from the journal stream."""
    table = MergedTable(spark, path, _ddl(spark, ENTRIES_SCHEMA), _entry_rule)
    q = (
        stream.select(*ENTRY_KEY, "seq", "status", "written_at").writeStream.foreachBatch(table.merge)
        .option("checkpointLocation", checkpoint).trigger(**trigger).start()
    )
    return q, table


def pending_summary(entries: DataFrame) -> DataFrame:
    """Per group with any journal row: pending entries, their batches and the oldest pending time."""
    pend = F.col("status") == PENDING
    return entries.groupBy("group_id").agg(
        F.count_if(pend).alias("pending_entries"),
        F.count_distinct(F.when(pend, F.col("batch_key"))).alias("pending_batches"),
        F.min(F.when(pend, F.col("written_at"))).alias("oldest_pending"),
    )
