"""Operators over the record archive: bounds, gaps, skew, keys, sizes and time.

The archive may hold a record twice (exact copies), so every figure that speaks of
records first keeps one row per (topic, partition, offset).  That de-duplication is
a hash shuffle on the full record coordinate, which spreads even the hottest
partition over all tasks; later aggregates are combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.scan import cut, prefix_scan
from tidemark.functions.text import byte_length, decode_utf8, is_valid_utf8, lower_hex
from tidemark.schemas import PARTITION_KEY, RECORD_KEY


def unique_records(records: DataFrame, to_files: bool = False) -> DataFrame:
    """One row per (topic, partition, offset); rows sharing these are identical copies.

    Because copies are identical, ``distinct`` over any projection that keeps the
    coordinates is the same de-duplication.  It runs as a hash aggregate with every
    column in the key (binary included); project to what a query needs first, such
    as byte lengths and null flags instead of payloads.

    Rows are dealt out by coordinates before any are compared: as copies are few, comparing them
    within each input split first would hold the whole split in memory and drop next to nothing.
    They stay in ``spark.sql.shuffle.partitions`` small tasks.  With ``to_files``, for rows that are
    written as they are, Spark may merge small tasks, so that there are fewer files.
    """
    tasks = [] if to_files else [int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))]
    return records.repartition(*tasks, *RECORD_KEY).distinct()


def decode_records(records: DataFrame) -> DataFrame:
    """Every archive row with key and value decoded as UTF-8 text (bad bytes become U+FFFD)."""
    return records.select(
        "topic", "partition", "offset", "timestamp",
        decode_utf8("key").alias("key"), decode_utf8("value").alias("value"),
    )


def log_offset_bounds(records: DataFrame) -> DataFrame:
    """Per archived partition: lowest offset, highest offset + 1, and distinct record count."""
    return records.groupBy(*PARTITION_KEY).agg(
        F.min("offset").alias("earliest_offset"),
        (F.max("offset") + 1).alias("latest_offset"),
        F.count_distinct("offset").alias("records"),
    )


def offset_gaps(records: DataFrame) -> DataFrame:
    """Maximal runs of absent offsets between each partition's lowest and highest archived offset."""
    offs = records.select(*RECORD_KEY).distinct()
    offs = prefix_scan(offs, PARTITION_KEY, ["offset"], "offset", "prev", how="last")
    return offs.where(F.col("offset") - F.col("prev") > 1).select(
        *PARTITION_KEY,
        (F.col("prev") + 1).alias("from_offset"),
        F.col("offset").alias("until_offset"),
        (F.col("offset") - F.col("prev") - 1).alias("missing"),
    )


def _partition_stats(records: DataFrame, bounds: DataFrame) -> DataFrame:
    """Per bounds row, archived counts and extremes of the de-duplicated archive."""
    rec = unique_records(records.select(*RECORD_KEY))
    # One row per partition: bounded by the partition count, so records never shuffle by partition here.
    stats = rec.join(F.broadcast(bounds.select(*PARTITION_KEY, "earliest_offset")), PARTITION_KEY, "inner")
    stats = stats.groupBy(*PARTITION_KEY).agg(
        F.count("*").alias("archived"),
        F.min("offset").alias("archive_first"),
        (F.max("offset") + 1).alias("archive_end"),
        F.count_if(F.col("offset") < F.col("earliest_offset")).alias("below_earliest"),
    )
    return bounds.join(stats, PARTITION_KEY, "left")


def archive_bounds_reconcile(records: DataFrame, bounds: DataFrame) -> DataFrame:
    """Archive extent per broker partition: records kept past retention and the unarchived tail."""
    s = _partition_stats(records, bounds)
    tail = (
        F.when(F.col("archive_end").isNull(), F.col("latest_offset") - F.col("earliest_offset"))
        .when(F.col("archive_end") < F.col("latest_offset"), F.col("latest_offset") - F.col("archive_end"))
        .otherwise(F.lit(0))
    )
    return s.select(
        *PARTITION_KEY, "earliest_offset", "latest_offset",
        F.coalesce("archived", F.lit(0)).alias("archived"),
        "archive_first", "archive_end",
        F.coalesce("below_earliest", F.lit(0)).alias("below_earliest"),
        tail.cast("long").alias("unarchived_tail"),
    )


def empty_partitions(records: DataFrame, bounds: DataFrame) -> DataFrame:
    """Broker partitions that are empty on the broker or have no archived record."""
    s = _partition_stats(records, bounds)
    archived = F.coalesce("archived", F.lit(0))
    broker_empty = F.col("earliest_offset") == F.col("latest_offset")
    return s.where(broker_empty | (archived == 0)).select(
        *PARTITION_KEY, broker_empty.alias("broker_empty"), archived.alias("archived")
    )


def partition_skew(records: DataFrame, bounds: DataFrame) -> DataFrame:
    """Per broker partition: its records, share of the topic, and ratio to the topic's mean."""
    per = unique_records(records.select(*RECORD_KEY)).groupBy(*PARTITION_KEY).agg(F.count("*").alias("n"))
    b = bounds.select(*PARTITION_KEY).join(per, PARTITION_KEY, "left")
    b = b.withColumn("records", F.coalesce("n", F.lit(0)))
    topic = b.groupBy("topic").agg(F.sum("records").alias("t_records"), F.count("*").alias("t_parts"))
    b = b.join(topic, "topic", "inner")
    has = F.col("t_records") > 0
    return b.select(
        *PARTITION_KEY,
        F.col("records").cast("long").alias("records"),
        F.when(has, F.col("records") / F.col("t_records")).alias("share"),
        F.when(has, F.col("records") / (F.col("t_records") / F.col("t_parts"))).alias("vs_mean"),
    )


def key_counts(records: DataFrame) -> DataFrame:
    """Records per topic and key, copies once and the null key included.

    Written to the shared folder, so that topic totals and rankings both come from one scan of the archive.
    """
    rec = unique_records(records.select(*RECORD_KEY, "key"))
    return cut(rec.groupBy("topic", "key").agg(F.count("*").alias("records")))


def top_keys(records: DataFrame, k: int = 10, spread: int = 256) -> DataFrame:
    """Top ``k`` non-null keys by record count per topic (ties: key bytes ascending).

    Ranking all keys of a topic in one window would put the topic in one task.  Keys
    are first ranked inside ``spread`` hash buckets per topic; the global top ``k`` lies
    within the union of the bucket top ``k`` lists, which is small, and is ranked last.
    """
    every = key_counts(records)
    totals = every.groupBy("topic").agg(F.sum("records").alias("topic_records"))
    counts = every.where(F.col("key").isNotNull())
    order = [F.col("records").desc(), F.col("key").asc()]
    counts = counts.withColumn("__kb", F.pmod(F.xxhash64("key"), F.lit(spread)))
    local = counts.withColumn("__r", F.row_number().over(Window.partitionBy("topic", "__kb").orderBy(*order)))
    cand = local.where(F.col("__r") <= k).drop("__r", "__kb")
    ranked = cand.withColumn("rank", F.row_number().over(Window.partitionBy("topic").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).join(totals, "topic").select(
        "topic", F.col("rank").cast("int").alias("rank"), "key", "records",
        (F.col("records") / F.col("topic_records")).alias("share"),
    )


def key_partition_spread(records: DataFrame) -> DataFrame:
    """Keys found in two or more partitions of a topic, breaking per-key ordering."""
    rec = unique_records(records.select(*RECORD_KEY, "key")).where(F.col("key").isNotNull())
    per = rec.groupBy("topic", "key", "partition").agg(F.count("*").alias("n"))
    return per.groupBy("topic", "key").agg(
        F.count("*").alias("partitions"), F.sum("n").alias("records")
    ).where(F.col("partitions") >= 2)


def compact_topic(records: DataFrame, topic: str) -> DataFrame:
    """The compacted view of one topic: latest value per (partition, key), tombstoned keys removed."""
    rec = records.where((F.col("topic") == F.lit(topic)) & F.col("key").isNotNull())
    latest = rec.groupBy("topic", "partition", "key").agg(F.max(F.struct("offset", "value")).alias("w"))
    return latest.where(F.col("w.value").isNotNull()).select(
        "topic", "partition", "key", F.col("w.offset").alias("offset"), F.col("w.value").alias("value")
    )


def tombstone_keys(records: DataFrame) -> DataFrame:
    """Keys whose latest record in a partition is a deletion marker, with when that happened."""
    rec = unique_records(
        records.where(F.col("key").isNotNull()).select(
            *RECORD_KEY, "key", "timestamp", F.col("value").isNull().alias("tomb"))
    )
    # Single values instead of the greatest struct, which would have every task sort its rows.
    per = rec.groupBy("topic", "partition", "key").agg(
        F.max("offset").alias("deleted_at_offset"),
        F.max_by("timestamp", "offset").alias("deleted_at"),
        F.count_if(~F.col("tomb")).alias("earlier_values"),
        F.max_by("tomb", "offset").alias("deleted"),
    )
    return per.where("deleted").drop("deleted")


def utf8_split(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine): records whose key and value are well-formed UTF-8, and the rest.

    The quarantine carries ``bad_key``, ``bad_value`` and the value's bytes as hex so the
    payload survives any later text handling.
    """
    rec = unique_records(records, to_files=True)
    flagged = rec.withColumn("bad_key", ~is_valid_utf8("key")).withColumn("bad_value", ~is_valid_utf8("value"))
    bad = F.col("bad_key") | F.col("bad_value")
    clean = flagged.where(~bad).drop("bad_key", "bad_value")
    quarantine = flagged.where(bad).select(
        *RECORD_KEY, "bad_key", "bad_value", lower_hex("value").alias("value_hex"),
    )
    return clean, quarantine


def record_size_stats(records: DataFrame) -> DataFrame:
    """Per topic: records, null/empty payloads, null keys and payload byte figures."""
    rec = unique_records(records.select(
        *RECORD_KEY, F.col("key").isNull().alias("null_key"), byte_length("value").alias("n")))
    n = F.col("n")
    return rec.groupBy("topic").agg(
        F.count("*").alias("records"),
        F.count_if(n.isNull()).alias("null_values"),
        F.count_if(n == 0).alias("empty_values"),
        F.count_if(F.col("null_key")).alias("null_keys"),
        F.coalesce(F.sum(n), F.lit(0)).cast("long").alias("value_bytes"),
        F.max(n).alias("max_value_bytes"),
        F.avg(n).alias("avg_value_bytes"),
    )


def late_records(records: DataFrame, limit_seconds: float = 300.0) -> DataFrame:
    """Records whose timestamp trails the newest timestamp at lower offsets by more than the limit."""
    rec = unique_records(records.select(*RECORD_KEY, "timestamp"))
    rec = rec.withColumn("__us", F.unix_micros("timestamp"))
    rec = prefix_scan(rec, PARTITION_KEY, ["offset"], "__us", "__newest", how="max")
    behind = F.col("__newest") - F.col("__us")
    return rec.where(behind > F.lit(int(limit_seconds * 1_000_000))).select(
        *RECORD_KEY, "timestamp", F.floor(behind / 1000).cast("long").alias("lateness_ms")
    )


def offsets_for_time(records: DataFrame, bounds: DataFrame, at) -> DataFrame:
    """Per broker partition, the lowest offset whose record time is at or after ``at`` (null if none).

    The time filter is a literal, so Parquet skips row groups by their statistics.
    """
    first = records.where(F.col("timestamp") >= F.lit(at)).groupBy(*PARTITION_KEY).agg(
        F.min("offset").alias("offset")
    )
    return bounds.select(*PARTITION_KEY).join(first, PARTITION_KEY, "left")
