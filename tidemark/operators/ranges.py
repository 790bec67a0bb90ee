"""Offset-range operators: rate-limited slicing, request validation and range reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.functions.ranges import join_records_to_ranges
from tidemark.functions.state import current_positions
from tidemark.functions.text import decode_utf8
from tidemark.schemas import PARTITION_KEY, POSITION_KEY, RECORD_KEY

SLICE_CHUNK = 4096


def batch_cap(groups: DataFrame) -> DataFrame:
    """Per group, the most offsets one batch may take from a partition: rate x interval."""
    cap = F.floor(F.col("max_rate_per_partition") * F.col("batch_interval_ms") / 1000).cast("long")
    return groups.select("group_id", F.greatest(cap, F.lit(1)).alias("cap"))


def slice_ranges(backlog: DataFrame, keys: list[str]) -> DataFrame:
    """Cut ``[start, end)`` per row into consecutive slices of at most ``cap`` offsets.

    A long backlog is first cut into chunks of ``SLICE_CHUNK`` slices, so that one
    huge backlog is expanded by many tasks instead of one.
    """
    n = F.ceil((F.col("end") - F.col("start")) / F.col("cap")).cast("long")
    b = backlog.where(F.col("start") < F.col("end")).withColumn("__n", n)
    chunks = b.withColumn("__chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("__n") - 1) / SLICE_CHUNK).cast("long"))))
    chunks = chunks.repartition(*keys, "__chunk")
    lo = F.col("__chunk") * SLICE_CHUNK
    hi = F.least(lo + SLICE_CHUNK, F.col("__n")) - 1
    s = chunks.withColumn("slice_no", F.explode(F.sequence(lo, hi)))
    frm = F.col("start") + F.col("slice_no") * F.col("cap")
    return s.select(
        *keys, "slice_no",
        frm.alias("from_offset"),
        F.least(frm + F.col("cap"), F.col("end")).alias("until_offset"),
    )


def rate_limited_ranges(groups: DataFrame, bounds: DataFrame, offsets: DataFrame) -> DataFrame:
    """Each group's backlog per position cut into batch ranges of at most its per-partition cap."""
    pos = current_positions(offsets).select(*POSITION_KEY, "next_offset")
    b = pos.join(bounds.select(*PARTITION_KEY, "earliest_offset", "latest_offset"), PARTITION_KEY, "inner")
    b = b.join(batch_cap(groups), "group_id", "inner").select(
        *POSITION_KEY, "cap",
        F.greatest("next_offset", "earliest_offset").alias("start"),
        F.col("latest_offset").alias("end"),
    )
    return slice_ranges(b, POSITION_KEY)


def validate_range_requests(requests: DataFrame, bounds: DataFrame) -> DataFrame:
    """A verdict per replay request and the earliest identical request it repeats.

    Verdicts, first that applies: unknown_topic, unknown_partition, negative,
    reversed, below_earliest, past_latest, empty, valid.  An open-ended request
    (null until) skips the checks on its end.
    """
    topics = bounds.select("topic").distinct().withColumn("__topic_ok", F.lit(True))
    b = bounds.select(*PARTITION_KEY, "earliest_offset", "latest_offset")
    r = requests.join(topics, "topic", "left").join(b, PARTITION_KEY, "left")
    u = F.col("until_offset")
    verdict = (
        F.when(F.col("__topic_ok").isNull(), "unknown_topic")
        .when(F.col("earliest_offset").isNull(), "unknown_partition")
        .when(F.col("from_offset") < 0, "negative")
        .when(u.isNotNull() & (u < F.col("from_offset")), "reversed")
        .when(F.col("from_offset") < F.col("earliest_offset"), "below_earliest")
        .when((F.col("from_offset") > F.col("latest_offset")) | (u.isNotNull() & (u > F.col("latest_offset"))), "past_latest")
        .when(u.isNotNull() & (u == F.col("from_offset")), "empty")
        .otherwise("valid")
    )
    r = r.withColumn("verdict", verdict)
    # The smallest other identical request: the smallest id of the key, or for that
    # request itself the second smallest.  Two hash aggregates, however often a
    # request was repeated (null ends compare equal in grouping).
    key = ["topic", "partition", "from_offset", "until_offset"]
    first = requests.groupBy(*key).agg(F.min("request_id").alias("__first"))
    r1, f1 = requests.alias("r"), first.alias("f")
    second = r1.join(f1, [F.col(f"r.{k}").eqNullSafe(F.col(f"f.{k}")) for k in key]) \
        .where("r.request_id <> f.__first").groupBy(*[F.col(f"r.{k}").alias(k) for k in key]) \
        .agg(F.min("r.request_id").alias("__second"))
    ids = first.unionByName(second.withColumnRenamed("__second", "__first")).groupBy(*key).agg(
        F.min("__first").alias("__first"), F.max("__first").alias("__second"))
    r = r.join(ids, [r[k].eqNullSafe(ids[k]) for k in key], "left")
    second_id = F.when(F.col("__second") > F.col("__first"), F.col("__second"))
    dup = F.when(F.col("__first") != F.col("request_id"), F.col("__first")).otherwise(second_id)
    return r.select("request_id", "verdict", dup.alias("duplicate_of"))


def valid_closed_requests(requests: DataFrame, bounds: DataFrame) -> DataFrame:
    """Requests with a closed, non-empty range inside their partition's broker bounds."""
    b = bounds.select(*PARTITION_KEY, "earliest_offset", "latest_offset")
    r = requests.join(b, PARTITION_KEY, "inner")
    ok = (
        F.col("until_offset").isNotNull() & (F.col("from_offset") >= 0)
        & (F.col("from_offset") < F.col("until_offset"))
        & (F.col("earliest_offset") <= F.col("from_offset"))
        & (F.col("until_offset") <= F.col("latest_offset"))
    )
    return r.where(ok).select("request_id", *PARTITION_KEY, "from_offset", "until_offset")


def read_requested_ranges(requests: DataFrame, bounds: DataFrame, records: DataFrame) -> DataFrame:
    """All records inside valid replay requests, each once, with how many requests cover it."""
    valid = valid_closed_requests(requests, bounds).select(*PARTITION_KEY, "from_offset", "until_offset", "request_id")
    rec = records.select(*RECORD_KEY, decode_utf8("key").alias("key"), decode_utf8("value").alias("value"))
    hits = join_records_to_ranges(rec, valid)
    # One scan: copies of a record meet the same requests, so distinct request ids count each once.
    return hits.groupBy(*RECORD_KEY, "key", "value").agg(F.count_distinct("request_id").alias("requests"))


def ranges_frame(spark: SparkSession, ranges: list[tuple]) -> DataFrame:
    """A caller-given list of (topic, partition, from_offset, until_offset), checked.

    A reversed range or a negative offset is an error; an empty range is allowed.
    """
    for t, p, lo, hi in ranges:
        if lo < 0 or hi < 0 or lo > hi:
            raise ValueError(f"invalid offset range {t}/{p} [{lo}, {hi})")
    return spark.createDataFrame([(t, int(p), int(lo), int(hi)) for t, p, lo, hi in ranges], schemas.RANGES)


def prune_to_ranges(records: DataFrame, ranges: list[tuple]) -> DataFrame:
    """A literal filter for known (topic, partition, from_offset, until_offset) ranges.

    Parquet skips files and row groups by these statistics; the exact cut is still
    the range join.  Each partition gets one condition, from its lowest start to its
    highest end, however many ranges it has.
    """
    outer: dict = {}
    for t, p, lo, hi in ranges:
        if lo < hi:
            low, high = outer.get((t, p), (lo, hi))
            outer[(t, p)] = min(low, lo), max(high, hi)
    if not outer:
        return records.limit(0)
    parts = [(F.col("topic") == t) & (F.col("partition") == p) & (F.col("offset") >= lo) & (F.col("offset") < hi)
             for (t, p), (lo, hi) in sorted(outer.items())]
    while len(parts) > 1:  # joined in pairs, so the expression stays shallow with many partitions
        parts = [a | b for a, b in zip(parts[::2], parts[1::2])] + parts[len(parts) // 2 * 2:]
    return records.where(parts[0])


def read_offset_ranges(records: DataFrame, ranges: list[tuple], spark: SparkSession) -> DataFrame:
    """Records inside caller-given ranges, once each however the ranges overlap.

    The ranges also become a literal filter so the scan skips files and row groups
    by their offset statistics; the range join then makes the exact cut.
    """
    r = ranges_frame(spark, ranges)
    rec = prune_to_ranges(records, ranges)
    return join_records_to_ranges(rec, r, how="left_semi").distinct()
