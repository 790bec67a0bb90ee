"""Operators over the consumer-group commit history and the broker's bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.ranges import join_records_to_ranges
from tidemark.functions.scan import prefix_scan
from tidemark.functions.state import HISTORY_ORDER, current_positions
from tidemark.schemas import PARTITION_KEY, POSITION_KEY, RECORD_KEY

HOUR_MICROS = 3_600_000_000


def committed_offsets(offsets: DataFrame) -> DataFrame:
    """Every group's current position per partition, with the deciding row's time and note."""
    return current_positions(offsets).select(*POSITION_KEY, "next_offset", "committed_at", "metadata")


def compact_offsets(offsets: DataFrame) -> DataFrame:
    """The commit history cut down to its current row per group partition, all columns kept."""
    return current_positions(offsets).select(
        *POSITION_KEY, "next_offset", "seq", "committed_at", "metadata"
    )


def _with_bounds(offsets: DataFrame, bounds: DataFrame) -> DataFrame:
    b = bounds.select(*PARTITION_KEY, "earliest_offset", "latest_offset", "observed_at")
    return current_positions(offsets).join(b, PARTITION_KEY, "inner")


def consumer_lag(offsets: DataFrame, bounds: DataFrame) -> DataFrame:
    """How far each position trails its partition's log end, and whether it expired or overran."""
    p = _with_bounds(offsets, bounds)
    state = (
        F.when(F.col("next_offset") < F.col("earliest_offset"), "expired")
        .when(F.col("next_offset") > F.col("latest_offset"), "ahead")
        .when(F.col("next_offset") == F.col("latest_offset"), "caught_up")
        .otherwise("behind")
    )
    return p.select(
        *POSITION_KEY, "next_offset", "earliest_offset", "latest_offset",
        (F.col("latest_offset") - F.col("next_offset")).alias("lag"), state.alias("state"),
    )


def expired_positions(offsets: DataFrame, bounds: DataFrame, records: DataFrame) -> DataFrame:
    """Positions that retention overtook, the offsets a consumer skips, and how many the archive still has."""
    p = _with_bounds(offsets, bounds).where(F.col("next_offset") < F.col("earliest_offset"))
    p = p.select(*POSITION_KEY, "next_offset", "earliest_offset")
    lost = p.select(
        *POSITION_KEY,
        F.col("next_offset").alias("from_offset"),
        F.col("earliest_offset").alias("until_offset"),
    )
    hits = join_records_to_ranges(records.select(*RECORD_KEY), lost)
    archived = hits.groupBy("group_id", *PARTITION_KEY).agg(F.count_distinct("offset").alias("archived"))
    return p.join(archived, POSITION_KEY, "left").select(
        *POSITION_KEY, "next_offset", "earliest_offset",
        (F.col("earliest_offset") - F.col("next_offset")).alias("skipped"),
        F.coalesce("archived", F.lit(0)).alias("archived"),
    )


def positions_beyond_end(offsets: DataFrame, bounds: DataFrame) -> DataFrame:
    """Positions past their partition's log end, which read nothing."""
    p = _with_bounds(offsets, bounds).where(F.col("next_offset") > F.col("latest_offset"))
    return p.select(
        *POSITION_KEY, "next_offset", "latest_offset",
        (F.col("next_offset") - F.col("latest_offset")).alias("excess"),
    )


def stalled_partitions(offsets: DataFrame, bounds: DataFrame, age_hours: float = 24.0) -> DataFrame:
    """Group partitions with backlog whose last commit is older than ``age_hours`` at snapshot time."""
    p = _with_bounds(offsets, bounds)
    idle_us = F.unix_micros("observed_at") - F.unix_micros("committed_at")
    backlog = F.greatest("next_offset", "earliest_offset") < F.col("latest_offset")
    old = idle_us > F.lit(int(age_hours * 3600 * 1_000_000))
    return p.where(backlog & old).select(
        *POSITION_KEY, "next_offset", "latest_offset",
        F.col("committed_at").alias("last_commit"),
        (idle_us / F.lit(3600 * 1_000_000.0)).alias("idle_hours"),
    )


def topic_lag_summary(offsets: DataFrame, bounds: DataFrame) -> DataFrame:
    """Per group and topic: partitions, positions held, total and worst lag, expired positions."""
    p = _with_bounds(offsets, bounds)
    lag = F.greatest(F.lit(0), F.col("latest_offset") - F.greatest("next_offset", "earliest_offset"))
    per = p.groupBy("group_id", "topic").agg(
        F.count("*").alias("with_position"),
        F.sum(lag).cast("long").alias("total_lag"),
        F.max(lag).cast("long").alias("max_lag"),
        F.count_if(F.col("next_offset") < F.col("earliest_offset")).alias("expired"),
    )
    parts = bounds.groupBy("topic").agg(F.count("*").alias("partitions"))
    return per.join(parts, "topic", "inner").select(
        "group_id", "topic", "partitions", "with_position", "total_lag", "max_lag", "expired"
    )


def offsets_as_of(offsets: DataFrame, at) -> DataFrame:
    """Positions as they stood at instant ``at``: only commits written by then count."""
    past = offsets.where(F.col("committed_at") <= F.lit(at))
    return current_positions(past).select(*POSITION_KEY, "next_offset")


def backward_commits(offsets: DataFrame) -> DataFrame:
    """Commits that set a position below the largest one written before them."""
    h = offsets.distinct()
    h = prefix_scan(h, POSITION_KEY, HISTORY_ORDER, "next_offset", "previous_max", how="max")
    return h.where(F.col("next_offset") < F.col("previous_max")).select(
        *POSITION_KEY, "seq", "next_offset", "previous_max", "committed_at", "metadata"
    )


def commit_rate_hourly(offsets: DataFrame) -> DataFrame:
    """Per group, topic and UTC hour: commits written and offsets the positions advanced."""
    h = offsets.distinct()
    h = prefix_scan(h, POSITION_KEY, HISTORY_ORDER, "next_offset", "__prev", how="last")
    adv = F.when(F.col("__prev").isNull(), F.lit(0)).otherwise(
        F.greatest(F.lit(0), F.col("next_offset") - F.col("__prev"))
    )
    return h.groupBy("group_id", "topic", F.date_trunc("hour", "committed_at").alias("hour")).agg(
        F.count("*").alias("commits"), F.sum(adv).cast("long").alias("advanced")
    )


def next_record_at_or_after(records: DataFrame, points: DataFrame, keys: list[str], at: str) -> DataFrame:
    """For each row of ``points``, the first archived record of its partition at or after offset ``at``.

    An as-of lookup as an ordered scan: points and record offsets are merged and
    scanned from the highest offset down, so each point picks up the smallest record
    offset at or above it (``__next``: struct of offset and timestamp, null if none).
    Point rows keep their other columns.
    """
    rec = records.select(*PARTITION_KEY, "offset", "timestamp").distinct().select(
        *PARTITION_KEY, "offset", F.lit(1).alias("__rec"), F.struct("offset", "timestamp").alias("__v"),
        *[F.lit(None).cast(points.schema[c].dataType).alias(c) for c in keys if c not in PARTITION_KEY],
    )
    pts = points.select(
        *PARTITION_KEY, F.col(at).alias("offset"), F.lit(0).alias("__rec"),
        F.lit(None).cast("struct<offset:bigint,timestamp:timestamp>").alias("__v"),
        *[c for c in keys if c not in PARTITION_KEY],
    )
    # Descending by offset, records before points at an equal offset.
    both = prefix_scan(rec.unionByName(pts), PARTITION_KEY, ["offset", "__rec"], "__v", "__next", how="min", descending=True)
    found = both.where(F.col("__rec") == 0).drop("__rec", "__v").withColumnRenamed("offset", at)
    return points.join(found.select(*keys, "__next"), keys, "left")


def retention_risk(offsets: DataFrame, bounds: DataFrame, topics: DataFrame, records: DataFrame) -> DataFrame:
    """Per group partition with unread records: hours until retention deletes the next unread one.

    Only topics cleaned by deletion with a finite retention count.  The next unread
    record is the first archived record at or after max(position, earliest offset);
    its timestamp plus the topic's retention is when it goes.  Negative hours mean
    retention is already due; the earliest offset will move past the position on the
    broker's next cleanup and the consumer will skip records.
    """
    p = _with_bounds(offsets, bounds)
    p = p.withColumn("__start", F.greatest("next_offset", "earliest_offset")).where(
        F.col("__start") < F.col("latest_offset")
    )
    cfg = topics.where((F.col("cleanup_policy") == "delete") & (F.col("retention_hours") >= 0)).select(
        "topic", "retention_hours"
    )
    p = p.join(F.broadcast(cfg), "topic", "inner")  # one row per configured topic
    n = next_record_at_or_after(records, p, POSITION_KEY, "__start")
    oldest = F.col("__next.timestamp")
    expires = oldest + F.make_dt_interval(hours=F.col("retention_hours"))
    left_h = (F.unix_micros(expires) - F.unix_micros("observed_at")) / F.lit(3600 * 1_000_000.0)
    return n.select(
        *POSITION_KEY, "next_offset",
        (F.col("latest_offset") - F.col("__start")).alias("backlog"),
        oldest.alias("oldest_unread_at"), "retention_hours",
        expires.alias("expires_at"), left_h.alias("hours_left"),
    )


def lag_history(offsets: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Lag and retention loss of each group partition at every broker snapshot since its first commit.

    ``snapshots`` has the columns of the partition bounds, with many ``observed_at``.
    Commits and snapshots are put in one order of time; the position at a snapshot is the
    commit with the highest ``seq`` up to then.
    """
    commits = offsets.select(*POSITION_KEY, "committed_at", "seq", "next_offset").distinct()
    taken = snapshots.select(*PARTITION_KEY, "observed_at", "earliest_offset", "latest_offset").distinct()
    # One row per group and partition; the snapshots are repeated as often as they come back in the result.
    due = commits.select(*POSITION_KEY).distinct().join(taken, PARTITION_KEY)
    none = F.lit(None).cast("long")
    events = commits.select(
        *POSITION_KEY, F.unix_micros("committed_at").alias("at"), F.lit(0).alias("kind"), "seq", "next_offset",
        F.lit(None).cast("timestamp").alias("observed_at"), none.alias("earliest_offset"), none.alias("latest_offset"),
    ).unionByName(due.select(
        *POSITION_KEY, F.unix_micros("observed_at").alias("at"), F.lit(1).alias("kind"), none.alias("seq"),
        none.alias("next_offset"), "observed_at", "earliest_offset", "latest_offset"))
    commit = F.when(F.col("kind") == 0, F.struct("seq", "next_offset"))
    seen = prefix_scan(events, POSITION_KEY, ["at", "kind", "seq", "next_offset"], commit, "position", width=HOUR_MICROS)
    position = F.col("position.next_offset")
    return seen.where("kind = 1 AND position IS NOT NULL").select(
        *POSITION_KEY, "observed_at", position.alias("next_offset"), (F.col("latest_offset") - position).alias("lag"),
        F.greatest(F.col("earliest_offset") - position, F.lit(0).cast("long")).alias("expired"))
