"""Where consumer groups start and how their positions move.

The start rule per partition of a subscribed topic, first match wins:

1. some partition of the topic has no position: the whole topic starts at the log
   end (``init_latest``), unless ``on_missing='earliest'`` starts just those
   partitions at the earliest offset (``init_earliest``) and treats the rest as if
   every partition had a position;
2. a configured reset policy, lower-cased but not trimmed, equal to ``smallest``:
   earliest offset (``reset_earliest``);
3. any other configured policy, ``earliest`` and `` largest`` included: log end
   (``reset_latest``);
4. no policy: the stored position, raised to the earliest offset when retention
   overtook it (``clamp``), else kept (``keep``) even past the log end.

A configured policy overrides valid stored positions on every start; this is kept
on purpose and differs from a fallback-only ``auto.offset.reset``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.state import current_positions, normalized_policy
from tidemark.schemas import PARTITION_KEY, POSITION_KEY


class UnknownTopicError(ValueError):
    """A requested or subscribed topic does not exist on the broker."""


def _missing_topics(bounds: DataFrame, topics: Iterable[str]) -> list[str]:
    wanted = sorted(set(topics))
    if not wanted:
        return []
    found = {r["topic"] for r in bounds.where(F.col("topic").isin(wanted)).select("topic").distinct().collect()}
    return [t for t in wanted if t not in found]


def require_topics(bounds: DataFrame, topics: Iterable[str]) -> None:
    """Raise ``UnknownTopicError`` if any name (matched exactly) is absent from the bounds."""
    missing = _missing_topics(bounds, topics)
    if missing:
        raise UnknownTopicError(f"unknown topics: {missing}")


def list_partitions(bounds: DataFrame, topics: Iterable[str]) -> DataFrame:
    """Partitions of the named topics, empty ones included; an unknown name is an error."""
    topics = list(topics)
    require_topics(bounds, topics)
    return bounds.where(F.col("topic").isin(topics)).select(*PARTITION_KEY).distinct()


def subscriptions(groups: DataFrame) -> DataFrame:
    """One row per group and subscribed topic name."""
    return groups.select("group_id", F.explode("subscribed_topics").alias("topic")).distinct()


def unknown_subscriptions(groups: DataFrame, topics: DataFrame, bounds: DataFrame) -> DataFrame:
    """Subscribed topic names that no broker partition carries, and whether the topic config lists them."""
    subs = subscriptions(groups)
    known = bounds.select("topic").distinct()
    missing = subs.join(known, "topic", "left_anti")
    cfg = topics.select("topic").distinct().withColumn("in_config", F.lit(True))
    return missing.join(cfg, "topic", "left").select(
        "group_id", "topic", F.coalesce("in_config", F.lit(False)).alias("in_config")
    )


def has_consumed(groups: DataFrame, bounds: DataFrame, offsets: DataFrame) -> DataFrame:
    """Per group and subscribed topic: does every partition of the topic have a position?"""
    subs = subscriptions(groups)
    parts = subs.join(bounds.select(*PARTITION_KEY), "topic", "inner")
    pos = current_positions(offsets).select(*POSITION_KEY, F.lit(True).alias("__has"))
    counted = parts.join(pos, POSITION_KEY, "left").groupBy("group_id", "topic").agg(
        F.count("*").alias("partitions"), F.count("__has").alias("with_position")
    )
    out = subs.join(counted, ["group_id", "topic"], "left")
    consumed = F.when(F.col("partitions").isNull(), F.lit(None).cast("boolean")).otherwise(
        F.col("with_position") == F.col("partitions")
    )
    return out.select(
        "group_id", "topic",
        F.coalesce("partitions", F.lit(0)).alias("partitions"),
        F.coalesce("with_position", F.lit(0)).alias("with_position"),
        consumed.alias("consumed"),
    )


def resolve_start_offsets(groups: DataFrame, bounds: DataFrame, offsets: DataFrame) -> DataFrame:
    """Start offset and the decision taken, per group and partition of its subscribed topics.

    Groups subscribing to a topic the broker lacks get no rows (see
    ``unknown_subscriptions``); callers that start a consumer raise for them.
    Output: group_id, topic, partition, start_offset, action, position (the stored
    position or null) and seq (its seq or null).
    """
    subs = subscriptions(groups)
    known = bounds.select("topic").distinct()
    bad_groups = subs.join(known, "topic", "left_anti").select("group_id").distinct()
    g = groups.join(bad_groups, "group_id", "left_anti").select(
        "group_id",
        normalized_policy("auto_offset_reset").alias("policy"),
        normalized_policy("on_missing").alias("on_missing"),
    )
    parts = subs.join(g, "group_id", "inner").join(
        bounds.select(*PARTITION_KEY, "earliest_offset", "latest_offset"), "topic", "inner"
    )
    pos = current_positions(offsets).select(
        *POSITION_KEY, F.col("next_offset").alias("position"), "seq"
    )
    p = parts.join(pos, POSITION_KEY, "left")
    all_have = F.bool_and(F.col("position").isNotNull()).over(Window.partitionBy("group_id", "topic"))
    p = p.withColumn("__all", all_have)
    missing_mode = F.col("on_missing") == F.lit("earliest")
    action = (
        F.when(~F.col("__all") & ~F.coalesce(missing_mode, F.lit(False)), "init_latest")
        .when(F.col("position").isNull(), "init_earliest")
        .when(F.col("policy") == F.lit("smallest"), "reset_earliest")
        .when(F.col("policy").isNotNull(), "reset_latest")
        .when(F.col("position") < F.col("earliest_offset"), "clamp")
        .otherwise("keep")
    )
    p = p.withColumn("action", action)
    start = (
        F.when(F.col("action").isin("init_latest", "reset_latest"), F.col("latest_offset"))
        .when(F.col("action").isin("init_earliest", "reset_earliest", "clamp"), F.col("earliest_offset"))
        .otherwise(F.col("position"))
    )
    return p.select(*POSITION_KEY, start.alias("start_offset"), "action", "position", "seq")


def position_changes(resolved: DataFrame, note: str) -> DataFrame:
    """Commit rows for resolved starts that differ from the stored position."""
    changed = resolved.where(
        F.col("position").isNull() | (F.col("position") != F.col("start_offset"))
    )
    return changed.select(
        *POSITION_KEY,
        F.col("start_offset").alias("next_offset"),
        (F.coalesce("seq", F.lit(0)) + 1).alias("seq"),
        F.current_timestamp().alias("committed_at"),
        F.lit(note).alias("metadata"),
    )


def reset_offsets(bounds: DataFrame, offsets: DataFrame, requests: DataFrame) -> DataFrame:
    """Move every partition of the requested topics to earliest (policy 'smallest') or latest.

    ``requests`` has columns group_id, topic, policy.  Output: group_id, topic,
    partition, previous_offset, next_offset, seq (of the new row).
    """
    r = requests.select("group_id", "topic", normalized_policy("policy").alias("policy"))
    parts = r.join(bounds.select(*PARTITION_KEY, "earliest_offset", "latest_offset"), "topic", "inner")
    pos = current_positions(offsets).select(*POSITION_KEY, F.col("next_offset").alias("previous_offset"), "seq")
    p = parts.join(pos, POSITION_KEY, "left")
    target = F.when(F.col("policy") == F.lit("smallest"), F.col("earliest_offset")).otherwise(F.col("latest_offset"))
    return p.select(
        *POSITION_KEY, "previous_offset", target.alias("next_offset"),
        (F.coalesce("seq", F.lit(0)) + 1).alias("seq"),
    )


def clamp_expired_offsets(bounds: DataFrame, offsets: DataFrame) -> DataFrame:
    """Positions below their partition's earliest offset, raised to it; other positions give no rows."""
    pos = current_positions(offsets)
    p = pos.join(bounds.select(*PARTITION_KEY, "earliest_offset"), PARTITION_KEY, "inner")
    p = p.where(F.col("next_offset") < F.col("earliest_offset"))
    return p.select(
        *POSITION_KEY,
        F.col("next_offset").alias("old_offset"),
        F.col("earliest_offset").alias("next_offset"),
        (F.col("earliest_offset") - F.col("next_offset")).alias("skipped"),
        (F.col("seq") + 1).alias("seq"),
    )


def set_offsets(offsets: DataFrame, updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Overwrite positions with given values, even backwards.

    ``updates`` has one row per (group_id, topic, partition) with next_offset.
    Returns (rows to append, all positions after the write).
    """
    pos = current_positions(offsets).select(*POSITION_KEY, "next_offset", "seq")
    u = updates.select(*POSITION_KEY, F.col("next_offset").alias("__new"))
    rows = u.join(pos, POSITION_KEY, "left").select(
        *POSITION_KEY, F.col("__new").alias("next_offset"), (F.coalesce("seq", F.lit(0)) + 1).alias("seq")
    )
    after = pos.join(u, POSITION_KEY, "full").select(
        *POSITION_KEY, F.coalesce("__new", "next_offset").alias("next_offset")
    )
    return rows, after


def commit_offsets(offsets: DataFrame, journal_retired: DataFrame) -> DataFrame:
    """Forward-only commit of retired ranges: a position moves to an end only when that raises it.

    Output: group_id, topic, partition, next_offset, changed, seq (for a changed row).
    """
    ends = journal_retired.groupBy(*POSITION_KEY).agg(F.max("until_offset").alias("__end"))
    pos = current_positions(offsets).select(*POSITION_KEY, F.col("next_offset").alias("__pos"), "seq")
    j = pos.join(ends, POSITION_KEY, "full")
    new = F.greatest("__pos", "__end")
    changed = F.col("__pos").isNull() | (new != F.col("__pos"))
    return j.select(
        *POSITION_KEY, new.alias("next_offset"), changed.alias("changed"),
        (F.coalesce("seq", F.lit(0)) + 1).alias("seq"),
    )


def rewind_to_time(
    records: DataFrame, bounds: DataFrame, groups: DataFrame, offsets: DataFrame, at
) -> DataFrame:
    """Positions of groups on their subscribed topics moved to the first record at or after ``at``.

    ``groups`` selects the groups (consumer_groups rows).  A partition with no such
    record moves to its log end.  Output: group_id, topic, partition,
    previous_offset, next_offset, seq (of the new row).
    """
    subs = subscriptions(groups)
    parts = subs.join(bounds.select(*PARTITION_KEY, "latest_offset"), "topic", "inner")
    first = records.where(F.col("timestamp") >= F.lit(at)).groupBy(*PARTITION_KEY).agg(
        F.min("offset").alias("__first")
    )
    pos = current_positions(offsets).select(*POSITION_KEY, F.col("next_offset").alias("previous_offset"), "seq")
    p = parts.join(first, PARTITION_KEY, "left").join(pos, POSITION_KEY, "left")
    return p.select(
        *POSITION_KEY, "previous_offset",
        F.coalesce("__first", "latest_offset").alias("next_offset"),
        (F.coalesce("seq", F.lit(0)) + 1).alias("seq"),
    )
