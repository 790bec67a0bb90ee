"""Jobs over consumer-group positions: reports and the moves that rewrite them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.state import current_positions, retired_entries
from tidemark.operators import positions as ops
from tidemark.operators import ranges as rops
from tidemark.operators import start as sops
from tidemark.plans.common import copied_state, lookback, materialize, tables
from tidemark.schemas import POSITION_KEY


def committed_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.committed_offsets(tables(spark, tables_dir).offsets())


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return ops.consumer_lag(t.offsets(), t.bounds())


def expired_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return ops.expired_positions(t.offsets(), t.bounds(), t.records())


def positions_beyond_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return ops.positions_beyond_end(t.offsets(), t.bounds())


def stalled_partitions(spark: SparkSession, tables_dir: str, age_hours: float = 24.0) -> DataFrame:
    t = tables(spark, tables_dir)
    return ops.stalled_partitions(t.offsets(), t.bounds(), age_hours)


def topic_lag_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return ops.topic_lag_summary(t.offsets(), t.bounds())


def offsets_as_of(spark: SparkSession, tables_dir: str, at=None) -> DataFrame:
    """Positions as of ``at`` (default: a day before the latest commit in the history)."""
    t = tables(spark, tables_dir)
    if at is None:
        import datetime as _dt

        at = t.offsets().agg(F.max("committed_at")).first()[0] - _dt.timedelta(hours=24)
    return ops.offsets_as_of(t.offsets(), at)


def backward_commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.backward_commits(tables(spark, tables_dir).offsets())


def commit_rate_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.commit_rate_hourly(tables(spark, tables_dir).offsets())


def compact_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace a working copy of the position history by its current rows; return the new table."""
    t = tables(spark, tables_dir)
    _run, store = copied_state(spark, t, "compact-offsets", journal=False)
    store.offsets.replace(ops.compact_offsets(store.offsets.read()))
    return store.offsets.read().select(*POSITION_KEY, "next_offset", "seq", "committed_at", "metadata")


def has_consumed(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return sops.has_consumed(t.groups(), t.bounds(), t.offsets())


def unknown_subscriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return sops.unknown_subscriptions(t.groups(), t.topics(), t.bounds())


def list_partitions(spark: SparkSession, tables_dir: str, topics: list[str] | None = None) -> DataFrame:
    """Partitions of ``topics`` (default: every topic with a configuration)."""
    t = tables(spark, tables_dir)
    if topics is None:
        topics = [r["topic"] for r in t.topics().select("topic").collect()]
    return sops.list_partitions(t.bounds(), topics)


def _append_positions(store, rows: DataFrame, note: str) -> None:
    store.offsets.append(rows.select(
        *POSITION_KEY, "next_offset", "seq",
        F.current_timestamp().alias("committed_at"), F.lit(note).alias("metadata"),
    ))


def reset_offsets(spark: SparkSession, tables_dir: str, requests: DataFrame | None = None) -> DataFrame:
    """Reset groups' topics to earliest ('smallest') or latest and append the new positions.

    ``requests`` holds (group_id, topic, policy); by default every group with a
    configured reset policy is reset on its subscribed topics with that policy.
    """
    t = tables(spark, tables_dir)
    if requests is None:
        g = t.groups().where(F.col("auto_offset_reset").isNotNull())
        requests = g.select("group_id", F.explode("subscribed_topics").alias("topic"),
                            F.col("auto_offset_reset").alias("policy"))
    requests = requests.cache()
    sops.require_topics(t.bounds(), [r["topic"] for r in requests.select("topic").distinct().collect()])
    run, store = copied_state(spark, t, "reset-offsets", journal=False)
    rows = materialize(spark, sops.reset_offsets(t.bounds(), store.offsets.read(), requests), f"{run}/result")
    _append_positions(store, rows, "reset")
    return rows.select(*POSITION_KEY, "previous_offset", "next_offset")


def clamp_expired_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raise expired positions to the earliest offset, appending a row only for those."""
    t = tables(spark, tables_dir)
    run, store = copied_state(spark, t, "clamp", journal=False)
    rows = materialize(spark, sops.clamp_expired_offsets(t.bounds(), store.offsets.read()), f"{run}/result")
    _append_positions(store, rows, "clamp")
    return rows.select(*POSITION_KEY, "old_offset", "next_offset", "skipped")


def set_offsets(spark: SparkSession, tables_dir: str, updates: DataFrame | None = None) -> DataFrame:
    """Overwrite listed positions (even backwards) and return every position after the write.

    ``updates`` holds (group_id, topic, partition, next_offset).  By default every
    position past its partition's log end is pulled back to the log end.
    """
    t = tables(spark, tables_dir)
    if updates is None:
        updates = ops.positions_beyond_end(t.offsets(), t.bounds()).select(
            *POSITION_KEY, F.col("latest_offset").alias("next_offset")
        )
    run, store = copied_state(spark, t, "set-offsets", journal=False)
    rows, _after = sops.set_offsets(store.offsets.read(), updates)
    _append_positions(store, materialize(spark, rows, f"{run}/result"), "manual set")
    return current_positions(store.offsets.read()).select(*POSITION_KEY, "next_offset")


def resolve_start_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decide every configured group's start per partition and store the changes.

    Groups subscribing to a topic the broker lacks get no rows; they are listed by
    ``unknown_subscriptions`` and a consumer for them fails at start.
    """
    t = tables(spark, tables_dir)
    run, store = copied_state(spark, t, "resolve-start", journal=False)
    resolved = materialize(spark, sops.resolve_start_offsets(t.groups(), t.bounds(), store.offsets.read()), f"{run}/result")
    store.offsets.append(sops.position_changes(resolved, "start"))
    # Groups left out because they subscribe to a topic the broker lacks.
    sops.unknown_subscriptions(t.groups(), t.topics(), t.bounds()).write.parquet(f"{run}/unknown_subscriptions")
    return resolved.select(*POSITION_KEY, "start_offset", "action")


def rewind_group_to_time(spark: SparkSession, tables_dir: str, group_ids: list[str] | None = None, at=None) -> DataFrame:
    """Move groups to the first record at or after ``at`` on their subscribed topics.

    Defaults: every configured group, a day before the broker snapshot.
    """
    t = tables(spark, tables_dir)
    at = at if at is not None else lookback(t)
    groups = t.groups() if group_ids is None else t.groups().where(F.col("group_id").isin(group_ids))
    run, store = copied_state(spark, t, "rewind", journal=False)
    rows = materialize(spark, sops.rewind_to_time(t.records(), t.bounds(), groups, store.offsets.read(), at), f"{run}/result")
    _append_positions(store, rows, "rewind to time")
    return rows.select(*POSITION_KEY, "previous_offset", "next_offset")


def commit_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commit every group's retired ranges forward only, appending a row per changed position."""
    t = tables(spark, tables_dir)
    run, store = copied_state(spark, t, "commit")
    rows = materialize(spark, sops.commit_offsets(store.offsets.read(), retired_entries(store.journal.read())), f"{run}/result")
    _append_positions(store, rows.where("changed"), "commit")
    return rows.select(*POSITION_KEY, "next_offset", "changed")


def rate_limited_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return rops.rate_limited_ranges(t.groups(), t.bounds(), t.offsets())


def retention_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours left before retention deletes each group partition's next unread record."""
    t = tables(spark, tables_dir)
    return ops.retention_risk(t.offsets(), t.bounds(), t.topics(), t.records())


def lag_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lag and retention loss of each group partition at every broker snapshot."""
    t = tables(spark, tables_dir)
    return ops.lag_history(t.offsets(), t.read("bounds_history"))
