"""Shared pieces of the jobs: tables, the snapshot clock and per-run folders."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tidemark.session import new_run_dir
from tidemark.sinks.state import StateStore
from tidemark.sources.tables import LogTables

# Jobs that act for one consumer group take it as a parameter; this is the group
# they use when run without one (the busiest group of the sample deployment).
DEFAULT_GROUP = "orders-enricher"
DEFAULT_LOOKBACK_HOURS = 24.0


def tables(spark: SparkSession, tables_dir: str) -> LogTables:
    return LogTables(spark, tables_dir)


def snapshot_time(t: LogTables) -> _dt.datetime:
    """When the broker snapshot was taken: the latest ``observed_at``."""
    return t.bounds().agg(F.max("observed_at")).first()[0]


def lookback(t: LogTables, hours: float = DEFAULT_LOOKBACK_HOURS) -> _dt.datetime:
    """The instant ``hours`` before the broker snapshot, the default for rewinds and as-of views."""
    return snapshot_time(t) - _dt.timedelta(hours=hours)


def copied_state(
    spark: SparkSession, t: LogTables, label: str, journal: bool = True, offsets: bool = True, run: str | None = None
) -> tuple[str, StateStore]:
    """A run folder with working copies of the state tables the job touches.

    Given ``run``, state already in that folder is used as it is.
    """
    run = run or new_run_dir(spark, label)
    store = StateStore(spark, f"{run}/state")
    if offsets and store.offsets.current_path() is None:
        store.offsets.seed(t.offsets())
    if journal and store.journal.current_path() is None:
        store.journal.seed(t.journal())
    return run, store


def materialize(spark: SparkSession, df, path: str):
    """Write ``df`` to ``path`` and read it back, fixing its rows before the state they came from changes."""
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
