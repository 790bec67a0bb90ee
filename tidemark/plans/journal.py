"""Jobs over the batch journal, the output listing and replay requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import journal as ops
from tidemark.operators import outputs as oops
from tidemark.operators import ranges as rops
from tidemark.operators import sketches
from tidemark.plans.common import copied_state, tables
from tidemark.schemas import ENTRY_KEY


def journal_pending(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.journal_pending(tables(spark, tables_dir).journal())


def compact_journal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace a working copy of the journal by its pending entries; return the new table."""
    t = tables(spark, tables_dir)
    _run, store = copied_state(spark, t, "compact-journal", offsets=False)
    store.journal.replace(ops.compact_journal(store.journal.read()))
    return store.journal.read().select(*ENTRY_KEY, "status", "seq", "written_at")


def batch_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.batch_latency(tables(spark, tables_dir).journal())


def approx_batch_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_batch_latency_quantiles(tables(spark, tables_dir).journal())


def expired_pending_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return ops.expired_pending_ranges(t.journal(), t.bounds())


def pending_range_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return ops.pending_range_summary(t.journal(), t.records())


def processed_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.processed_coverage(tables(spark, tables_dir).journal())


def coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return ops.coverage_gaps(t.journal(), t.offsets(), t.records())


def commit_gap_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return ops.commit_gap_audit(t.offsets(), t.journal())


def commit_frontier(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return ops.commit_frontier(t.offsets(), t.journal())


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return ops.duplicate_deliveries(t.journal(), t.records())


def overlapping_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.overlapping_batches(tables(spark, tables_dir).journal())


def out_of_order_completions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.out_of_order_completions(tables(spark, tables_dir).journal())


def recovery_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return ops.recovery_plan(t.journal(), t.offsets(), t.manifest(), t.bounds())


def committed_output_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return oops.committed_output_batches(tables(spark, tables_dir).manifest())


def orphan_outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return oops.orphan_outputs(t.manifest(), t.journal())


def validate_range_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Give every replay request a verdict; requests that are not valid go to a quarantine table."""
    from tidemark.session import new_run_dir

    t = tables(spark, tables_dir)
    verdicts = rops.validate_range_requests(t.requests(), t.bounds())
    run = new_run_dir(spark, "requests")
    verdicts.write.parquet(f"{run}/verdicts")
    out = spark.read.parquet(f"{run}/verdicts")
    t.requests().join(out.where("verdict <> 'valid'"), "request_id").write.parquet(f"{run}/quarantine")
    return out


def read_requested_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return rops.read_requested_ranges(t.requests(), t.bounds(), t.records())


def jdbc_journal(spark: SparkSession, tables_dir: str, url: str | None = None, table: str = "batch_journal",
                 options: dict | None = None) -> DataFrame:
    """Copy the journal (exact repeats once) into a relational table by appends and read it back.

    Without ``url`` an in-memory embedded Derby database is used, which only this
    process can see; production passes its own URL and credentials.
    """
    import uuid

    from tidemark.sources.jdbc import JdbcJournal

    t = tables(spark, tables_dir)
    if url is None:
        url = f"jdbc:derby:memory:tidemark_{uuid.uuid4().hex[:8]};create=true"
        options = {"driver": "org.apache.derby.jdbc.EmbeddedDriver", **(options or {})}
    store = JdbcJournal(spark, url, table, options)
    store.append(t.journal().distinct())
    return store.read().select(
        "group_id", "batch_key", "topic", "partition", "from_offset", "until_offset", "status", "seq", "written_at"
    )


def batch_throughput_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consumer throughput history per group and hour, from the journal and the archive."""
    t = tables(spark, tables_dir)
    return ops.batch_throughput_hourly(t.journal(), t.records())
