"""Consumer jobs: journaled consumption, recovery, catch-up and plain record streams."""

from __future__ import annotations

import datetime
import time
from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, StructField, StructType

from tidemark.functions.ranges import join_records_to_ranges
from tidemark.functions.scan import cut
from tidemark.functions.state import PENDING, RETIRED, current_positions, pending_entries
from tidemark.functions.text import decode_utf8
from tidemark.operators.journal import missed_ranges
from tidemark.operators.ranges import read_offset_ranges
from tidemark.plans.common import DEFAULT_GROUP, copied_state, tables
from tidemark.schemas import PARTITION_KEY, RECORD_KEY
from tidemark.session import new_run_dir
from tidemark.sinks.fence import FencedError
from tidemark.sinks.output import print_lines, read_batches, write_batches
from tidemark.sinks.state import AppendOnlyTable
from tidemark.sources.tables import LogTables, read_records_stream
from tidemark.streaming.consumer import OUTPUT_SCHEMA, GroupConfig, Handler, JournaledConsumer, text_records
from tidemark.streaming.handlers import is_json_object, key_totals, with_dead_letters
from tidemark.streaming.readers import assigned_starts, run_key_value_stream, run_print_stream

CATCH_UP = {"availableNow": True}


def _consumer(spark: SparkSession, t: LogTables, group_id: str, label: str, state_dir: str | None = None,
              handler: Handler = text_records, own_journal: bool = False) -> tuple[str, JournaledConsumer]:
    """A group's consumer with its state in ``state_dir``, or in a new folder of its own."""
    run, store = copied_state(spark, t, label, journal=not own_journal, run=state_dir)
    cfg = GroupConfig.from_table(t.groups(), group_id)
    return run, JournaledConsumer(spark, cfg, store, t.bounds(), f"{run}/output", handler=handler)


def _stream_journaled(spark: SparkSession, t: LogTables, c: JournaledConsumer, checkpoint: str, trigger: dict) -> None:
    q = c.start_stream(read_records_stream(spark, t.path("log_records")), checkpoint, trigger)
    if trigger.get("availableNow"):
        q.awaitTermination()
    else:
        q.processAllAvailable()
        q.stop()
    if q.exception():
        raise q.exception()


def run_group(spark: SparkSession, tables_dir: str, group_id: str, trigger: dict, recover_first: bool,
              settle: bool = True, state_dir: str | None = None, handler: Handler = text_records,
              own_journal: bool = False) -> tuple[str, JournaledConsumer]:
    """Start a group's journaled consumer: optionally recover, resolve the start, stream, settle.

    Called again with the same ``state_dir``, the group goes on where it stopped; only an
    empty folder is filled from the tables.  ``handler`` turns each batch's records into
    its output.  With ``settle``, entries that were left pending behind the new positions
    are retired afterwards; else they stay for a later recovery.  With ``own_journal`` the
    journal starts empty instead of with the batches that other runs have left.
    """
    t = tables(spark, tables_dir)
    run, c = _consumer(spark, t, group_id, "consume", state_dir, handler, own_journal)
    if recover_first:
        c.recover(t.records())
    c.resolve_start(t.groups())
    _stream_journaled(spark, t, c, f"{run}/checkpoint", trigger)
    if settle:
        c.retire_committed()
    return run, c


def start_group(spark: SparkSession, tables_dir: str, group_id: str,
                trigger: dict | None = None, recover_first: bool = True, state_dir: str | None = None,
                handler: Handler = text_records):
    """Start a group's journaled consumer and return the running query; it runs until stopped.

    Started again with the same ``state_dir``, the group goes on where it stopped.

    The default trigger is the group's configured batch interval.  Pending batches
    are recovered first, then the start is resolved on the recovered positions.
    """
    t = tables(spark, tables_dir)
    run, c = _consumer(spark, t, group_id, "consume", state_dir, handler)
    if recover_first:
        c.recover(t.records())
    c.resolve_start(t.groups())
    trigger = trigger or {"processingTime": f"{c.config.batch_interval_ms} milliseconds"}
    return c.start_stream(read_records_stream(spark, t.path("log_records")), f"{run}/checkpoint", trigger)


def consume_with_journal(spark: SparkSession, tables_dir: str, group_id: str = DEFAULT_GROUP,
                         trigger: dict | None = None) -> DataFrame:
    """Stream a group's topics from its resolved start under the journal; return the written output."""
    _run, c = run_group(spark, tables_dir, group_id, trigger or CATCH_UP, recover_first=False, settle=False)
    return read_batches(spark, c.output_root, OUTPUT_SCHEMA).select(
        "topic", "partition", "offset", "key", "value", "timestamp", "batch_key"
    )


JUDGED = "topic string, partition int, offset long, outcome string, rejected_value binary, batch_key string"


def consume_with_dead_letters(spark: SparkSession, tables_dir: str, group_id: str = DEFAULT_GROUP,
                              accepts: Callable[[bytes], bool] = is_json_object, state_dir: str | None = None) -> DataFrame:
    """Run ``accepts`` on every record of a group and return each record's outcome.

    Rejected records do not stop the group: they are set aside with their bytes
    (``dead_letters``) and their batches are committed and retired like any other.
    """
    _run, c = run_group(spark, tables_dir, group_id, CATCH_UP, recover_first=False, settle=False, state_dir=state_dir,
                        handler=with_dead_letters(accepts))
    judged = StructType.fromDDL(JUDGED)
    return read_batches(spark, c.output_root, judged).select("topic", "partition", "offset", "outcome")


def dead_letters(spark: SparkSession, state_dir: str) -> DataFrame:
    """The records that a group with its state in ``state_dir`` has rejected, with their unchanged bytes."""
    judged = read_batches(spark, f"{state_dir}/output", StructType.fromDDL(JUDGED))
    return judged.where("outcome = 'rejected'").select("topic", "partition", "offset", F.col("rejected_value").alias("value"), "batch_key")


KEY_TOTALS = "topic string, key string, records long, value_bytes long, batch_key string"


def consume_key_totals(spark: SparkSession, tables_dir: str, group_id: str = DEFAULT_GROUP, state_dir: str | None = None) -> DataFrame:
    """Running number of records and value bytes per topic and key of a group's stream.

    Called again with the same ``state_dir``, it finishes what was in flight and goes on
    from the stored totals.
    """
    _run, c = run_group(spark, tables_dir, group_id, CATCH_UP, recover_first=True, state_dir=state_dir,
                        handler=key_totals, own_journal=True)
    return read_batches(spark, c.output_root, StructType.fromDDL(KEY_TOTALS)).groupBy("topic", "key").agg(
        F.sum("records").alias("records"), F.sum("value_bytes").alias("value_bytes"))


def catch_up_available_now(spark: SparkSession, tables_dir: str, group_id: str = DEFAULT_GROUP) -> DataFrame:
    """Consume everything available at start in rate-capped batches, then stop."""
    _run, c = run_group(spark, tables_dir, group_id, CATCH_UP, recover_first=False)
    return read_batches(spark, c.output_root, OUTPUT_SCHEMA).select("topic", "partition", "offset", "key", "value")


def recover_then_resume(spark: SparkSession, tables_dir: str, group_id: str = DEFAULT_GROUP,
                        trigger: dict | None = None) -> DataFrame:
    """After a stop: replay the group's pending batches once, then stream on from the resolved start."""
    _run, c = run_group(spark, tables_dir, group_id, trigger or CATCH_UP, recover_first=True)
    return read_batches(spark, c.output_root, OUTPUT_SCHEMA).select("topic", "partition", "offset", "key", "value")


def take_over_group(spark: SparkSession, tables_dir: str, group_id: str, state_dir: str, trigger: dict | None = None,
                    handler: Handler = text_records) -> JournaledConsumer:
    """Take a group over from the consumer that has its state in ``state_dir``, running or not, and go on in its place.

    What that one left unfinished is replayed.  The positions it saved hold whatever the
    group's reset policy.  The stream has a checkpoint of its own, as Spark allows no second
    query on one in use, so it reads the archive from the beginning and leaves out what was delivered.
    """
    t = tables(spark, tables_dir)
    run, c = _consumer(spark, t, group_id, "take-over", state_dir, handler, own_journal=True)
    c.load_state()
    if not c.starts:  # stopped before it had begun anywhere
        c.resolve_start(t.groups())
    c.recover(t.records())
    _stream_journaled(spark, t, c, f"{run}/checkpoint-{c.fence.epoch}", trigger or CATCH_UP)
    return c


def take_over_running_group(spark: SparkSession, tables_dir: str, group_id: str = DEFAULT_GROUP) -> DataFrame:
    """Redeploy a group: a second consumer takes over while the first is in the middle of a batch; return their output.

    The first one is stopped by its next write to the group's state.
    """
    t = tables(spark, tables_dir)
    run, old = _consumer(spark, t, group_id, "take-over", own_journal=True)
    old.resolve_start(t.groups())
    running = old.start_stream(read_records_stream(spark, t.path("log_records")), f"{run}/checkpoint", CATCH_UP)
    while running.isActive and not old.journal_seq:
        time.sleep(0.02)
    new = take_over_group(spark, tables_dir, group_id, run)
    try:
        running.awaitTermination()
    except StreamingQueryException as stopped:
        if FencedError.__name__ not in str(stopped):
            raise
    return read_batches(spark, new.output_root, OUTPUT_SCHEMA).select("topic", "partition", "offset", "key", "value")


def recover_pending_batches(spark: SparkSession, tables_dir: str, group_id: str = DEFAULT_GROUP) -> DataFrame:
    """Replay every pending batch of a group by its ranges, commit forward and retire; return the rewritten output."""
    t = tables(spark, tables_dir)
    _run, c = _consumer(spark, t, group_id, "recover")
    c.recover(t.records())
    return read_batches(spark, c.output_root, OUTPUT_SCHEMA).select(
        "batch_key", "topic", "partition", "offset", "key", "value"
    )


BACKFILLED = "group_id string, topic string, partition int, offset long, key string, value string, batch_key string"
_BACKFILL = "backfill-"


def backfill_missed_records(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Deliver the records that groups committed past without any batch ever holding them; return those of this run.

    The ranges are journaled as begun, written and then retired; positions stay as they
    are.  A run that stopped halfway is finished by the next one with the same ``state_dir``.
    """
    t = tables(spark, tables_dir)
    run, store = copied_state(spark, t, "backfill", run=state_dir)
    last = store.journal.read().groupBy("group_id").agg(F.max("seq").alias("last"))
    parts = ["group_id", "topic", "partition", "from_offset", "until_offset"]
    missed = missed_ranges(store.journal.read(), store.offsets.read(), t.records()).join(last, "group_id", "left")
    store.journal.append(cut(missed.select(
        *parts, F.concat(F.lit(_BACKFILL), F.substring(F.sha2(F.concat_ws("|", *parts), 256), 1, 16)).alias("batch_key"),
        F.lit(PENDING).alias("status"), (F.coalesce("last", F.lit(0)) + 1).alias("seq"), F.current_timestamp().alias("written_at"))),
        control_rows=False)
    begun = cut(pending_entries(store.journal.read()).where(F.col("batch_key").startswith(_BACKFILL)))
    found = join_records_to_ranges(t.records(), begun.select(*parts, "batch_key"))
    out = found.select("group_id", *RECORD_KEY, decode_utf8("key").alias("key"), decode_utf8("value").alias("value"), "batch_key")
    write_batches(out.distinct(), f"{run}/output", begun)
    store.journal.append(begun.withColumns({
        "status": F.lit(RETIRED), "seq": F.col("seq") + 1, "written_at": F.current_timestamp()}), control_rows=False)
    return read_batches(spark, f"{run}/output", StructType.fromDDL(BACKFILLED)).join(
        begun.select("batch_key"), "batch_key", "left_semi").select("group_id", *RECORD_KEY, "key", "value")


def open_committed_stream(spark: SparkSession, tables_dir: str, group_id: str = DEFAULT_GROUP) -> DataFrame:
    """Resolve and store a group's start, then stream key and value of every record from there."""
    t = tables(spark, tables_dir)
    run, c = _consumer(spark, t, group_id, "open-stream")
    resolved = c.resolve_start(t.groups())
    starts = resolved.select(*PARTITION_KEY, F.col("start_offset").alias("from_offset"))
    stream = read_records_stream(spark, t.path("log_records")).where(F.col("topic").isin(c.config.topics))
    q = run_key_value_stream(stream, starts, f"{run}/records", f"{run}/checkpoint", CATCH_UP)
    q.awaitTermination()
    return spark.read.schema("key string, value string").parquet(f"{run}/records")


def print_offset_ranges(spark: SparkSession, tables_dir: str, ranges: list[tuple] | None = None) -> DataFrame:
    """Read the records of the given ranges and print a key/value line for each.

    By default the ranges are the journal's pending entries of every group: what was
    in flight when the consumers stopped.
    """
    t = tables(spark, tables_dir)
    if ranges is None:
        rows = pending_entries(t.journal()).select("topic", "partition", "from_offset", "until_offset").distinct().collect()
        ranges = [tuple(r) for r in rows]
    rec = read_offset_ranges(t.records(), ranges, spark)
    out = rec.select(*RECORD_KEY, decode_utf8("key").alias("key"), decode_utf8("value").alias("value"))
    run = new_run_dir(spark, "print-ranges")
    out = out.persist()
    print_lines(out, f"{run}/lines")
    out.write.parquet(f"{run}/records")
    out.unpersist()
    return spark.read.parquet(f"{run}/records")


def print_assigned_stream(spark: SparkSession, tables_dir: str, assignments: list[tuple] | None = None,
                          group_id: str = DEFAULT_GROUP) -> DataFrame:
    """Stream only the assigned partitions from caller-given offsets, printing every record.

    Default assignment: the partitions in which ``group_id`` holds a position, each
    from that position.  Runs on a 500 ms trigger until stopped; here it stops once
    everything available was processed.
    """
    t = tables(spark, tables_dir)
    if assignments is None:
        rows = current_positions(t.offsets().where(F.col("group_id") == group_id)).select(
            "topic", "partition", "next_offset").collect()
        assignments = [tuple(r) for r in rows]
    run = new_run_dir(spark, "print-assigned")
    q = run_print_stream(
        read_records_stream(spark, t.path("log_records")), assigned_starts(spark, assignments),
        f"{run}/records", f"{run}/lines", f"{run}/checkpoint", {"processingTime": "500 milliseconds"},
    )
    q.processAllAvailable()
    q.stop()
    back = spark.read.schema("topic string, partition int, offset long, key string, value string, batch_id long")
    return back.parquet(f"{run}/records").select("topic", "partition", "offset", "key", "value")


LOADED = StructType([
    StructField("load_date", DateType()), StructField("topic", StringType()), StructField("partition", IntegerType()),
    StructField("next_offset", LongType()),
])


def load_day(spark: SparkSession, t: LogTables, state_dir: str, day: datetime.date) -> None:
    """Deliver what the log gained up to the last broker snapshot of ``day``, from the positions saved before.

    The output goes to the day's own folder, replacing what a crashed run left there; the
    positions are saved after it is complete.  So a run can be repeated.
    """
    saved = AppendOnlyTable(spark, f"{state_dir}/positions", LOADED)
    before = saved.read().where(F.col("load_date") < F.lit(day)).groupBy(*PARTITION_KEY).agg(F.max("next_offset").alias("saved"))
    bounds = t.read("bounds_history").where(F.to_date("observed_at") == F.lit(day)).groupBy(*PARTITION_KEY).agg(
        F.max_by(F.struct("earliest_offset", "latest_offset"), "observed_at").alias("b"))
    # One row per partition of the broker.
    due = bounds.join(before, PARTITION_KEY, "left").select(
        *PARTITION_KEY, F.greatest("saved", "b.earliest_offset").alias("begin"), F.col("b.latest_offset").alias("end"))
    records = t.records().join(F.broadcast(due), PARTITION_KEY).where("offset >= begin AND offset < end")
    records.select(*RECORD_KEY, decode_utf8("key").alias("key"), decode_utf8("value").alias("value")).distinct().write.mode(
        "overwrite").parquet(f"{state_dir}/records/load_date={day}")
    saved.append(due.select(F.lit(day).alias("load_date"), *PARTITION_KEY, F.greatest("begin", "end").alias("next_offset")))


def daily_incremental_load(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """One run for each day with a broker snapshot, each on the positions the one before has saved.

    Days that ``state_dir`` already holds are not loaded again.
    """
    t = tables(spark, tables_dir)
    state_dir = state_dir or new_run_dir(spark, "daily-load")
    done = {r[0] for r in AppendOnlyTable(spark, f"{state_dir}/positions", LOADED).read().select("load_date").distinct().collect()}
    days = t.read("bounds_history").select(F.to_date("observed_at").alias("day")).distinct().orderBy("day").collect()
    for (day,) in days:
        if day not in done:
            load_day(spark, t, state_dir, day)
    schema = "topic string, partition int, offset long, key string, value string, load_date date"
    if not days:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{state_dir}/records").select("load_date", *RECORD_KEY, "key", "value")
