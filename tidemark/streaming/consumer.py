"""The journaled consumer: each record reaches the output once, across crashes and restarts.

For every non-empty batch, in this order:

1. cut the records into batches of at most ``cap`` offsets per partition, where
   ``cap = max_rate_per_partition * batch_interval_ms / 1000``; each batch gets a
   ``batch_key`` hashed from the group and its sorted ranges, so a redelivered batch
   has the same key;
2. journal the batch's ranges as begun (status 1);
3. write its output under its ``batch_key``, all-or-nothing (``sinks.output``);
4. note which offsets the batch delivered;
5. commit positions forward only: a position moves to a range end only if that raises it;
6. retire the ranges (status 2).

A group has one consumer at a time.  A new one takes the group over, also from one that still runs: from then on
the old one's output stays invisible, and it fails at its next step (``sinks.fence``).

A crash after step 2 leaves pending entries; ``recover`` replays them by range,
replaces what these batches had written, commits and retires.

Records may arrive in any order.  A record at or above its partition's position is new.
One below it, but not below the group's start, is either a redelivery or late; the
offsets noted in step 4 tell which, and late records go into batches of their own.  So a
redelivered micro-batch adds nothing, and an archive whose files hold interleaved
offsets loses nothing.  They are kept as bitmaps, a bit per offset.

Every few dozen steps the state tables are compacted, so a restart reads few files however long
the group has run: of the journal, unfinished entries stay, and the finished ones move to a table of their own.
Several capped batches may share one Spark job (``batches_per_job``): each keeps its
own key, ranges and folder, and the four steps still run in order for all of them.
How much one micro-batch holds is set at the source (``maxOffsetsPerTrigger`` for
Kafka, ``maxFilesPerTrigger`` for files).  Only control rows (one per batch range)
reach the driver, never records, and they are collected one wave of
``batches_per_job`` batches at a time.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tidemark import schemas
from tidemark.functions.bitmaps import block_of, in_bits, offsets_as_bits
from tidemark.functions.ranges import join_records_to_ranges
from tidemark.functions.state import PENDING, RETIRED, current_positions, journal_entries, pending_entries
from tidemark.functions.text import decode_utf8
from tidemark.operators.ranges import prune_to_ranges
from tidemark.operators.start import UnknownTopicError, position_changes, resolve_start_offsets
from tidemark.schemas import PARTITION_KEY
from tidemark.sinks.fence import Fence
from tidemark.sinks.output import last_attempt, manifest, valid_attempts, write_batches
from tidemark.sinks.state import AppendOnlyTable, StateStore

Handler = Callable[[DataFrame], DataFrame]


class ExpiredRangeError(RuntimeError):
    """A pending range starts below the earliest retained offset and cannot be replayed in full."""


def keeps_records(handler: Handler) -> Handler:
    """Declare that a handler returns one row per record: a batch whose output has more or fewer is not committed."""
    handler.keeps_records = True
    return handler


@keeps_records
def text_records(batch: DataFrame) -> DataFrame:
    """The default handler: records with key and value as UTF-8 text, keyed by batch."""
    return batch.select(
        "topic", "partition", "offset", "timestamp",
        decode_utf8("key").alias("key"), decode_utf8("value").alias("value"), "batch_key",
    )


OUTPUT_SCHEMA = StructType([
    StructField("topic", StringType()),
    StructField("partition", schemas.RECORDS["partition"].dataType),
    StructField("offset", LongType()),
    StructField("timestamp", schemas.RECORDS["timestamp"].dataType),
    StructField("key", StringType()),
    StructField("value", StringType()),
    StructField("batch_key", StringType()),
])


RESOLVED_SCHEMA = (
    "group_id string, topic string, partition int, start_offset long, action string, position long, seq long"
)


@dataclass
class GroupConfig:
    group_id: str
    topics: list[str]
    cap: int
    auto_offset_reset: str | None = None
    on_missing: str | None = None
    batch_interval_ms: int = 500

    @classmethod
    def from_table(cls, groups: DataFrame, group_id: str) -> GroupConfig:
        rows = groups.where(F.col("group_id") == F.lit(group_id)).limit(2).collect()
        if len(rows) != 1:
            raise KeyError(f"consumer group {group_id!r} is not configured")
        r = rows[0]
        cap = int(r["max_rate_per_partition"] * r["batch_interval_ms"] // 1000)
        if cap < 1:
            raise ValueError(f"consumer group {group_id!r} may not read a single offset per batch at its rate and interval")
        return cls(r["group_id"], list(r["subscribed_topics"]), cap, r["auto_offset_reset"],
                   r["on_missing"], int(r["batch_interval_ms"]))


def batch_key(group_id: str, ranges: list[tuple], late: bool = False) -> str:
    """16 hex digits identifying a batch by its group and sorted (topic, partition, from, until) ranges.

    A batch of late records may have the same ranges as one that left them out, so it is told apart.
    """
    text = group_id + ("|late|" if late else "|") + ";".join(f"{t}:{p}:{lo}:{hi}" for t, p, lo, hi in sorted(ranges))
    return hashlib.sha256(text.encode("utf-8")).hexdigest()[:16]


def _now() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc)


@dataclass
class JournaledConsumer:
    """Runs one consumer group's batches under the journal, as the group's only writer until another takes over."""

    spark: SparkSession
    config: GroupConfig
    store: StateStore
    bounds: DataFrame
    output_root: str
    handler: Handler = text_records
    batches_per_job: int = 4096
    positions: dict = field(default_factory=dict)
    starts: dict = field(default_factory=dict)
    seqs: dict = field(default_factory=dict)
    journal_seq: int = 0
    attempts: int | None = None
    loaded: bool = False
    fence: Fence | None = None
    outputs: AppendOnlyTable | None = None

    # -- state -------------------------------------------------------------------

    def _group_offsets(self) -> DataFrame:
        return self.store.offsets.read().where(F.col("group_id") == F.lit(self.config.group_id))

    def _group_journal(self) -> DataFrame:
        return self.store.journal.read().where(F.col("group_id") == F.lit(self.config.group_id))

    def take_over(self) -> None:
        """Become the group's writer, once; a consumer that wrote before can change nothing any more."""
        if self.fence is None:
            self.outputs = manifest(self.spark, self.output_root)
            self.fence = self.store.take_over(self.outputs)

    def load_state(self) -> None:
        """Take the group over and read its current positions and journal sequence (control rows only)."""
        self.take_over()
        self._load_positions()
        self.starts = self._stored_starts()
        self._load_journal_seq()

    def _load_positions(self) -> None:
        pos = current_positions(self._group_offsets()).select("topic", "partition", "next_offset", "seq").collect()
        self.positions = {(r["topic"], r["partition"]): r["next_offset"] for r in pos}
        self.seqs = {(r["topic"], r["partition"]): r["seq"] for r in pos}

    def _load_journal_seq(self) -> None:
        top = self._group_journal().agg(F.max("seq")).first()[0]
        self.journal_seq = int(top or 0)
        self.loaded = True

    def _stored_starts(self) -> dict:
        mine = self.store.starts.read().where(F.col("group_id") == F.lit(self.config.group_id))
        last = mine.groupBy(*PARTITION_KEY).agg(F.max_by("start_offset", "seq").alias("start")).collect()
        return {(r["topic"], r["partition"]): r["start"] for r in last}

    def _delivered(self) -> DataFrame:
        return self.store.delivered.read().where(F.col("group_id") == F.lit(self.config.group_id)).drop("group_id")

    def _note_delivered(self, records: DataFrame) -> None:
        """Note the offsets of records together with the journal rows (``first_seq`` to ``last_seq``) that began their batches."""
        place = [*PARTITION_KEY, "block", "first_seq", "last_seq"]
        bits = records.withColumn("block", block_of("offset")).groupBy(*place).agg(
            F.max("offset").alias("top"), offsets_as_bits("offset").alias("bits"))
        self.store.delivered.append(bits.withColumn("group_id", F.lit(self.config.group_id)), control_rows=False)

    def _undelivered(self, records: DataFrame) -> DataFrame:
        """The records whose offsets no batch has delivered."""
        seen = self._delivered().groupBy(*PARTITION_KEY, "block").agg(F.bitmap_or_agg("bits").alias("bits"))
        return (records.withColumn("block", block_of("offset")).join(seen, [*PARTITION_KEY, "block"], "left")
                .where(~in_bits("offset", "bits")).select(*records.columns))

    def _write(self, records: DataFrame, keys: list[str], count: int) -> None:
        """Write what the handler makes of ``count`` records as the content of the batches in ``keys``."""
        if self.attempts is None:
            self.attempts = last_attempt(self.spark, self.output_root)
        self.attempts += 1
        write_batches(self.handler(records), self.output_root, keys, self.attempts, self.outputs,
                      count if getattr(self.handler, "keeps_records", False) else None)

    def compact_state(self, most_files: int = 64) -> None:
        """Compact the state tables that have ``most_files`` files or more; a crash at any point loses nothing."""
        def unfinished(journal: DataFrame) -> DataFrame:
            entries = journal_entries(journal)
            done = entries.where(F.col("status") == RETIRED)
            self.store.retired.append(done)
            # The last entry stays too, so that numbering goes on from it.
            last = done.join(done.groupBy("group_id").agg(F.max("seq").alias("seq")), ["group_id", "seq"], "left_semi")
            return entries.where(F.col("status") == PENDING).unionByName(last)

        def merged(delivered: DataFrame) -> DataFrame:
            # What belongs to an unfinished entry is told apart until it is finished.
            begun = pending_entries(self.store.journal.read()).select("group_id", F.col("seq").alias("first_seq")).distinct()
            own = delivered.join(begun, ["group_id", "first_seq"], "left_semi")
            rest = delivered.join(begun, ["group_id", "first_seq"], "left_anti").groupBy("group_id", *PARTITION_KEY, "block").agg(
                F.max("top").alias("top"), F.bitmap_or_agg("bits").alias("bits"))
            return own.unionByName(rest.withColumns({"first_seq": F.lit(-1), "last_seq": F.lit(-1)}))

        self.store.delivered.compact(merged, most_files)
        self.store.journal.compact(unfinished, most_files)
        self.store.offsets.compact(current_positions, most_files)
        self.outputs.compact(valid_attempts, most_files)

    def ensure_state(self) -> None:
        """Load state once; afterwards this consumer, the group's only writer, keeps it current."""
        if not self.loaded:
            self.load_state()

    def _append_journal(self, ranges: list[tuple], status: int) -> None:
        now = _now()
        rows = []
        for key, t, p, lo, hi in ranges:
            self.journal_seq += 1
            rows.append((self.config.group_id, key, t, p, lo, hi, status, self.journal_seq, now))
        self.store.journal.append_rows(rows)

    def _commit(self, ranges: list[tuple], note: str) -> None:
        """Forward-only commit of each partition's largest range end."""
        ends: dict = {}
        for _, t, p, _lo, hi in ranges:
            ends[(t, p)] = max(ends.get((t, p), hi), hi)
        now = _now()
        rows = []
        for tp, end in sorted(ends.items()):
            cur = self.positions.get(tp)
            if cur is None or end > cur:
                seq = self.seqs.get(tp, 0) + 1
                rows.append((self.config.group_id, tp[0], tp[1], end, seq, now, note))
                self.positions[tp] = end
                self.seqs[tp] = seq
        if rows:
            self.store.offsets.append_rows(rows)

    # -- start ---------------------------------------------------------------------

    def resolve_start(self, groups: DataFrame) -> DataFrame:
        """Decide and store where the group starts; an unknown subscribed topic is an error."""
        known = {r["topic"] for r in self.bounds.where(F.col("topic").isin(self.config.topics)).select("topic").distinct().collect()}
        missing = sorted(set(self.config.topics) - known)
        if missing:
            raise UnknownTopicError(f"group {self.config.group_id!r} subscribes to unknown topics {missing}")
        self.take_over()
        # ``on_missing`` is for planning starts by hand: a running group skips to the log end instead.
        g = groups.where(F.col("group_id") == F.lit(self.config.group_id)).withColumn("on_missing", F.lit(None).cast("string"))
        # One row per partition of the group's topics: small enough to hold as control rows.
        rows = resolve_start_offsets(g, self.bounds, self._group_offsets()).collect()
        resolved = self.spark.createDataFrame(rows, RESOLVED_SCHEMA)
        changed = [r for r in rows if r["position"] is None or r["position"] != r["start_offset"]]
        if changed:
            self.store.offsets.append(position_changes(resolved, "start"))
        if not self.loaded:
            self._load_journal_seq()
        # Positions of topics that the group has left are kept as well: they tell which old entries are settled.
        self._load_positions()
        for r in rows:
            tp = (r["topic"], r["partition"])
            self.positions[tp] = r["start_offset"]
            moved = r["position"] is None or r["position"] != r["start_offset"]
            self.seqs[tp] = (r["seq"] or 0) + 1 if moved else r["seq"]
        # A group that goes on from its position keeps its first start: late records above it are still due.
        before = self._stored_starts()
        self.starts = {tp: before[tp] if tp in before and before[tp] <= r["start_offset"] == r["position"] else r["start_offset"]
                       for r in rows for tp in [(r["topic"], r["partition"])]}
        new = [(self.config.group_id, *tp, start, self.seqs[tp]) for tp, start in self.starts.items() if before.get(tp) != start]
        if new:
            self.store.starts.append_rows(new)
        # A policy may send the group back over what it has delivered; it goes on behind that.
        ends = self._delivered().groupBy(*PARTITION_KEY).agg(F.max("top")).collect()
        self._commit([("", t, p, end, end + 1) for t, p, end in ends if (t, p) in self.starts], "delivered before")
        return resolved

    # -- one batch -------------------------------------------------------------------

    def _floors(self) -> DataFrame:
        rows = [(t, p, o, min(o, self.starts.get((t, p), o))) for (t, p), o in self.positions.items() if t in self.config.topics]
        schema = "topic string, partition int, floor long, start long"
        # One row per subscribed partition: bounded by the topics' partition count.
        return F.broadcast(self.spark.createDataFrame(rows, schema))

    def process(self, records: DataFrame, batch_id: int | None = None) -> int:
        """Process one micro-batch (or any batch DataFrame of records); returns batches written."""
        cap = self.config.cap
        recs = (
            records.where(F.col("topic").isin(self.config.topics))
            .join(self._floors(), PARTITION_KEY, "inner")
            .where(F.col("offset") >= F.col("start")).drop("start")
            .distinct()
            .withColumn("slice", F.floor((F.col("offset") - F.col("floor")) / F.lit(cap)).cast("long"))
        )
        arrived = recs = recs.persist()
        # Below the position: redelivered, or late.
        if arrived.where("slice < 0").take(1):
            recs = arrived.where("slice >= 0").unionByName(self._undelivered(arrived.where("slice < 0"))).persist()
        part_top = recs.groupBy(*PARTITION_KEY).agg((F.max("offset") + 1).alias("end"))
        ctl = recs.groupBy(*PARTITION_KEY, "floor", "slice").agg(
            F.min("offset").alias("first"), (F.max("offset") + 1).alias("last"), F.count("*").alias("records")).join(part_top, PARTITION_KEY)
        # Ranges of late records are tight, so that no two such batches have the same.
        ctl = ctl.select(
            "slice", *PARTITION_KEY, "records",
            F.when(F.col("slice") < 0, F.col("first")).otherwise(F.col("floor") + F.col("slice") * cap).alias("lo"),
            F.when(F.col("slice") < 0, F.col("last")).otherwise(
                F.least(F.col("floor") + (F.col("slice") + 1) * cap, F.col("end"))).alias("hi"),
        ).persist()
        try:
            first, last = ctl.agg(F.min("slice"), F.max("slice")).first()
            if first is None:
                return 0
            written = 0
            # Control rows (one per batch range) are collected one wave at a time, so the
            # driver holds at most ``batches_per_job`` batches however long the backlog.
            for lo_slice in range(first, last + 1, self.batches_per_job):
                hi_slice = lo_slice + self.batches_per_job - 1
                rows = ctl.where(F.col("slice").between(lo_slice, hi_slice)).collect()
                if not rows:
                    continue
                by_slice: dict = {}
                for r in rows:
                    by_slice.setdefault(r["slice"], []).append((r["topic"], r["partition"], r["lo"], r["hi"]))
                wave = sorted(by_slice)
                keys = {sl: batch_key(self.config.group_id, by_slice[sl], sl < 0) for sl in wave}
                ranges = [(keys[sl], t, p, a, b) for sl in wave for t, p, a, b in sorted(by_slice[sl])]
                slice_keys = self.spark.createDataFrame(list(keys.items()), "slice long, batch_key string")
                begun = self.journal_seq + 1
                self._append_journal(ranges, PENDING)
                out = recs.where(F.col("slice").between(lo_slice, hi_slice)).join(F.broadcast(slice_keys), "slice")
                self._write(out.drop("floor", "slice"), list(keys.values()), sum(r["records"] for r in rows))
                self._note_delivered(out.withColumns({"first_seq": F.lit(begun), "last_seq": F.lit(begun + len(ranges) - 1)}))
                self._commit(ranges, "commit")
                self._append_journal(ranges, RETIRED)
                self.compact_state()
                written += len(wave)
            return written
        finally:
            ctl.unpersist()
            recs.unpersist()
            arrived.unpersist()

    # -- recovery ------------------------------------------------------------------

    def pending(self) -> list:
        cols = ["batch_key", "topic", "partition", "from_offset", "until_offset", "seq"]
        return pending_entries(self._group_journal()).select(*cols).collect()

    def recover(self, records: DataFrame) -> int:
        """Replay every pending batch of the group by its ranges; returns batches replayed.

        Fails before writing anything if a non-empty pending range starts below its
        partition's earliest retained offset: a partial replay would silently lose records.
        """
        self.ensure_state()
        pend = self.pending()
        if not pend:
            return 0
        ranges = [(r["batch_key"], r["topic"], r["partition"], r["from_offset"], r["until_offset"]) for r in pend]
        rdf = self.spark.createDataFrame([tuple(r) for r in pend],
                                         "batch_key string, topic string, partition int, from_offset long, until_offset long, seq long")
        expired = rdf.join(self.bounds.select(*PARTITION_KEY, "earliest_offset"), PARTITION_KEY).where(
            (F.col("from_offset") < F.col("until_offset")) & (F.col("from_offset") < F.col("earliest_offset"))
        ).take(1)
        if expired:
            raise ExpiredRangeError(f"pending range below the earliest offset: {expired[0].asDict()}")
        rec = prune_to_ranges(records, [r[1:] for r in ranges])
        hits = join_records_to_ranges(rec, rdf).drop("from_offset", "until_offset")
        # The range of a batch of late records also holds what only other batches have delivered.
        noted = self._delivered().join(F.broadcast(rdf.select(F.col("seq").alias("first_seq")).distinct()), "first_seq", "left_semi")
        own = hits.withColumn("block", block_of("offset")).join(noted, [*PARTITION_KEY, "block"]).where(
            F.col("seq").between(F.col("first_seq"), F.col("last_seq")) & in_bits("offset", "bits"))
        hits = self._undelivered(hits).unionByName(own.select(*hits.columns)).distinct()
        keys = sorted({r[0] for r in ranges})
        replayed = hits.drop("seq").distinct().persist()
        self._write(replayed, keys, replayed.count())
        replayed.unpersist()
        # Every entry has bitmaps of its own, far larger than its few records: so the records are brought together, not the bitmaps.
        noted = hits.withColumns({"first_seq": F.col("seq"), "last_seq": F.col("seq")}).repartition(*PARTITION_KEY, "first_seq")
        self._note_delivered(noted)
        self._commit(ranges, "recovered")
        self._append_journal(ranges, RETIRED)
        return len(keys)

    def retire_committed(self) -> int:
        """Retire pending entries whose end the group already committed past; nothing is replayed."""
        self.ensure_state()
        done = [
            (r["batch_key"], r["topic"], r["partition"], r["from_offset"], r["until_offset"])
            for r in self.pending()
            if self.positions.get((r["topic"], r["partition"])) is not None
            and r["until_offset"] <= self.positions[(r["topic"], r["partition"])]
        ]
        if done:
            self._append_journal(done, RETIRED)
        return len(done)

    # -- streaming -------------------------------------------------------------------

    def start_stream(self, stream: DataFrame, checkpoint: str, trigger: dict):
        """Start the streaming query; each micro-batch runs ``process``."""
        q = (
            stream.where(F.col("topic").isin(self.config.topics))
            .writeStream.foreachBatch(lambda df, bid: self.process(df, bid))
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger)
        )
        return q.start()
