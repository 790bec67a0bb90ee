"""Operators over the in-flight batch journal.

A journal entry is (group_id, batch_key, topic, partition, from_offset,
until_offset); its status is that of its latest row (``functions.state``).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.ranges import (
    bucket_ranges,
    complement_within,
    join_records_to_ranges,
    length_class,
    merge_intervals,
    pow2,
)
from tidemark.functions.scan import cut, prefix_scan
from tidemark.functions.state import (
    HISTORY_ORDER,
    PENDING,
    RETIRED,
    current_positions,
    first_positions,
    journal_entries,
    pending_entries,
    retired_entries,
)
from tidemark.functions.text import byte_length
from tidemark.schemas import ENTRY_KEY, PARTITION_KEY, POSITION_KEY, RECORD_KEY


def journal_pending(journal: DataFrame) -> DataFrame:
    """Entries still in progress, with the seq and time of the row that decided it."""
    return pending_entries(journal).select(*ENTRY_KEY, "seq", "written_at")


def compact_journal(journal: DataFrame) -> DataFrame:
    """The journal cut down to one row per pending entry; retired work is dropped."""
    return pending_entries(journal).select(*ENTRY_KEY, "status", "seq", "written_at")


def batch_latency(journal: DataFrame) -> DataFrame:
    """Per fully retired batch: first begin time, last retire time and the time between."""
    e = journal_entries(journal)
    done = e.groupBy("group_id", "batch_key").agg(
        F.count("*").alias("ranges"), F.min("status").alias("__min_status")
    ).where(F.col("__min_status") == RETIRED)
    times = journal.groupBy("group_id", "batch_key").agg(
        F.min(F.when(F.col("status") == PENDING, F.col("written_at"))).alias("begun_at"),
        F.max(F.when(F.col("status") == RETIRED, F.col("written_at"))).alias("retired_at"),
    )
    ms = F.floor((F.unix_micros("retired_at") - F.unix_micros("begun_at")) / 1000).cast("long")
    return done.join(times, ["group_id", "batch_key"], "inner").select(
        "group_id", "batch_key", "ranges", "begun_at", "retired_at", ms.alias("latency_ms")
    )


def expired_pending_ranges(journal: DataFrame, bounds: DataFrame) -> DataFrame:
    """Pending non-empty ranges whose start retention already deleted."""
    p = pending_entries(journal).join(bounds.select(*PARTITION_KEY, "earliest_offset"), PARTITION_KEY, "inner")
    p = p.where((F.col("from_offset") < F.col("until_offset")) & (F.col("from_offset") < F.col("earliest_offset")))
    return p.select(
        *ENTRY_KEY, "earliest_offset",
        (F.least("until_offset", "earliest_offset") - F.col("from_offset")).alias("lost"),
    )


def pending_range_summary(journal: DataFrame, records: DataFrame) -> DataFrame:
    """Per pending range holding archived records: their count, offsets and payload bytes."""
    pend = pending_entries(journal).select(*ENTRY_KEY)
    rec = records.select(*RECORD_KEY, byte_length("value").alias("n")).distinct()
    hits = join_records_to_ranges(rec, pend)
    return hits.groupBy(*ENTRY_KEY).agg(
        F.count("*").alias("n_records"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("value_bytes"),
    )


def processed_coverage(journal: DataFrame) -> DataFrame:
    """Each group's retired ranges merged into maximal disjoint intervals per partition."""
    r = retired_entries(journal, non_empty=True).select(*POSITION_KEY, "from_offset", "until_offset")
    return merge_intervals(r, POSITION_KEY)


def commit_frontier(offsets: DataFrame, journal: DataFrame) -> DataFrame:
    """Per group partition: end of the gap-free retired run from its first position, and the highest end.

    Without the journal, only the frontier is safe to commit when batches finish out of order.
    """
    base = first_positions(offsets)
    retired = retired_entries(journal)
    highest = retired.groupBy(*POSITION_KEY).agg(F.max("until_offset").alias("__top"))
    merged = merge_intervals(retired.select(*POSITION_KEY, "from_offset", "until_offset"), POSITION_KEY)
    holding = merged.join(base, POSITION_KEY, "inner").where(
        (F.col("from_offset") <= F.col("base_offset")) & (F.col("until_offset") > F.col("base_offset"))
    ).select(*POSITION_KEY, F.col("until_offset").alias("__run_end"))
    return base.join(holding, POSITION_KEY, "left").join(highest, POSITION_KEY, "left").select(
        *POSITION_KEY, "base_offset",
        F.coalesce("__run_end", "base_offset").alias("frontier"),
        F.greatest("base_offset", "__top").alias("highest"),
    )


def _committed_spans(offsets: DataFrame) -> DataFrame:
    """Per group partition, its first position ``base_offset`` and its current one, ``position``."""
    current = current_positions(offsets).select(*POSITION_KEY, F.col("next_offset").alias("position"))
    return first_positions(offsets).join(current, POSITION_KEY)


def missed_ranges(journal: DataFrame, offsets: DataFrame, records: DataFrame, most: int = 1 << 20) -> DataFrame:
    """Ranges around the records that a group committed past while no batch, finished or not, ever held them.

    A range begins and ends with a missed record and spans at most ``most`` offsets, so
    that one task can write it.  No offset within it was in any batch of the group.
    """
    held = cut(merge_intervals(journal.select(*POSITION_KEY, "from_offset", "until_offset").distinct(), POSITION_KEY))
    gaps = cut(complement_within(held, _committed_spans(offsets), POSITION_KEY, "base_offset", "position"))
    hits = join_records_to_ranges(records.select(*RECORD_KEY), gaps)
    place = [F.col("from_offset").alias("gap"), F.floor(F.col("offset") / most).alias("block")]
    return hits.groupBy(*POSITION_KEY, *place).agg(
        F.min("offset").alias("from_offset"), (F.max("offset") + 1).alias("until_offset")).drop("gap", "block")


def coverage_gaps(journal: DataFrame, offsets: DataFrame, records: DataFrame) -> DataFrame:
    """Offset intervals a group committed past that no retired batch covered, with their archived records."""
    covered = cut(processed_coverage(journal))
    gaps = cut(complement_within(covered, _committed_spans(offsets), POSITION_KEY, "base_offset", "position"))
    hits = join_records_to_ranges(records.select(*RECORD_KEY), gaps)
    counts = hits.groupBy(*POSITION_KEY, "from_offset").agg(F.count_distinct("offset").alias("records"))
    return gaps.join(counts, [*POSITION_KEY, "from_offset"], "left").select(
        *POSITION_KEY, "from_offset", "until_offset", F.coalesce("records", F.lit(0)).alias("records")
    )


def commit_gap_audit(offsets: DataFrame, journal: DataFrame) -> DataFrame:
    """Forward commits that moved a group past offsets no retired batch of the group covered.

    A commit moves its partition's position from the one written before it (history
    order) to its own ``next_offset``; every offset of that step should lie in some
    retired range, whenever it was retired.  Uncovered offsets per step are
    ``(next - previous) - (C(next) - C(previous))`` with ``C(x)`` the covered length
    below ``x``.  Over the merged (disjoint) coverage, ``C(x) = A*x - B`` where ``A`` is
    the number of intervals opened before ``x`` less those closed before it (0 or 1)
    and ``B`` the sum of their starts less the sum of their ends.  One ordered sum
    over interval starts, interval ends and step ends gives both at once, as
    ``2*B + A`` (``A`` is its parity).  No step is ever paired with coverage
    intervals, so a partition with many commits and many batches stays linear.
    """
    h = prefix_scan(offsets.distinct(), POSITION_KEY, HISTORY_ORDER, "next_offset", "previous_offset", how="last")
    steps = cut(h.where(F.col("next_offset") > F.col("previous_offset")))
    covered = cut(processed_coverage(journal))
    ends = steps.select(*POSITION_KEY, F.col("previous_offset").alias("at")).union(
        steps.select(*POSITION_KEY, F.col("next_offset").alias("at"))
    ).distinct()
    # kind 0: step end; 1: interval start (+1 open, +start); 2: interval end (-1 open, -end).
    # A step end sorts before interval events at its own offset, so only those strictly
    # below it count.
    ev = ends.select(*POSITION_KEY, "at", F.lit(0).alias("kind"), F.lit(None).cast("long").alias("w")).unionByName(
        covered.select(*POSITION_KEY, F.col("from_offset").alias("at"), F.lit(1).alias("kind"),
                       (F.col("from_offset") * 2 + 1).alias("w"))
    ).unionByName(
        covered.select(*POSITION_KEY, F.col("until_offset").alias("at"), F.lit(2).alias("kind"),
                       (F.col("until_offset") * -2 - 1).alias("w"))
    )
    ev = prefix_scan(ev, POSITION_KEY, ["at", "kind"], "w", "__e", how="sum")
    open_ = F.pmod(F.col("__e"), F.lit(2))
    below = open_ * F.col("at") - F.shiftright(F.col("__e") - open_, 1)
    c = ev.where(F.col("kind") == 0).select(*POSITION_KEY, "at", below.alias("covered_below"))
    lo = c.select(*POSITION_KEY, F.col("at").alias("previous_offset"), F.col("covered_below").alias("__c_lo"))
    hi = c.select(*POSITION_KEY, F.col("at").alias("next_offset"), F.col("covered_below").alias("__c_hi"))
    out = steps.join(lo, [*POSITION_KEY, "previous_offset"]).join(hi, [*POSITION_KEY, "next_offset"])
    uncovered = (F.col("next_offset") - F.col("previous_offset")) - (F.col("__c_hi") - F.col("__c_lo"))
    return out.select(
        *POSITION_KEY, "seq", "previous_offset", "next_offset", uncovered.alias("uncovered"),
        "committed_at", "metadata",
    ).where(F.col("uncovered") > 0)


def _batch_intervals(entries: DataFrame) -> DataFrame:
    """Per (group, batch, partition), the batch's own offsets as disjoint intervals."""
    keys = ["group_id", "batch_key", *PARTITION_KEY]
    return merge_intervals(entries.select(*keys, "from_offset", "until_offset"), keys)


def overlapping_batches(journal: DataFrame) -> DataFrame:
    """Pairs of different batches of one group sharing offsets in a partition, with the shared size.

    Ranges are bucketed by their own length class (see ``functions.ranges``); two
    intervals that overlap share a bucket at the larger one's class, so candidates
    are found by equi-joins on buckets and each shared offset is counted in exactly
    one bucket, the one it falls in.
    """
    iv = cut(_batch_intervals(journal_entries(journal)))
    b = bucket_ranges(iv)
    w = pow2("__rc")
    # Each interval is probed at its own class and the coarser ones of its partition, so
    # a pair is met in the longer interval's class and no interval is cut finer than needed.
    classes = b.select("group_id", *PARTITION_KEY, "__rc").distinct()
    own = length_class(F.col("until_offset") - F.col("from_offset"))
    probe = iv.join(classes, ["group_id", *PARTITION_KEY]).where(F.col("__rc") >= own).withColumn(
        "__rb", F.explode(F.sequence(
            F.floor(F.col("from_offset") / w).cast("long"),
            F.floor((F.col("until_offset") - 1) / w).cast("long"),
        ))
    )
    a = probe.alias("a")
    c = b.alias("c")
    keys = ["group_id", *PARTITION_KEY, "__rc", "__rb"]
    cond = [F.col(f"a.{k}") == F.col(f"c.{k}") for k in keys] + [
        F.col("a.batch_key") != F.col("c.batch_key"),
        F.col("a.from_offset") < F.col("c.until_offset"),
        F.col("c.from_offset") < F.col("a.until_offset"),
        # count a pair once: at the class of the longer interval (ties: larger batch key side)
        (F.col("c.until_offset") - F.col("c.from_offset") > F.col("a.until_offset") - F.col("a.from_offset"))
        | ((F.col("c.until_offset") - F.col("c.from_offset") == F.col("a.until_offset") - F.col("a.from_offset"))
           & (F.col("c.batch_key") > F.col("a.batch_key"))),
    ]
    j = a.join(c, cond, "inner")
    bw = F.expr("shiftleft(CAST(1 AS BIGINT), c.__rc)")
    lo = F.greatest(F.col("a.from_offset"), F.col("c.from_offset"), F.col("c.__rb") * bw)
    hi = F.least(F.col("a.until_offset"), F.col("c.until_offset"), (F.col("c.__rb") + 1) * bw)
    j = j.select(
        F.col("a.group_id").alias("group_id"), F.col("a.topic").alias("topic"),
        F.col("a.partition").alias("partition"),
        F.least("a.batch_key", "c.batch_key").alias("batch_a"),
        F.greatest("a.batch_key", "c.batch_key").alias("batch_b"),
        F.greatest(hi - lo, F.lit(0)).alias("shared"),
    )
    return j.groupBy("group_id", *PARTITION_KEY, "batch_a", "batch_b").agg(
        F.sum("shared").cast("long").alias("overlap")
    ).where(F.col("overlap") > 0)


def duplicate_deliveries(journal: DataFrame, records: DataFrame) -> DataFrame:
    """Per group partition, archived records that retired batches processed more than once.

    Delivery depth is computed on intervals first (a sweep of +1/-1 events per
    partition), so only stretches covered twice or more touch the records.
    """
    keys = POSITION_KEY
    retired = retired_entries(journal, non_empty=True)
    own = cut(_batch_intervals(retired))
    events = own.select(*keys, F.col("from_offset").alias("pos"), F.lit(1).alias("d")).unionByName(
        own.select(*keys, F.col("until_offset").alias("pos"), F.lit(-1).alias("d"))
    ).groupBy(*keys, "pos").agg(F.sum("d").alias("d"))
    events = cut(prefix_scan(events, keys, ["pos"], "d", "depth", how="sum", inclusive=True))
    events = prefix_scan(events, keys, ["pos"], "pos", "next_pos", how="last", descending=True)
    multi = events.where((F.col("depth") >= 2) & F.col("next_pos").isNotNull()).select(
        *keys, F.col("pos").alias("from_offset"), F.col("next_pos").alias("until_offset"), "depth"
    )
    rec = records.select(*RECORD_KEY).distinct()
    hits = join_records_to_ranges(rec, multi)
    return hits.groupBy(*keys).agg(
        F.count("*").alias("records"), F.sum(F.col("depth") - 1).cast("long").alias("extra")
    )


_OOO_SCHEMA = (
    "group_id string, batch_key string, topic string, partition int, from_offset long, "
    "until_offset long, done_seq long, overtaken_by long"
)


def _count_overtakers(pdf: pd.DataFrame) -> pd.DataFrame:
    """For each entry, how many entries with a larger start finished earlier (Fenwick tree)."""
    n = len(pdf)
    frm = pdf["from_offset"].to_numpy()
    done = pdf["done_seq"].to_numpy()
    ranks = np.searchsorted(np.unique(done), done) + 1
    tree = np.zeros(len(np.unique(done)) + 1, dtype=np.int64)
    result = np.zeros(n, dtype=np.int64)
    order = np.lexsort((done, -frm))  # largest start first
    i = 0
    while i < n:
        j = i
        while j < n and frm[order[j]] == frm[order[i]]:
            j += 1
        for k in order[i:j]:  # query before inserting equal starts: only strictly larger count
            r = ranks[k] - 1
            s = 0
            while r > 0:
                s += tree[r]
                r -= r & -r
            result[k] = s
        for k in order[i:j]:
            r = ranks[k]
            while r < len(tree):
                tree[r] += 1
                r += r & -r
        i = j
    out = pdf.assign(overtaken_by=result)
    return out[out["overtaken_by"] > 0][[
        "group_id", "batch_key", "topic", "partition", "from_offset", "until_offset", "done_seq", "overtaken_by"]]


DONE_LEAF = 1024


def out_of_order_completions(journal: DataFrame, leaf: int = DONE_LEAF) -> DataFrame:
    """Retired ranges that finished after a later range of the same partition had finished.

    For each retired non-empty entry ``a``: how many entries ``b`` of its group
    partition have ``from_b > from_a`` and ``done_b < done_a`` (``done`` = the seq of
    its first retire row).  Counting dominated pairs is done without pairs and
    without putting a group partition in one task:

    * done seqs are cut into leaves of ``leaf`` seqs; pairs inside one leaf are
      counted in pandas per (group partition, leaf), a group bounded by the leaf width;
    * for pairs in earlier leaves, the leaves before ``a``'s are covered by at most
      one dyadic node per level; every entry is a member of one node per level, and
      in each node the members with a larger start are counted by a bucketed prefix
      count over ``from_offset`` (``functions.scan``).
    """
    entries = retired_entries(journal, non_empty=True).select(*ENTRY_KEY)
    done = journal.where(F.col("status") == RETIRED).groupBy(*ENTRY_KEY).agg(F.min("seq").alias("done_seq"))
    e = entries.join(done, ENTRY_KEY, "inner").withColumn("__leaf", F.floor(F.col("done_seq") / leaf).cast("long"))

    local = e.groupBy(*POSITION_KEY, "__leaf").applyInPandas(_count_overtakers_all, _OOO_SCHEMA)

    levels = e.groupBy(*POSITION_KEY).agg(
        F.coalesce(F.length(F.bin(F.max("__leaf"))), F.lit(1)).alias("__levels")
    )
    e2 = e.join(levels, POSITION_KEY, "inner")
    node_cols = [*POSITION_KEY, "__h", "__k"]
    members = e2.withColumn("__h", F.explode(F.sequence(F.lit(0), F.col("__levels")))).select(
        *POSITION_KEY, "__h", F.expr("shiftright(__leaf, __h)").alias("__k"), "from_offset",
        F.lit(0).alias("__q"), F.lit(1).alias("__w"), F.lit(None).cast("string").alias("__id"),
    )
    entry_id = F.concat_ws("|", "batch_key", F.col("from_offset").cast("string"), F.col("until_offset").cast("string"))
    queries = e2.withColumn("__h", F.explode(F.sequence(F.lit(0), F.col("__levels")))).where(
        F.expr("(shiftright(__leaf, __h) & 1) = 1")
    ).select(
        *POSITION_KEY, "__h", F.expr("shiftright(__leaf, __h) - 1").alias("__k"), "from_offset",
        F.lit(1).alias("__q"), F.lit(0).alias("__w"), entry_id.alias("__id"),
    )
    rows = members.unionByName(queries)
    # Descending by start, queries before members at an equal start: the exclusive
    # prefix sum at a query counts the members that start strictly later.
    rows = prefix_scan(rows, node_cols, ["from_offset", "__q"], "__w", "__later", how="sum", descending=True)
    cross = rows.where(F.col("__q") == 1).groupBy(*POSITION_KEY, "__id").agg(F.sum("__later").alias("__cross"))

    e_id = e.withColumn("__id", entry_id)
    loc = local.withColumn("__id", entry_id).select(*POSITION_KEY, "__id", F.col("overtaken_by").alias("__local"))
    out = e_id.join(loc, [*POSITION_KEY, "__id"], "left").join(cross, [*POSITION_KEY, "__id"], "left")
    total = (F.coalesce("__local", F.lit(0)) + F.coalesce("__cross", F.lit(0))).cast("long")
    return out.select(*ENTRY_KEY, "done_seq", total.alias("overtaken_by")).where(F.col("overtaken_by") > 0)


def _count_overtakers_all(pdf: pd.DataFrame) -> pd.DataFrame:
    return _count_overtakers(pdf.drop(columns=["__leaf"]))


def recovery_plan(journal: DataFrame, offsets: DataFrame, manifest: DataFrame, bounds: DataFrame) -> DataFrame:
    """Classify each pending batch by how far it got, naming recovery's next step."""
    pend = pending_entries(journal).select(*ENTRY_KEY)
    pos = current_positions(offsets).select(*POSITION_KEY, F.col("next_offset").alias("position"))
    p = pend.join(pos, POSITION_KEY, "left").join(
        bounds.select(*PARTITION_KEY, "earliest_offset"), PARTITION_KEY, "left"
    )
    expired = (F.col("from_offset") < F.col("until_offset")) & (F.col("from_offset") < F.col("earliest_offset"))
    committed = F.coalesce(F.col("until_offset") <= F.col("position"), F.lit(False))
    per = p.groupBy("group_id", "batch_key").agg(
        F.count("*").alias("ranges"),
        F.bool_or(F.coalesce(expired, F.lit(False))).alias("__expired"),
        F.bool_and(committed).alias("committed"),
    )
    out = manifest.where(F.col("has_success")).select("group_id", "batch_key").distinct().withColumn(
        "has_output", F.lit(True)
    )
    per = per.join(out, ["group_id", "batch_key"], "left").withColumn(
        "has_output", F.coalesce("has_output", F.lit(False))
    )
    action = (
        F.when(F.col("__expired"), "fail_expired")
        .when(F.col("committed"), "retire")
        .when(F.col("has_output"), "commit_and_retire")
        .otherwise("replay")
    )
    return per.select("group_id", "batch_key", "ranges", "has_output", "committed", action.alias("action"))


def batch_throughput_hourly(journal: DataFrame, records: DataFrame) -> DataFrame:
    """Per group and hour of retirement: batches finished, their ranges, offsets and archived records.

    A batch counts in the hour its last retire row was written, once all its
    entries are retired.  Records are archived records inside its ranges, counted
    per range; the range join keeps the work proportional to the records covered.
    """
    done = batch_latency(journal).select("group_id", "batch_key", F.date_trunc("hour", "retired_at").alias("hour"))
    entries = journal_entries(journal).join(done, ["group_id", "batch_key"], "inner")
    rec = records.select(*RECORD_KEY).distinct()
    per_entry = join_records_to_ranges(rec, entries.select(*ENTRY_KEY)).groupBy(*ENTRY_KEY).agg(
        F.count("*").alias("__n")
    )
    e = entries.join(per_entry, ENTRY_KEY, "left")
    return e.groupBy("group_id", "hour").agg(
        F.count_distinct("batch_key").alias("batches"),
        F.count("*").alias("ranges"),
        F.sum(F.col("until_offset") - F.col("from_offset")).cast("long").alias("offsets"),
        F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("records"),
    )
