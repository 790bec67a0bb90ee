"""Offset ranges: joining records to ranges, merging and comparing ranges.

Records are joined to ``[from_offset, until_offset)`` ranges by an equi-join on
(topic, partition, bucket) with the range test as a residual condition.  A single
bucket width cannot suit both ten-offset batches and million-offset replays, so
each range is put in a length class ``c`` (its length rounded up to a power of two,
``2**c``) and bucketed at that width.  A range then touches at most two buckets of
its class, a bucket holds at most ``2**c`` offsets, and each record is looked at once
per class present in its partition.  Ranges over ``2**WIDE_CLASS`` offsets get buckets a
thousandth of their length instead, so the records of a range that spans a whole
partition spread over many join keys.  Work stays proportional to records and matches,
with no pair explosion inside hot partitions and no cap on candidates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.scan import prefix_scan

MAX_CLASS = 62
WIDE_CLASS, WIDE_SPLIT = 20, 10


def pow2(c: str) -> Column:
    """2 ** c as a long, for an int column ``c``."""
    return F.expr(f"shiftleft(CAST(1 AS BIGINT), {c})")


def length_class(length: Column) -> Column:
    """About the smallest c with 2**c >= length, less for long ranges; never smaller for a longer range.

    Any class keeps results exact, a fitting one keeps work low.
    """
    lg = F.ceil(F.log2(F.greatest(length, F.lit(1)).cast("double"))).cast("int")
    lg = F.when(lg > WIDE_CLASS, F.greatest(F.lit(WIDE_CLASS), lg - WIDE_SPLIT)).otherwise(lg)
    return F.least(F.greatest(lg, F.lit(0)), F.lit(MAX_CLASS))


def bucket_ranges(ranges: DataFrame, from_col: str = "from_offset", until_col: str = "until_offset") -> DataFrame:
    """Non-empty ranges with their length class ``__rc`` and one row per bucket ``__rb`` they touch."""
    r = ranges.where(F.col(from_col) < F.col(until_col))
    r = r.withColumn("__rc", length_class(F.col(until_col) - F.col(from_col)))
    w = pow2("__rc")
    lo = F.floor(F.col(from_col) / w).cast("long")
    hi = F.floor((F.col(until_col) - 1) / w).cast("long")
    return r.withColumn("__rb", F.explode(F.sequence(lo, hi)))


def join_records_to_ranges(
    records: DataFrame,
    ranges: DataFrame,
    how: str = "inner",
    from_col: str = "from_offset",
    until_col: str = "until_offset",
    part_cols: tuple[str, ...] = ("topic", "partition"),
) -> DataFrame:
    """Join records to the ranges of their partition that contain their offset.

    ``how='inner'`` gives one row per (record, containing range) with the record's
    columns followed by the range's other columns; ``how='left_semi'`` gives each
    record once however many ranges contain it.  Empty ranges match nothing.
    """
    pc = list(part_cols)
    range_cols = [c for c in ranges.columns if c not in pc]
    br = bucket_ranges(ranges, from_col, until_col)
    br = br.select(*[F.col(c).alias(f"__r_{c}") for c in br.columns])
    # At most one row per partition and length class (63 classes): a proven bound, so
    # records pick up their classes map-side, never shuffled by partition.
    classes = F.broadcast(
        br.select(*[F.col(f"__r_{c}").alias(c) for c in pc], F.col("__r___rc").alias("__rc")).distinct()
    )
    src = records.withColumn("__rid", F.monotonically_increasing_id()) if how == "left_semi" else records
    rec = src.join(classes, pc, "inner").withColumn(
        "__rb", F.floor(F.col("offset") / pow2("__rc")).cast("long")
    )
    cond = [F.col(c) == F.col(f"__r_{c}") for c in pc] + [
        F.col("__rc") == F.col("__r___rc"),
        F.col("__rb") == F.col("__r___rb"),
        F.col("offset") >= F.col(f"__r_{from_col}"),
        F.col("offset") < F.col(f"__r_{until_col}"),
    ]
    if how == "left_semi":
        # A record is probed once per length class of its partition; keep each input row once.
        return rec.join(br, cond, "left_semi").dropDuplicates(["__rid"]).select(*records.columns)
    if how != "inner":
        raise ValueError("how must be 'inner' or 'left_semi'")
    return rec.join(br, cond, "inner").select(
        *records.columns, *[F.col(f"__r_{c}").alias(c) for c in range_cols]
    )


def merge_intervals(
    intervals: DataFrame,
    keys: list[str],
    from_col: str = "from_offset",
    until_col: str = "until_offset",
) -> DataFrame:
    """Union of non-empty intervals per key as maximal disjoint intervals; touching ones merge.

    Sort by start; an interval opens a new run when it starts after the largest end
    seen before it.  Both scans are bucketed (see ``functions.scan``); callers that
    build further scans on the result cut its lineage first (``functions.scan.cut``).
    """
    iv = intervals.where(F.col(from_col) < F.col(until_col)).select(*keys, from_col, until_col)
    iv = prefix_scan(iv, keys, [from_col, until_col], until_col, "__reach", how="max")
    starts = F.when(F.col("__reach").isNull() | (F.col(from_col) > F.col("__reach")), F.col(from_col))
    iv = iv.withColumn("__start_v", starts)
    iv = prefix_scan(iv, keys, [from_col, until_col], "__start_v", "__run", how="max", inclusive=True)
    return iv.groupBy(*keys, F.col("__run").alias(from_col)).agg(F.max(until_col).alias(until_col))


def complement_within(
    covered: DataFrame,
    spans: DataFrame,
    keys: list[str],
    lo: str,
    hi: str,
) -> DataFrame:
    """Maximal sub-intervals of ``[lo, hi)`` per key that ``covered`` (disjoint, sorted intervals) misses.

    ``spans`` has one row per key with ``lo`` and ``hi``; output columns are the keys,
    ``from_offset`` and ``until_offset``.
    """
    c = covered.join(spans, keys, "inner").select(
        *keys,
        F.greatest("from_offset", lo).alias("from_offset"),
        F.least("until_offset", hi).alias("until_offset"),
        lo,
        hi,
    ).where(F.col("from_offset") < F.col("until_offset"))
    c = prefix_scan(c, keys, ["from_offset"], "until_offset", "__prev_until", how="last")
    inner = c.select(
        *keys,
        F.coalesce("__prev_until", lo).alias("from_offset"),
        F.col("from_offset").alias("until_offset"),
    )
    last = c.groupBy(*keys).agg(F.max("until_offset").alias("__last"))
    tail = spans.join(last, keys, "left").select(
        *keys, F.coalesce("__last", lo).alias("from_offset"), F.col(hi).alias("until_offset")
    )
    return inner.unionByName(tail).where(F.col("from_offset") < F.col("until_offset"))
