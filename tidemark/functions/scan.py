"""Ordered scans over a key without sending the whole key to one task.

A window ``partitionBy(topic, partition).orderBy(offset)`` puts every row of a
partition into one task; a partition that holds a third of the data then stalls the
job.  These scans split each key into buckets of the ordering column, run the window
inside each bucket, and fix up bucket borders with a per-bucket summary that is tiny
(one row per bucket) and scanned with its own window:

    result(row) = combine(scan inside the row's bucket, scan over earlier buckets)

The answer is exact; only the work distribution changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_WIDTH = 1 << 16

_B = "__scan_bucket"


def _bucket(order_col: str, width: int) -> Column:
    return F.floor(F.col(order_col) / F.lit(width)).cast("long")


def _sorted(cols: list[str], descending: bool) -> list[Column]:
    return [F.col(c).desc() if descending else F.col(c).asc() for c in cols]


def prefix_scan(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    value: str | Column,
    out: str,
    how: str = "max",
    inclusive: bool = False,
    descending: bool = False,
    width: int = DEFAULT_WIDTH,
) -> DataFrame:
    """Add ``out`` = aggregate of ``value`` over the rows before each row of its key.

    ``order`` must give a total order within a key; its first column drives the
    buckets (numeric).  ``how`` is ``max``, ``min``, ``sum`` (0 when no earlier row)
    or ``last`` (the value of the row just before, null for the first row).
    ``inclusive`` adds the row itself (not for ``last``).  ``descending`` scans from
    the highest order value down, which turns "previous" into "next".
    """
    if how == "last" and inclusive:
        raise ValueError("'last' is exclusive by definition")
    val = F.col(value) if isinstance(value, str) else value
    d = df.withColumn("__scan_v", val).withColumn(_B, _bucket(order[0], width))
    w_local = Window.partitionBy(*keys, _B).orderBy(*_sorted(order, descending))
    frame = w_local.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    w_carry = Window.partitionBy(*keys).orderBy(F.col(_B).desc() if descending else F.col(_B).asc())

    # The summary is taken after the in-bucket window and reads its column, so it
    # comes from the same subtree as the rows: one shuffle of the input serves both.
    if how == "last":
        d = d.withColumn("__scan_l", F.lag("__scan_v").over(w_local)).withColumn(
            "__scan_f", F.lag(F.lit(1)).over(w_local).isNull()
        )
        last_of = F.min_by if descending else F.max_by
        summary = d.groupBy(*keys, _B).agg(
            last_of(F.struct("__scan_v", "__scan_f"), F.struct(*order)).getField("__scan_v").alias("__scan_s")
        )
        carry = summary.select(*keys, _B, F.lag("__scan_s").over(w_carry).alias("__scan_c"))
        res = F.when(F.col("__scan_f"), F.col("__scan_c")).otherwise(F.col("__scan_l"))
    else:
        agg = {"max": F.max, "min": F.min, "sum": F.sum}[how]
        d = d.withColumn("__scan_l", agg("__scan_v").over(frame))
        if how == "sum":
            last_of = F.min_by if descending else F.max_by
            upto = F.col("__scan_l") if inclusive else F.coalesce("__scan_l", F.lit(0)) + F.coalesce("__scan_v", F.lit(0))
            bucket_total = last_of(upto, F.struct(*order))
        elif how == "max":
            bucket_total = F.max(F.greatest("__scan_l", "__scan_v"))
        else:
            bucket_total = F.min(F.least("__scan_l", "__scan_v"))
        summary = d.groupBy(*keys, _B).agg(bucket_total.alias("__scan_s"))
        carry = summary.select(
            *keys,
            _B,
            agg("__scan_s").over(w_carry.rowsBetween(Window.unboundedPreceding, -1)).alias("__scan_c"),
        )
        if how == "sum":
            res = F.coalesce(F.col("__scan_l"), F.lit(0)) + F.coalesce(F.col("__scan_c"), F.lit(0))
        elif how == "max":
            res = F.greatest("__scan_l", "__scan_c")
        else:
            res = F.least("__scan_l", "__scan_c")
    return (
        d.join(carry, [*keys, _B], "left")
        .withColumn(out, res)
        .drop("__scan_v", "__scan_l", "__scan_c", "__scan_f", _B)
    )


def cut(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table in the checkpoint folder and continue from it.

    Every scan reads its input twice (rows and bucket summaries); when scans are
    nested, each level would repeat everything below it.  Cutting the lineage
    between levels keeps each plan small and each input computed once, and a lost
    executor is recomputed from the written table instead of the whole chain.  A
    Parquet table is written in one columnar pass, where ``checkpoint()`` would
    compute its input twice.
    """
    from tidemark.session import new_run_dir

    path = new_run_dir(df.sparkSession, "cut")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
