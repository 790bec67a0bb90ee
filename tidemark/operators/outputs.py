"""Operators over the listing of batch output folders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def committed_output_batches(manifest: DataFrame) -> DataFrame:
    """Per batch, the latest attempt that finished with a completion marker: what readers may use."""
    ok = manifest.where(F.col("has_success"))
    best = ok.groupBy("group_id", "batch_key").agg(F.max(F.struct("attempt", "written_at", "path")).alias("w"))
    return best.select(
        "group_id", "batch_key", F.col("w.attempt").alias("attempt"),
        F.col("w.path").alias("path"), F.col("w.written_at").alias("written_at"),
    )


def orphan_outputs(manifest: DataFrame, journal: DataFrame) -> DataFrame:
    """Output folders to clean up: batches the journal never recorded, and failed attempts."""
    m = manifest.distinct()
    known = journal.select("group_id", "batch_key").distinct().withColumn("__known", F.lit(True))
    m = m.join(known, ["group_id", "batch_key"], "left")
    reason = F.when(F.col("__known").isNull(), "unknown_batch").when(~F.col("has_success"), "failed_attempt")
    per_path = m.withColumn("reason", reason).where(F.col("reason").isNotNull())
    # One row per path; the struct minimum prefers 'unknown_batch' when both reasons hold.
    return per_path.groupBy("path").agg(
        F.min(F.struct(
            F.when(F.col("reason") == "unknown_batch", 0).otherwise(1).alias("r"),
            "group_id", "batch_key", "attempt", "reason",
        )).alias("w")
    ).select("path", "w.group_id", "w.batch_key", "w.attempt", "w.reason")
