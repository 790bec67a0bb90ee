"""Approximate figures with stated error, computed with mergeable sketches.

Each sketch is built per map task and merged during the shuffle, so the cost is a
single pass whatever the skew of the grouping key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import byte_length
from tidemark.operators.archive import key_counts
from tidemark.operators.journal import batch_latency
from tidemark.schemas import PARTITION_KEY, RECORD_KEY

# HyperLogLog++ relative standard deviation: 1% keeps estimates within 5% with
# room to spare and within 10% always for the key counts seen per partition.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most 1/accuracy of the count.
QUANTILE_ACCURACY = 10000


def approx_distinct_keys(records: DataFrame) -> DataFrame:
    """Estimated number of distinct non-null keys (raw bytes) per partition."""
    return records.groupBy(*PARTITION_KEY).agg(
        F.approx_count_distinct("key", rsd=DISTINCT_RSD).cast("double").alias("keys_estimate")
    )


def approx_hot_keys(records: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Keys holding at least ``min_share`` of their topic's records, with their counts.

    Records are de-duplicated first (the archive repeats about 1% of rows, which
    would bias the hottest keys past the error bound); per-key counts are then
    combined map-side, so a key with a third of all rows costs no more than any other.
    """
    every = key_counts(records).withColumnRenamed("records", "__n")
    totals = every.groupBy("topic").agg(F.sum("__n").alias("__total"))
    counts = every.where(F.col("key").isNotNull())
    return counts.join(totals, "topic").where(F.col("__n") >= F.col("__total") * F.lit(min_share)).select(
        "topic", "key", F.col("__n").cast("double").alias("records_estimate")
    )


def approx_record_size_quantiles(records: DataFrame) -> DataFrame:
    """Estimated median, 90th and 99th percentile payload size per topic."""
    rec = records.select(*RECORD_KEY, byte_length("value").alias("n")).distinct()
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return rec.where(F.col("n").isNotNull()).groupBy("topic").agg(q.alias("q")).select(
        "topic",
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"),
        F.col("q")[2].cast("double").alias("p99"),
    )


def approx_batch_latency_quantiles(journal: DataFrame) -> DataFrame:
    """Per group: fully retired batches with a begin row, and their median and 95th percentile latency."""
    lat = batch_latency(journal).where(F.col("latency_ms").isNotNull())
    q = F.percentile_approx("latency_ms", [0.5, 0.95], QUANTILE_ACCURACY)
    return lat.groupBy("group_id").agg(F.count("*").alias("batches"), q.alias("q")).select(
        "group_id", "batches",
        F.col("q")[0].cast("double").alias("p50_ms"),
        F.col("q")[1].cast("double").alias("p95_ms"),
    )
