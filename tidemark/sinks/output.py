"""Batch output that is all-or-nothing per batch, on any file system.

Every attempt to write some batches has a folder of its own, with each batch's rows under
``batch_key=<key>``.  When all of it is written, one small file in the manifest makes the attempt the
valid one of its batches, and readers follow only the manifest.  So a crash at any
point leaves the batches as they were, whole, and nothing has to be renamed or
deleted: object stores, where a rename is a copy, serve as well as HDFS.  Replaying a batch replaces what it
had written.  ``batch_key`` is derived from the group and the batch's ranges, never from Spark's batch id,
which restarts at 0 with a new checkpoint.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidemark.sinks import files
from tidemark.sinks.state import AppendOnlyTable

MANIFEST = StructType([StructField("batch_key", StringType()), StructField("attempt", StringType())])


class LostRowsError(RuntimeError):
    """A batch's output does not hold what it should; the batch is not valid and stays pending."""


def manifest(spark: SparkSession, root: str) -> AppendOnlyTable:
    """Which attempts wrote which batches of ``root``; a batch's greatest attempt is valid."""
    return AppendOnlyTable(spark, f"{root}/manifest", MANIFEST)


def valid_attempts(written: DataFrame) -> DataFrame:
    return written.groupBy("batch_key").agg(F.max("attempt").alias("attempt"))


def last_attempt(spark: SparkSession, root: str) -> int:
    """Number of the newest valid attempt, 0 before the first."""
    newest = manifest(spark, root).read().agg(F.max("attempt")).first()[0]
    return int(newest.split("-")[0]) if newest else 0


def write_batches(df: DataFrame, root: str, keys: list[str] | DataFrame, number: int | None = None,
                  valid: AppendOnlyTable | None = None, rows: int | None = None) -> None:
    """Write rows carrying a ``batch_key`` column as the new content of the batches in ``keys``.

    A batch of ``keys`` without rows becomes empty.  ``number`` orders the attempts; a writer that
    goes on for long counts them itself instead of looking up the last one each time.  ``valid`` is the
    manifest as its only writer holds it.

    The write itself counts its rows.  With a row that belongs to none of the batches, or another number of rows
    than ``rows``, if that is given, it fails, and the batches stay as they were.

    Rows are first gathered by batch: a batch is capped per partition, so one task
    holds it comfortably, and each batch becomes one file instead of one per task.
    The writing tasks are fixed at up to four per core so that many small batch folders are
    still written in parallel.
    """
    spark = df.sparkSession
    valid = valid or manifest(spark, root)
    number = last_attempt(spark, root) + 1 if number is None else number
    # Told apart from an attempt with the same number that never finished.
    attempt = f"{number:012d}-{uuid.uuid4().hex[:8]}"
    count = len(keys) if isinstance(keys, list) else keys.count()
    tasks = max(1, min(count, spark.sparkContext.defaultParallelism * 4))
    gathered = df.repartition(tasks, "batch_key")
    if isinstance(keys, list):
        # Counted behind the shuffle, in the writing tasks, so that a repeated earlier stage adds nothing.
        seen = Observation()
        gathered = gathered.observe(seen, F.count("*").alias("rows"), F.count_if(F.col("batch_key").isin(keys)).alias("placed"))
    gathered.write.partitionBy("batch_key").parquet(f"{root}/data/attempt={attempt}")
    if isinstance(keys, list):
        written, placed = seen.get["rows"], seen.get["placed"]
        if placed != written:
            raise LostRowsError(f"{written - placed} of {written} output rows have the batch_key of no batch being written")
        if rows is not None and written != rows:
            raise LostRowsError(f"{rows} records became {written} output rows, but the handler is to keep every record")
        valid.append_rows([(key, attempt) for key in keys])
    else:
        valid.append(keys.select("batch_key", F.lit(attempt).alias("attempt")).distinct())


def read_batches(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """Every valid batch written under ``root``; ``batch_key`` comes back from the folder names.

    The schema is explicit so a key of decimal digits stays text.
    """
    if not files.exists(spark, f"{root}/data"):
        return spark.createDataFrame([], schema)
    full = StructType([*schema.fields, MANIFEST["attempt"]])
    data = spark.read.schema(full).parquet(f"{root}/data")
    return data.join(valid_attempts(manifest(spark, root).read()), ["attempt", "batch_key"], "left_semi").select(*schema.names)


def print_lines(df: DataFrame, path: str, mode: str = "append") -> None:
    """Print one ``key=<key> value=<value>`` line per record into text files under ``path``.

    Printing on the driver would pull every record through one process; the lines
    are written by the tasks that hold the records instead.  Line breaks and backslashes
    in a key or value are written as ``\\n``, ``\\r`` and ``\\\\``, so a record stays one line.
    """
    def shown(c: str) -> F.Column:
        escaped = F.replace(F.col(c), F.lit("\\"), F.lit("\\\\"))
        escaped = F.replace(F.replace(escaped, F.lit("\n"), F.lit("\\n")), F.lit("\r"), F.lit("\\r"))
        return F.coalesce(escaped, F.lit("null"))

    line = F.format_string("key=%s value=%s", shown("key"), shown("value"))
    df.select(line.alias("value")).write.mode(mode).text(path)
