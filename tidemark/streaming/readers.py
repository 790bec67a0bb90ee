"""Streams of records from a resolved or assigned start, without a journal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import decode_utf8
from tidemark.schemas import PARTITION_KEY, RECORD_KEY
from tidemark.sinks.output import print_lines
from tidemark.streaming.monitors import unique_record_stream

ASSIGN_SCHEMA = "topic string, partition int, from_offset long"


def from_starts(stream: DataFrame, starts: DataFrame) -> DataFrame:
    """Records at or above their partition's start; partitions without a start give nothing.

    ``starts`` has one row per partition (topic, partition, from_offset), a size
    bounded by the partition count, and is broadcast into the stream-static join.
    """
    s = F.broadcast(starts.select(*PARTITION_KEY, "from_offset"))
    return stream.join(s, PARTITION_KEY, "inner").where(F.col("offset") >= F.col("from_offset")).drop("from_offset")


def assigned_starts(spark: SparkSession, assignments: list[tuple]) -> DataFrame:
    """A caller's list of (topic, partition, from_offset) as a frame."""
    return spark.createDataFrame([(t, int(p), int(o)) for t, p, o in assignments], ASSIGN_SCHEMA)


def run_key_value_stream(stream: DataFrame, starts: DataFrame, out_path: str, checkpoint: str, trigger: dict):
    """Stream key and value (as text) of every record from the starts into a Parquet table."""
    rec = unique_record_stream(from_starts(stream, starts).select(*RECORD_KEY, "timestamp", "key", "value"))
    return (
        rec.select(decode_utf8("key").alias("key"), decode_utf8("value").alias("value"))
        .writeStream.format("parquet").option("path", out_path)
        .option("checkpointLocation", checkpoint).trigger(**trigger).start()
    )


def run_print_stream(stream: DataFrame, starts: DataFrame, out_path: str, lines_path: str, checkpoint: str, trigger: dict):
    """Stream the assigned partitions, printing each record's key and value and keeping the records.

    Runs until stopped.  Lines are written by the tasks holding the records
    (``sinks.output.print_lines``); the records go to a Parquet table as well.
    """
    rec = unique_record_stream(from_starts(stream, starts).select(*RECORD_KEY, "timestamp", "key", "value"))
    rec = rec.select(*RECORD_KEY, decode_utf8("key").alias("key"), decode_utf8("value").alias("value"))

    def emit(df: DataFrame, bid: int) -> None:
        # One folder per micro-batch, replaced when Spark replays the batch after a restart.
        df = df.persist()
        try:
            print_lines(df, f"{lines_path}/batch_id={bid}", mode="overwrite")
            df.write.mode("overwrite").parquet(f"{out_path}/batch_id={bid}")
        finally:
            df.unpersist()

    return rec.writeStream.foreachBatch(emit).option("checkpointLocation", checkpoint).trigger(**trigger).start()
