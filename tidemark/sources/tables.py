"""The tables a deployment keeps, read as DataFrames.

A folder holds one Parquet table per name.  Reads pass explicit schemas where the
column types matter downstream, so a table written by another tool with a wider
type still lines up.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import schemas

TABLES = {
    "log_records": schemas.RECORDS,
    "partition_bounds": schemas.BOUNDS,
    "bounds_history": schemas.BOUNDS,
    "group_offsets": schemas.OFFSETS,
    "batch_journal": schemas.JOURNAL,
    "output_manifest": schemas.MANIFEST,
    "range_requests": schemas.REQUESTS,
    "consumer_groups": schemas.GROUPS,
    "topic_configs": schemas.TOPICS,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


@dataclass(frozen=True)
class LogTables:
    """Access to the archive and state tables under one folder."""

    spark: SparkSession
    root: str

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(table_path(self.root, name))

    def path(self, name: str) -> str:
        return table_path(self.root, name)

    def records(self) -> DataFrame:
        return self.read("log_records")

    def bounds(self) -> DataFrame:
        return self.read("partition_bounds")

    def offsets(self) -> DataFrame:
        return self.read("group_offsets")

    def journal(self) -> DataFrame:
        return self.read("batch_journal")

    def manifest(self) -> DataFrame:
        return self.read("output_manifest")

    def requests(self) -> DataFrame:
        return self.read("range_requests")

    def groups(self) -> DataFrame:
        return self.read("consumer_groups")

    def topics(self) -> DataFrame:
        return self.read("topic_configs")

    def group(self, group_id: str) -> DataFrame:
        """The configuration row of one consumer group (ids are case-sensitive)."""
        return self.groups().where(F.col("group_id") == F.lit(group_id))


def read_records_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read an archive folder of Parquet files as a stream of log records.

    A Kafka deployment reads ``readStream.format("kafka")`` instead; both give the
    same row shape, so everything downstream is shared (see ``sources.kafka``).
    """
    reader = stream_reader(spark, path, schemas.RECORDS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(stream_path(path))


def stream_path(path: str) -> str:
    """The path to hand to a file stream: a single table file becomes a one-name glob.

    The file source anchors partition discovery at a non-glob path, which must be a
    folder; as a glob, the file's folder anchors it instead.
    """
    p = path.rstrip("/")
    if p.endswith(".parquet"):
        head, name = p.rsplit("/", 1)
        return f"{head}/{{{name}}}"
    return p


def stream_reader(spark: SparkSession, path: str, schema):
    """A Parquet stream reader for a table folder or a single table file."""
    reader = spark.readStream.schema(schema).format("parquet")
    if path.rstrip("/").endswith(".parquet"):
        # A table stored as one file: anchor partition discovery at its folder.
        reader = reader.option("basePath", path.rstrip("/").rsplit("/", 1)[0])
    return reader
