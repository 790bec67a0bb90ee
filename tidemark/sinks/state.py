"""Append-only state tables in files: the position history and the batch journal.

Plain Parquet has no DELETE or MERGE, so state is kept the way the tables already
are: rows are only ever appended, and the latest row per key is current
(``functions.state``).  A table lives in numbered version folders; appends go to the
newest complete version and a compaction writes the next version, which becomes
visible to readers only once its ``_SUCCESS`` marker exists.  That makes the
replacement atomic for readers on any file system, object stores included, and a
table is never overwritten from a lazy read of itself.

So a version is a snapshot with a tail of appended files.  A writer that runs for long calls
``compact`` after its appends: once the tail has grown, what still matters is written as the next
snapshot, and a start reads few files however long the writer has run.  This needs a single writer,
as an append by another one during a compaction would stay behind in the old version.  ``StateStore.take_over``
makes sure of that (``sinks.fence``).
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Callable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, IntegerType, LongType, StringType, StructField, StructType

from tidemark import schemas
from tidemark.sinks import files
from tidemark.sinks.fence import Fence


class AppendOnlyTable:
    """A Parquet table that is appended to and, rarely, replaced as a whole."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.fence: Fence | None = None
        self._made: list[int] = []

    def _versions(self) -> list[int]:
        """Numbers of all versions, finished or not, newest first."""
        return sorted((int(name[2:]) for name in files.list_dirs(self.spark, self.path) if name.startswith("v=")), reverse=True)

    def _version_path(self, v: int) -> str:
        return f"{self.path}/v={v:08d}"

    def current_path(self) -> str | None:
        for v in self._versions():
            if files.exists(self.spark, f"{self._version_path(v)}/_SUCCESS"):
                return self._version_path(v)
        return None

    def read(self) -> DataFrame:
        """The table's rows, or an empty frame with its schema before the first write."""
        p = self.current_path()
        if p is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(p)

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields])

    def append(self, df: DataFrame, control_rows: bool = True) -> None:
        """Append rows: a few control rows as one small file, anything else from the tasks that hold it."""
        p = self._for_append()
        rows = self._conform(df)
        (rows.coalesce(1) if control_rows else rows).write.mode("append").parquet(p)

    def append_rows(self, rows: list[tuple]) -> None:
        """Append a few rows that the caller holds, as one file and without a Spark job."""
        columns = list(zip(*rows)) or [()] * len(self.schema)
        schema = to_arrow_schema(self.schema)
        table = pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)
        data = io.BytesIO()
        pq.write_table(table, data)
        into = self._for_append()
        files.write_whole(self.spark, f"{into}/part-{uuid.uuid4().hex}.parquet", data.getvalue())
        if not files.exists(self.spark, f"{into}/_SUCCESS"):
            files.write_text(self.spark, f"{into}/_SUCCESS", "")

    def _for_append(self) -> str:
        # Looked up before the step is taken: a version that a later writer makes is never appended to.
        p = self.current_path()
        new = self._next()
        return p or self._version_path(new)

    def _next(self) -> int:
        """Number for a new version; under a fence that of the step, so a later writer's versions are newer."""
        return self.fence.step() if self.fence else next(iter(self._versions()), 0) + 1

    def replace(self, df: DataFrame) -> None:
        """Write ``df`` as the next version; readers switch to it when it is complete."""
        new = self._next()
        self._conform(df).write.parquet(self._version_path(new))
        self._made.append(new)

    def compact(self, keep: Callable[[DataFrame], DataFrame], most_files: int = 64) -> bool:
        """Replace a table of ``most_files`` files or more by what ``keep`` makes of it.

        The version before stays for readers that have just begun; older ones go if this writer made them.
        """
        p = self.current_path()
        if p is None or files.count_files(self.spark, p) < most_files:
            return False
        self.replace(keep(self.read()).coalesce(4))
        while len(self._made) > 2:
            files.delete_own(self.spark, self._version_path(self._made.pop(0)))
        return True

    def seed(self, df: DataFrame) -> None:
        """Start the table from existing rows (a copy of another deployment's table)."""
        if self.current_path():
            raise RuntimeError(f"{self.path} already holds data")
        self.replace(df)


DELIVERED = StructType([
    StructField("group_id", StringType()), StructField("topic", StringType()), StructField("partition", IntegerType()),
    StructField("block", LongType()), StructField("first_seq", LongType()), StructField("last_seq", LongType()),
    StructField("top", LongType()), StructField("bits", BinaryType()),
])
STARTS = StructType([
    StructField("group_id", StringType()), StructField("topic", StringType()), StructField("partition", IntegerType()),
    StructField("start_offset", LongType()), StructField("seq", LongType()),
])


class StateStore:
    """The state tables of consumer groups, under one folder.

    Besides the position history and the batch journal: where each group started in each
    partition, and which offsets its batches have delivered since, as bitmaps (``functions.bitmaps``).
    A bitmap belongs to the journal rows ``first_seq`` to ``last_seq`` that began its batches; ``top`` is its greatest offset.
    ``retired`` takes the finished entries that leave the journal when it is compacted.
    One consumer writes to a store at a time: the last one that has called ``take_over``.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.offsets = AppendOnlyTable(spark, f"{self.root}/group_offsets", schemas.OFFSETS)
        self.journal = AppendOnlyTable(spark, f"{self.root}/batch_journal", schemas.JOURNAL)
        self.retired = AppendOnlyTable(spark, f"{self.root}/retired_batches", schemas.JOURNAL)
        self.starts = AppendOnlyTable(spark, f"{self.root}/group_starts", STARTS)
        self.delivered = AppendOnlyTable(spark, f"{self.root}/delivered_offsets", DELIVERED)

    def take_over(self, *others: AppendOnlyTable) -> Fence:
        """Become the only writer of the store and of ``others``; whoever wrote before fails at its next change."""
        tables = [self.offsets, self.journal, self.retired, self.starts, self.delivered, *others]
        fence = Fence(self.spark, f"{self.root}/steps", max(v for t in tables for v in [0, *t._versions()]))
        for t in tables:
            t.fence = fence
            if not fence.first and t.current_path():
                t.replace(t.read().coalesce(4))
        return fence

    def seed(self, offsets: DataFrame, journal: DataFrame) -> StateStore:
        self.offsets.seed(offsets)
        self.journal.seed(journal)
        return self
