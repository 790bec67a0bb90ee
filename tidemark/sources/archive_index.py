"""An index of the archive's files, so that reads by offset or time open only files that can match.

Per file and log partition it keeps the least and greatest offset and timestamp.  Only files that
it does not know yet are scanned to extend it, and of these only three small columns.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from tidemark import schemas
from tidemark.operators.ranges import ranges_frame, read_offset_ranges
from tidemark.schemas import PARTITION_KEY
from tidemark.sinks.state import AppendOnlyTable

INDEX = StructType([
    StructField("file", StringType()), StructField("topic", StringType()), StructField("partition", IntegerType()),
    StructField("first_offset", LongType()), StructField("last_offset", LongType()),
    StructField("first_time", TimestampType()), StructField("last_time", TimestampType()), StructField("records", LongType()),
])


class ArchiveIndex:
    """The index at ``path`` of the record files under ``archive``.  Files are added to an archive, never changed.

    File names pass through the driver, as they do in any scan; records never do.
    """

    def __init__(self, spark: SparkSession, archive: str, path: str):
        self.spark = spark
        self.archive = archive
        self.table = AppendOnlyTable(spark, path, INDEX)

    def _scan(self, files: list[str]) -> DataFrame:
        if not files:
            return self.spark.createDataFrame([], schemas.RECORDS)
        return self.spark.read.schema(schemas.RECORDS).parquet(*[unquote(f) for f in files])

    def extend(self, files_at_once: int = 10_000) -> int:
        """Add the files that the archive has gained; returns their number.

        Each block of files is added whole, so a run that was stopped is gone on with.
        """
        known = {r.file for r in self.table.read().select("file").distinct().toLocalIterator()}
        new = sorted(set(self.spark.read.schema(schemas.RECORDS).parquet(self.archive).inputFiles()) - known)
        for i in range(0, len(new), files_at_once):
            block = new[i:i + files_at_once]
            found = self._scan(block).groupBy(F.input_file_name().alias("file"), *PARTITION_KEY).agg(
                F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
                F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time"), F.count("*").alias("records"))
            # A file without records is noted as well, so that it is not scanned again.
            names = self.spark.createDataFrame([(f,) for f in block], "file string")
            self.table.append(names.join(found, "file", "left"))
        return len(new)

    def read(self) -> DataFrame:
        return self.table.read()

    def read_ranges(self, ranges: list[tuple]) -> DataFrame:
        """The records inside (topic, partition, from_offset, until_offset) ranges, once each."""
        r = ranges_frame(self.spark, ranges)
        hit = self.read().join(F.broadcast(r), PARTITION_KEY).where("first_offset < until_offset AND last_offset >= from_offset")
        files = [row.file for row in hit.where("from_offset < until_offset").select("file").distinct().collect()]
        return read_offset_ranges(self._scan(files), ranges, self.spark)

    def offsets_for_time(self, at) -> DataFrame:
        """Per partition, the lowest offset whose record is of the instant ``at`` or later; partitions without one are left out.

        A file that begins at or after ``at`` gives its first offset without being opened.  Only
        files that hold both earlier and later records, and could have a lower offset, are read.
        """
        moment = F.lit(at).cast("timestamp")
        index = self.read().where(F.col("last_time") >= moment)
        later = index.where(F.col("first_time") >= moment).groupBy(*PARTITION_KEY).agg(F.min("first_offset").alias("offset"))
        mixed = index.where(F.col("first_time") < moment).join(later, PARTITION_KEY, "left").where("offset IS NULL OR first_offset < offset")
        files = [row.file for row in mixed.select("file").distinct().collect()]
        inside = self._scan(files).where(F.col("timestamp") >= moment).select(*PARTITION_KEY, "offset")
        return later.unionByName(inside).groupBy(*PARTITION_KEY).agg(F.min("offset").alias("offset"))
