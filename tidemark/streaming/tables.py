"""Tables maintained from streams by merging each micro-batch into what is stored.

Without a table format that supports MERGE, a keyed table is kept in one of two
ways.  Both reduce rows with a ``max(struct(...))`` rule per key, which is
idempotent, so a micro-batch replayed after a restart changes nothing.

* ``MergedTable``: small tables (one row per group partition or journal entry) are
  rewritten whole as the next version of an ``AppendOnlyTable``.
* ``BucketedMergedTable``: large tables (one row per message key) are stored in hash
  buckets of their key.  A micro-batch reads only the buckets its keys fall in,
  reduces them together with its rows and writes them as new folders; one small append
  then makes readers use those.  Until it is there the old buckets stay in use, so a
  merge that stops at any point loses nothing and the replayed micro-batch repeats it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from tidemark.sinks import files
from tidemark.sinks.state import AppendOnlyTable

CURRENT = StructType([StructField("bucket", IntegerType()), StructField("version", StringType()), StructField("seq", LongType())])

Reducer = Callable[[DataFrame], DataFrame]


class MergedTable:
    """A keyed table whose rows are reduced by ``reduce`` (one row per key)."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, reduce: Reducer):
        self.table = AppendOnlyTable(spark, path, schema)
        self.reduce = reduce

    def merge(self, batch: DataFrame, batch_id: int | None = None) -> None:
        delta = self.reduce(batch)
        merged = self.reduce(self.table.read().unionByName(delta))
        self.table.replace(merged)

    def read(self) -> DataFrame:
        return self.table.read()


class BucketedMergedTable:
    """A keyed table in ``buckets`` hash buckets of ``key_cols``; merges rewrite touched buckets only."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, reduce: Reducer,
                 key_cols: list[str], buckets: int = 256):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.reduce = reduce
        self.key_cols = key_cols
        self.buckets = buckets
        self.current = AppendOnlyTable(spark, f"{self.path}/current", CURRENT)

    @property
    def data_path(self) -> str:
        return f"{self.path}/data"

    def _bucket(self) -> F.Column:
        return F.pmod(F.xxhash64(*self.key_cols), F.lit(self.buckets)).cast("int")

    def _folders(self) -> dict[int, str]:
        """The folder in use for each bucket that has rows: at most ``buckets`` control rows."""
        latest = self.current.read().groupBy("bucket").agg(F.max_by("version", "seq").alias("version")).collect()
        return {r["bucket"]: f"{self.data_path}/{r['version']}/__bucket={r['bucket']}" for r in latest}

    def _stored(self, buckets: list[int] | None = None) -> DataFrame:
        found = [path for b, path in self._folders().items() if (buckets is None or b in buckets) and files.exists(self.spark, path)]
        if not found:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*found)

    def merge(self, batch: DataFrame, batch_id: int | None = None) -> None:
        delta = self.reduce(batch).withColumn("__bucket", self._bucket())
        # The touched bucket numbers: at most ``buckets`` control rows.
        touched = [r[0] for r in delta.select("__bucket").distinct().collect()]
        if not touched:
            return
        merged = self.reduce(self._stored(touched).unionByName(delta.drop("__bucket"))).withColumn("__bucket", self._bucket())
        version = uuid.uuid4().hex
        merged.repartition("__bucket").write.partitionBy("__bucket").parquet(f"{self.data_path}/{version}")
        seq = (self.current.read().agg(F.max("seq")).first()[0] or 0) + 1
        self.current.append(self.spark.createDataFrame([(b, version, seq) for b in touched], self.current.schema))

    def read(self) -> DataFrame:
        return self._stored()
