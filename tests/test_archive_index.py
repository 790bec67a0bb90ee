"""The archive index gives what full scans give, from fewer files."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tests.compare import rows_of
from tidemark.operators.ranges import read_offset_ranges
from tidemark.sources.archive_index import ArchiveIndex
from tidemark.sources.tables import LogTables


def test_reads_by_offset_and_time_open_only_files_that_can_match(spark, odd, sf0001, tmp_path):
    archive = f"{tmp_path}/log records"  # a name that is escaped in a URL
    records = LogTables(spark, sf0001).records()
    records.repartitionByRange(12, "topic", "partition", "offset").write.parquet(archive)
    index = ArchiveIndex(spark, archive, f"{tmp_path}/index")
    files = len([f for f in os.listdir(archive) if f.endswith(".parquet")])
    assert index.extend(files_at_once=5) == files
    assert index.extend() == 0

    # The archive grows by repeated rows, odd ones and a file without any.
    LogTables(spark, odd).records().coalesce(1).write.mode("append").parquet(archive)
    records.limit(0).coalesce(1).write.mode("append").parquet(archive)
    index.extend()
    everything = spark.read.parquet(archive)
    assert index.read().agg(F.sum("records")).first()[0] == everything.count()

    top = records.groupBy("topic", "partition").agg(F.max("offset").alias("o")).orderBy("topic", "partition").first()
    ranges = [(top.topic, top.partition, top.o - 20, top.o + 5), (top.topic, top.partition, top.o - 10, top.o), ("none", 0, 3, 9),
              (top.topic, top.partition, 4, 4)]
    got = index.read_ranges(ranges)
    assert rows_of(got) == rows_of(read_offset_ranges(everything, ranges, spark)) != []
    assert len(got.inputFiles()) < files / 2
    assert index.read_ranges([("none", 0, 3, 9)]).count() == 0

    first, last = records.agg(F.min("timestamp"), F.max("timestamp")).first()
    for at in (first, first + (last - first) / 2, last, last + (last - first)):
        want = everything.where(F.col("timestamp") >= F.lit(at)).groupBy("topic", "partition").agg(F.min("offset").alias("offset"))
        assert rows_of(index.offsets_for_time(at)) == rows_of(want)
    # All of the first archive is as late as its first record, so only the added file can need a look.
    assert len([f for f in index.offsets_for_time(first).inputFiles() if "log%20records" in f]) <= 1
