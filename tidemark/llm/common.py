"""Small helpers the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import new_run_dir

# Text handled at a time inside a task, so that a batch of long documents stays small.
SLICE_BYTES = 8 << 20


def corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    Later steps then start from files that survive the loss of an executor, and
    nothing before this point runs twice.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def with_computed(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a costly column so that later columns read its result.

    The optimizer may copy a plain column's expression to each place that uses it; it
    never does so across an explode.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def fold(doc_id: Column, folds: int) -> Column:
    """A stable fold number of a document: the CRC-32 of its id as text, modulo ``folds``."""
    return F.pmod(F.crc32(doc_id.cast("string")), F.lit(folds))


def text_slices(
    batches: Iterator[pa.RecordBatch], column: str = "text", most: int = SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of about ``most`` bytes of text, at least one row each."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_pylist()
        start, held = 0, 0
        for i, size in enumerate(sizes):
            if held and held + size > most:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size
        if start < len(sizes):
            yield batch.slice(start)


def replaced(batch: pa.RecordBatch, old: str, new: str, values: pa.Array) -> pa.RecordBatch:
    """``batch`` with ``values`` as last column ``new`` and without column ``old``."""
    kept = [c for c in batch.schema.names if c != old]
    return pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), values], names=[*kept, new])


def replaced_schema(df: DataFrame, old: str, new: str, kind: str) -> str:
    """Schema of ``df`` after ``replaced``, as DDL."""
    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema if f.name != old]
    return ", ".join([*kept, f"`{new}` {kind}"])
