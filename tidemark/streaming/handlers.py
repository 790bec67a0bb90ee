"""User hooks for the journaled consumer.

A hook receives one write's records (``key``, ``value`` as bytes, coordinates,
``timestamp`` and ``batch_key``) and returns the rows to write; each row must keep
``batch_key`` so the output lands in its batch's folder, or the batch fails and stays pending.
A hook marked with ``keeps_records`` also fails if it loses or repeats records; one that filters or aggregates is left unmarked.  Hooks return rows
instead of causing side effects, because a side effect inside a retried task can
only be at-least-once, while the batch folder makes the returned rows exactly-once.

* ``per_batch(fn)``: a DataFrame-to-DataFrame function, planned by Catalyst (preferred).
* ``per_partition(fn, schema)``: pandas code over one log partition's records of
  one batch, in offset order.  Batches are capped per partition, so a group is small.
* ``per_record(**columns)``: Column expressions computed per record, JVM-side.
"""

from __future__ import annotations

import json
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from tidemark.functions.text import byte_length, decode_utf8
from tidemark.streaming.consumer import Handler, keeps_records, text_records


def per_batch(fn: Callable[[DataFrame], DataFrame]) -> Handler:
    """Run a DataFrame function on each write's records."""
    return fn


def per_partition(fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> Handler:
    """Run pandas code once per (batch, topic, partition), rows sorted by offset.

    ``schema`` is the output schema and must include ``batch_key``.
    """

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        return fn(pdf.sort_values("offset", kind="stable").reset_index(drop=True))

    def handler(batch: DataFrame) -> DataFrame:
        return batch.groupBy("batch_key", "topic", "partition").applyInPandas(run, schema)

    return handler


def per_record(**columns: Column) -> Handler:
    """Add computed columns to the decoded records, one expression per output column."""

    @keeps_records
    def handler(batch: DataFrame) -> DataFrame:
        out = text_records(batch)
        for name, expr in columns.items():
            out = out.withColumn(name, expr)
        return out

    return handler


def is_json_object(value: bytes) -> bool:
    """Whether the bytes are valid UTF-8 and exactly one JSON object (RFC 8259)."""
    def refuse(_: str) -> None:
        raise ValueError("not a JSON number")

    try:
        # Numbers are left unread: any length is valid.
        return isinstance(json.loads(value.decode("utf-8"), parse_int=str, parse_float=str, parse_constant=refuse), dict)
    except ValueError:
        return False


def with_dead_letters(accepts: Callable[[bytes], bool] = is_json_object) -> Handler:
    """Run ``accepts`` on the value of every record and write what became of it.

    ``outcome`` is ``deleted`` for a null value, else ``accepted`` or ``rejected``.  A
    rejected record keeps its unchanged bytes in ``rejected_value``; being in the same
    folder as its batch, it is set aside exactly once.
    """

    @F.pandas_udf(BooleanType())
    def accepted(values: pd.Series) -> pd.Series:
        return values.map(lambda v: v is not None and bool(accepts(bytes(v)))).astype(bool)

    @keeps_records
    def handler(batch: DataFrame) -> DataFrame:
        judged = batch.withColumn("ok", accepted("value"))
        outcome = F.when(F.col("value").isNull(), "deleted").when(F.col("ok"), "accepted").otherwise("rejected")
        return judged.select("topic", "partition", "offset", outcome.alias("outcome"),
                             F.when(outcome == "rejected", F.col("value")).alias("rejected_value"), "batch_key")

    return handler


def key_totals(batch: DataFrame) -> DataFrame:
    """Write each batch's number of records and value bytes per topic and key, instead of its records.

    The sum over all batches is the running total: a replayed batch replaces its own share.
    Keys are compared as text, and null is a key of its own.
    """
    return batch.groupBy("batch_key", "topic", decode_utf8("key").alias("key")).agg(
        F.count("*").alias("records"), F.sum(F.coalesce(byte_length("value"), F.lit(0))).cast("long").alias("value_bytes"))


def value_length() -> Column:
    """An example per-record expression: the payload's length in bytes."""
    return F.octet_length(F.col("value").cast("binary"))
