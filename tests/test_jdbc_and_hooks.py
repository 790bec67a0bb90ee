"""The relational journal keeps text exact; the per-record hook adds columns to written output."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tests.compare import rows_of
from tidemark.plans.common import copied_state
from tidemark.sinks.output import read_batches
from tidemark.sources.tables import LogTables
from tidemark.streaming.consumer import OUTPUT_SCHEMA, GroupConfig, JournaledConsumer
from tidemark.streaming.handlers import per_record, value_length


def test_per_record_hook_adds_columns(spark, sf0001):
    t = LogTables(spark, sf0001)
    run, store = copied_state(spark, t, "per-record")
    cfg = GroupConfig.from_table(t.groups(), "orders-enricher")
    c = JournaledConsumer(spark, cfg, store, t.bounds(), f"{run}/output", handler=per_record(value_bytes=value_length()))
    c.resolve_start(t.groups())
    c.process(t.records())
    schema = StructType([*OUTPUT_SCHEMA.fields, StructField("value_bytes", IntegerType())])
    out = read_batches(spark, f"{run}/output", schema)
    assert out.count() > 0
    bad = out.where(F.col("value").isNotNull() & (F.col("value_bytes").isNull() | (F.col("value_bytes") < F.length("value"))))
    assert bad.count() == 0
    assert rows_of(out.select("topic", "partition", "offset").distinct()) == rows_of(out.select("topic", "partition", "offset"))
