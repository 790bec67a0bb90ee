"""Each record of a stream once, with a state that stays small.

The state store keeps, for every block of offsets of a partition, the runs of offsets seen so far.  A
log without gaps needs a single run per block however many records pass, and a partition
with most of the records is still spread over many tasks by its blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from tidemark.schemas import PARTITION_KEY

BLOCK_OFFSETS = 1 << 20


def add_to_runs(runs: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which ``offsets`` are new (the first of equal ones), and the runs with them added.

    ``runs`` holds start and exclusive end of each run in turn, ascending.
    """
    values, first = np.unique(offsets, return_index=True)
    # Inside a run, an odd number of borders lies at or below the offset.
    new = np.searchsorted(runs, values, side="right") % 2 == 0
    fresh = np.zeros(len(offsets), bool)
    fresh[first[new]] = True
    # A border that is both an end and a start joins two runs.
    borders, count = np.unique(np.concatenate([runs, values[new], values[new] + 1]), return_counts=True)
    return fresh, borders[count == 1]


def once_per_offset(stream: DataFrame) -> DataFrame:
    """The stream's records, each (topic, partition, offset) once, however late a copy arrives."""
    # Times pass as numbers, as pandas holds fewer years than Spark.
    times = [f.name for f in stream.schema if isinstance(f.dataType, TimestampType)]
    plain = stream.withColumns({c: F.unix_micros(c) for c in times})
    schema = StructType([StructField(f.name, LongType() if f.name in times else f.dataType) for f in stream.schema])

    def unseen(_key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        runs = np.array(state.get[0] if state.exists else [], np.int64)
        for batch in batches:
            fresh, runs = add_to_runs(runs, batch["offset"].to_numpy())
            yield batch.loc[fresh, schema.names]
        state.update((runs.tolist(),))

    blocks = plain.withColumn("__block", F.floor(F.col("offset") / BLOCK_OFFSETS))
    found = blocks.groupBy(*PARTITION_KEY, "__block").applyInPandasWithState(
        unseen, schema, "runs array<long>", "append", GroupStateTimeout.NoTimeout)
    return found.withColumns({c: F.timestamp_micros(c) for c in times})
