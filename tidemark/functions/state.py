"""Rules that turn the append-only state tables into current state.

Both state tables are append-only; the current row of a key is its latest write:

* a group position is ``next_offset`` of the highest-``seq`` row per
  (group_id, topic, partition); on equal ``seq`` the larger ``next_offset`` wins, then
  the latest ``committed_at``;
* a journal entry (group_id, batch_key, topic, partition, from_offset, until_offset)
  has the status of its highest-``seq`` row, and on equal ``seq`` the retired status
  (2) wins.  Status 1 means pending.

Each rule is one hash aggregate over a ``max(struct(...))``: Spark combines it
map-side, so a group holding a third of the history still spreads over all tasks,
and exact repeated rows need no separate de-duplication.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.schemas import ENTRY_KEY, POSITION_KEY

PENDING = 1
RETIRED = 2

# Total order of one group partition's commit history rows (after exact repeats are
# dropped), the order in which positions were written.
HISTORY_ORDER = ["seq", "next_offset", "committed_at", "metadata"]


def current_positions(offsets: DataFrame) -> DataFrame:
    """One row per group partition with its current position.

    Columns: group_id, topic, partition, next_offset, seq, committed_at, metadata.
    """
    best = F.max(F.struct("seq", "next_offset", "committed_at", "metadata")).alias("w")
    return offsets.groupBy(*POSITION_KEY).agg(best).select(
        *POSITION_KEY, "w.next_offset", "w.seq", "w.committed_at", "w.metadata"
    )


def first_positions(offsets: DataFrame) -> DataFrame:
    """Per group partition, ``next_offset`` of the lowest-``seq`` row (tie: smaller) as ``base_offset``."""
    first = F.min(F.struct("seq", "next_offset")).alias("w")
    return offsets.groupBy(*POSITION_KEY).agg(first).select(
        *POSITION_KEY, F.col("w.next_offset").alias("base_offset")
    )


def journal_entries(journal: DataFrame) -> DataFrame:
    """One row per journal entry with its current status and the deciding row's seq and written_at."""
    best = F.max(F.struct("seq", "status", "written_at")).alias("w")
    return journal.groupBy(*ENTRY_KEY).agg(best).select(
        *ENTRY_KEY, "w.status", "w.seq", "w.written_at"
    )


def pending_entries(journal: DataFrame) -> DataFrame:
    return journal_entries(journal).where(F.col("status") == PENDING)


def retired_entries(journal: DataFrame, non_empty: bool = False) -> DataFrame:
    df = journal_entries(journal).where(F.col("status") == RETIRED)
    if non_empty:
        df = df.where(F.col("from_offset") < F.col("until_offset"))
    return df


def normalized_policy(c: str | Column) -> Column:
    """The reset policy as compared: lower-cased, not trimmed (' Largest' is not 'largest')."""
    return F.lower(F.col(c) if isinstance(c, str) else c)
