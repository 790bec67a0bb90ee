"""Approximate nearest neighbours by a forest of hash strings.

Rows are dealt at random over shards of bounded size.  A shard keeps, per tree, its rows
sorted by a long string of sign bits of random projections.  A query goes down to its
longest prefix match in every tree at once and then up again in step, one bit shorter in
all trees each time, until the trees together offer enough candidates besides the query
itself and its copies.  Those are ranked by their exact inner products, and the best of all
shards are the answer.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import written

TREES = 32
BITS = 32
#: Rows of a shard, and queries that meet a shard in one task.
SHARD_ROWS, BLOCK_QUERIES = 8192, 4096


def usable(vector: Column) -> Column:
    """Whether a vector takes part: not null, not zero, every component a finite number."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


class HashForest:
    """Sorted hash strings of one shard; the same seed gives the same trees in every shard."""

    def __init__(self, vectors: np.ndarray, trees: int = TREES, seed: int = 11):
        self.longest = float(np.sqrt((vectors ** 2).sum(axis=1).max()))
        self.planes = np.random.default_rng(seed).standard_normal((vectors.shape[1] + 1, trees * BITS)).astype(np.float32)
        # One more component gives all rows the same length, so the largest inner product has the smallest angle.
        rest = np.sqrt(np.maximum(0, self.longest ** 2 - (vectors ** 2).sum(axis=1)))
        codes = self.strings(np.column_stack([vectors, rest]))
        self.order = np.argsort(codes, axis=1, kind="stable")
        self.sorted = np.take_along_axis(codes, self.order, axis=1)

    def strings(self, vectors: np.ndarray) -> np.ndarray:
        """One string per tree and vector, as a number whose highest bit comes first."""
        signs = (vectors.astype(np.float32) @ self.planes > 0).reshape(len(vectors), -1, BITS)
        return np.packbits(signs, axis=2).view(">u4")[:, :, 0].astype(np.int64).T.copy()

    def ranges(self, queries: np.ndarray, own: np.ndarray, wanted: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Start and end in each tree's order, for each query, of the candidates at the depth where it stops.

        A query stops once the trees offer ``wanted`` rows, without those that have its strings
        in full, and ``k`` different rows besides its ``own``; or else with all rows.
        """
        strings = self.strings(np.column_stack([queries, np.zeros(len(queries))]))
        start = np.zeros(strings.shape, np.int64)
        end = np.full(strings.shape, self.sorted.shape[1], np.int64)
        waiting = np.arange(len(queries))
        for free in range(BITS + 1):
            low = strings[:, waiting] >> free << free
            a = np.stack([np.searchsorted(s, x) for s, x in zip(self.sorted, low)])
            b = np.stack([np.searchsorted(s, x) for s, x in zip(self.sorted, low + (1 << free))])
            if free == 0:
                # Copies of the query turn up in every tree at every depth and say nothing about other rows.
                copies = (b - a).min(axis=0) * len(strings)
            enough = (b - a).sum(axis=0) - copies[waiting] >= wanted
            # The rows of one tree are all different, so only short ranges have to be counted together.
            for i in np.flatnonzero(enough & ((b - a).max(axis=0) < k + own[waiting])):
                enough[i] = len(self.candidates(a[:, i], b[:, i])) >= k + own[waiting[i]]
            start[:, waiting[enough]], end[:, waiting[enough]] = a[:, enough], b[:, enough]
            waiting = waiting[~enough]
            if not len(waiting):
                break
        return start, end

    def candidates(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        seen = np.zeros(self.sorted.shape[1], bool)
        for order, a, b in zip(self.order, start.tolist(), end.tolist()):
            seen[order[a:b]] = True
        return np.flatnonzero(seen)


def search_shard(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int, effort: float):
    """Best ``k`` rows per query as (query ids, ids, scores); ties go to the smaller id and a query never finds itself."""
    by_id = np.argsort(ids, kind="stable")
    ids, vectors = ids[by_id], vectors[by_id]
    forest = HashForest(vectors)
    own = np.searchsorted(ids, query_ids, "right") - np.searchsorted(ids, query_ids)
    starts, ends = forest.ranges(queries, own, math.ceil(effort * len(ids)), k)
    found = []
    for first in range(0, len(queries), 256):
        # One product for many queries is faster than a product per candidate; only candidates are ranked.
        products = queries[first: first + 256] @ vectors.T
        for i, rough in enumerate(products, first):
            at = forest.candidates(starts[:, i], ends[:, i])
            at = at[ids[at] != query_ids[i]]
            if len(at) > k:
                least = np.partition(rough[at], len(at) - k)[len(at) - k]
                at = at[rough[at] >= least - 1e-9 * (1 + abs(least))]
            # Summed row by row, equal vectors get equal scores.
            scores = (vectors[at] * queries[i]).sum(axis=1)
            best = np.argsort(-scores, kind="stable")[:k]
            found.append((np.full(len(best), query_ids[i]), ids[at[best]], scores[best]))
    return tuple(np.concatenate(x) for x in zip(*found))


def nearest(
    rows: DataFrame, queries: DataFrame, key: str = "vec_id", vector: str = "embedding", k: int = 20, effort: float = 1.3,
) -> DataFrame:
    """The ``k`` rows with the largest inner products for each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``effort`` is the number of candidates that the trees must offer together before a query
    stops, in rows of the shard; rows offered by several trees count each time, copies of the query
    never.  A query also goes on until it has ``k`` different candidates or all rows of the shard.
    More effort finds more of the true neighbours.  Only vectors of equal length are compared, and vectors that are
    null, zero or not finite take no part.  Every row is indexed.
    """
    data = F.col(vector).cast("array<double>")
    rows, queries = (written(df.where(usable(F.col(vector)) & F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("id"), data.alias("vector"), F.size(vector).alias("length")), label)
        for df, label in ((rows, "index-rows"), (queries, "query-rows")))
    shards = math.ceil(max(1, rows.count()) / SHARD_ROWS)
    blocks = math.ceil(max(1, queries.count()) / BLOCK_QUERIES)

    def dealt(df: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        return df.select("id", "vector", "length", F.pmod(F.xxhash64("id"), F.lit(count)).alias(own),
                         F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))).alias(other))

    def search(part: pa.Table, asked: pa.Table) -> pa.Table:
        empty = pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        if not len(part) or not len(asked):
            return empty
        sides = []
        for table in (part, asked):
            flat = table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
            sides += [table.column("id").to_numpy(), flat.reshape(len(table), -1)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), search_shard(*sides, k, effort))))

    place = ["length", "shard", "block"]
    found = (dealt(rows, "shard", shards, "block", blocks).groupBy(*place)
             .cogroup(dealt(queries, "block", blocks, "shard", shards).groupBy(*place))
             .applyInArrow(search, "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
