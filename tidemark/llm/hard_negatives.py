"""Hard negatives: for each anchor and positive, the rows of other labels that score almost as high.

Every row stores its angle to the nearest of some reference directions.  By the triangle
inequality, the angle between an anchor and a row differs from the anchor's own angle to that
reference by the row's angle at most.  With the lengths of the vectors this turns the wanted range of
scores into a window of stored angles, widened to cover rounding.  A cell of rows whose
angles are all outside never meets the anchor, and of the others only the rows in the window are scored, exactly.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import written

REFERENCES = 32
#: Rows of a shard, and anchors that meet a shard in one task.
SHARD_ROWS, BLOCK_ANCHORS = 16384, 8192
#: More than the rounding of an angle, in radians.
MARGIN = 1e-6
#: Scores from here on count as equal.
LARGEST = 1 << 56


def _matrix(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    column = table.column("vector")
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(table), -1)


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of whole-number vectors, exact up to ``LARGEST``."""
    fa, fb = a.astype(float), b.astype(float)
    longest = math.sqrt((fa ** 2).sum(axis=1).max(initial=0)) * math.sqrt((fb ** 2).sum(axis=1).max(initial=0))
    if longest < 1 << 52:
        return (fa @ fb.T).astype(np.int64)
    return np.clip(a.astype(object) @ b.astype(object).T, -LARGEST, LARGEST).astype(np.int64)


def with_angles(rows: DataFrame, references: dict[int, np.ndarray]) -> DataFrame:
    """Rows with the ``norm`` of their vector and its ``angles`` to the reference directions of its length."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("length").to_numpy()
            for size in np.unique(sizes).tolist():
                same = batch.filter(pa.array(sizes == size))
                vectors = _matrix(same).astype(float)
                norms = np.sqrt((vectors ** 2).sum(axis=1))
                to = references.get(size, np.eye(1, size))
                cosines = vectors @ to.T / np.where(norms > 0, norms, 1)[:, None]
                angles = np.arccos(np.clip(cosines, -1, 1))
                yield pa.RecordBatch.from_arrays(
                    [*same.columns, pa.array(norms), pa.array(list(angles), pa.list_(pa.float64()))], names=[*same.schema.names, "norm", "angles"])

    return rows.mapInArrow(measure, "id long, label long, vector array<long>, length int, norm double, angles array<double>")


def _best(anchor: int, scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest scores, ties by smaller id; never the anchor itself."""
    at = np.flatnonzero(ids != anchor)
    if len(at) > count:
        at = at[scores[at] >= np.partition(scores[at], len(at) - count)[len(at) - count]]
    return at[np.lexsort((ids[at], -scores[at]))][:count]


def _positives(count: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search(part: pa.Table, asked: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if len(part) and len(asked):
            labels, own = part.column("label").to_numpy(), asked.column("label").to_numpy()
            order = np.argsort(labels, kind="stable")
            ids, vectors, labels = part.column("id").to_numpy()[order], _matrix(part)[order], labels[order]
            anchors, anchor_ids = _matrix(asked), asked.column("id").to_numpy()
            for label in np.unique(own):
                here = slice(*np.searchsorted(labels, [label, label + 1]))
                mine = np.flatnonzero(own == label)
                for some in np.array_split(mine, math.ceil(len(mine) / 64)) if here.stop > here.start else ():
                    for i, scores in zip(some, exact_products(anchors[some], vectors[here])):
                        best = _best(anchor_ids[i], scores, ids[here], count)
                        found += [(int(anchor_ids[i]), int(ids[here][j]), int(scores[j])) for j in best]
        return _table(found, ("anchor_id", "positive_id", "positive_score"))

    return search


def _negatives(count: int, least: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search(part: pa.Table, asked: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if len(part) and len(asked):
            part, asked = part.sort_by("angle"), asked.sort_by("low")
            angles, ids, labels, vectors = (*(part.column(c).to_numpy() for c in ("angle", "id", "label")), _matrix(part))
            start = np.searchsorted(angles, asked.column("low").to_numpy())
            end = np.searchsorted(angles, asked.column("high").to_numpy(), "right")
            anchors, own = _matrix(asked), asked.column("label").to_numpy()
            anchor_ids, positives = asked.column("id").to_pylist(), asked.column("positives").to_pylist()
            # Anchors with similar windows are scored together.
            for first in range(0, len(asked), 64):
                some = slice(first, first + 64)
                a, b = start[some].min(), end[some].max()
                if a >= b:
                    continue
                for i, scores in enumerate(exact_products(anchors[some], vectors[a:b]), first):
                    wanted = [p["positive_score"] for p in positives[i]]
                    at = np.flatnonzero((labels[a:b] != own[i]) & (100 * scores >= least * min(wanted)) & (scores <= max(wanted)))
                    at = at[np.lexsort((ids[a:b][at], -scores[at]))]
                    for p, score in zip(positives[i], wanted):
                        near = at[(100 * scores[at] >= least * score) & (scores[at] <= score)][:count]
                        found += [(anchor_ids[i], p["positive_id"], score, int(ids[a:b][j]), int(scores[j])) for j in near]
        return _table(found, ("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"))

    return search


def _table(rows: list[tuple], names: tuple[str, ...]) -> pa.Table:
    columns = zip(*rows) if rows else [()] * len(names)
    return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(names, columns)})


def _windows(met: DataFrame, least: int) -> DataFrame:
    """Keep the pairs of anchor and cell that can hold a wanted score, with the window ``low`` to ``high`` of stored angles."""
    lowest, highest = (F.array_min("positives.positive_score") * (least / 100), F.array_max("positives.positive_score"))
    own = F.get("angles", F.col("cell"))

    def angle(score: F.Column, norm: str, open_angle: float) -> F.Column:
        cosine = F.try_divide(score.cast("double"), F.col("norm") * F.col(norm))
        return F.when((score > 0) & cosine.isNotNull(), F.acos(F.least(cosine, F.lit(1.0)))).otherwise(F.lit(open_angle))

    widest = angle(lowest, "most_norm", math.pi)
    closest = F.when(highest > 0, angle(highest, "least_norm", 0.0)).otherwise(F.lit(0.0))
    met = met.withColumns({"low": F.greatest(own - widest, closest - own) - MARGIN,
                           "high": F.least(own + widest, 2 * math.pi - own - closest) + MARGIN})
    return met.where("low <= most_angle AND high >= least_angle")


def hard_negatives(rows: DataFrame, anchors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                   positives: int = 5, negatives: int = 5, least: int = 80) -> DataFrame:
    """For each anchor and each of its best ``positives``, the best ``negatives`` that score no higher.

    Vectors hold whole numbers, and a score is their inner product; higher scores come first,
    ties by smaller id.  Positives are other rows of the anchor's label; negatives have another label and
    ``least`` per cent of the positive's score or more.  Columns: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score``, ``negative_score``.  Rows with a null id, label, vector or component take no part, only
    vectors of equal length are compared, and of rows with the same id the least (label, vector) counts.
    """
    def usable(df: DataFrame, name: str) -> DataFrame:
        whole = F.col(vector).cast("array<long>")
        df = df.select(F.col(key).cast("long").alias("id"), F.struct(F.col(label).cast("long").alias("label"), whole.alias("vector")).alias("row"))
        df = df.where(F.col("id").isNotNull() & F.col("row.label").isNotNull() & F.coalesce(F.forall("row.vector", lambda x: x.isNotNull()), F.lit(False)))
        return written(df.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*", F.size("row.vector").alias("length")), name)

    rows, anchors = usable(rows, "mining-rows"), usable(anchors, "mining-anchors")
    # A few rows serve as directions: the more the rows cluster, the more a cell leaves out.
    chosen = rows.where(F.exists("vector", lambda x: x != 0)).orderBy(F.xxhash64("id")).limit(REFERENCES).collect()
    references = {n: np.array([np.divide(r.vector, np.linalg.norm(np.array(r.vector, float))) for r in chosen if r.length == n])
                  for n in {r.length for r in chosen}}
    rows = written(with_angles(rows, references).select(
        "id", "label", "vector", "length", "norm", (F.array_position("angles", F.array_min("angles")) - 1).cast("int").alias("cell"),
        F.array_min("angles").alias("angle")), "mining-angles")
    anchors = written(with_angles(anchors, references), "mining-anchor-angles")
    cells = written(rows.groupBy("length", "cell").agg(
        F.ceil(F.count("*") / SHARD_ROWS).alias("shards"), F.min("angle").alias("least_angle"), F.max("angle").alias("most_angle"),
        F.min("norm").alias("least_norm"), F.max("norm").alias("most_norm")), "mining-cells")
    blocks = math.ceil(max(1, anchors.count()) / BLOCK_ANCHORS)
    place = ["length", "cell", "shard", "block"]
    dealt = rows.join(cells.select("length", "cell", "shards"), ["length", "cell"]).select(
        "id", "label", "vector", "angle", "length", "cell", F.pmod(F.xxhash64("id"), F.col("shards")).alias("shard"),
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))

    def met(asked: DataFrame, *columns: str) -> DataFrame:
        return asked.select("id", "label", "vector", *columns, "length", "cell", F.pmod(F.hash("id"), F.lit(blocks)).alias("block"),
                            F.explode(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1)).alias("shard"))

    def first(found: DataFrame, of: list[str], score: str, tie: str, count: int) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*of).orderBy(F.desc(score), tie))
        return found.withColumn("rank", rank).where(F.col("rank") <= count)

    found = dealt.groupBy(*place).cogroup(met(anchors.join(cells, "length")).groupBy(*place)).applyInArrow(
        _positives(positives), "anchor_id long, positive_id long, positive_score long")
    best = first(found, ["anchor_id"], "positive_score", "positive_id", positives).groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    asked = written(anchors.join(best, "id"), "mining-positives")
    found = dealt.groupBy(*place).cogroup(
        met(_windows(asked.join(cells, "length"), least), "positives", "low", "high").groupBy(*place)).applyInArrow(
        _negatives(negatives, least), "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
