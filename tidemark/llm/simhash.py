"""SimHash near-duplicates: fingerprints compared exactly, tile against tile.

Fingerprints are put into tiles by equal bits and by their number of set bits.  Two
fingerprints within the radius agree in one of ``radius + 1`` parts of their bits, and
their numbers of set bits differ by no more than the radius; tile pairs for which either
cannot hold are never formed.  Within a pair of tiles numpy compares everything by
exclusive-or and bit counts.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from xxhash import xxh64_intdigest

from tidemark.llm.components import connected_components
from tidemark.llm.common import written

_BLOCK = 1 << 16
#: Fingerprints that a tile should hold; more are split over several tiles.
TILE = 4096


def fingerprint(text: str | None, words: int = 3) -> int:
    """64-bit SimHash of the shingles of ``words`` lower-cased words; 0 for null and texts without words.

    A bit is set if more than half of the shingles' XXH64 values (seed 42) have it.
    Only A-Z is lower-cased and only ASCII white space separates words.  A text of fewer
    words is one shingle.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    n = max(1, len(found) - words + 1)
    set_bits = np.zeros(64, dtype=np.int64)
    for start in range(0, n, _BLOCK):
        part = found[start: min(start + _BLOCK, n) + words - 1]
        shingles = map(b" ".join, zip(*[part[i:] for i in range(words)])) if len(found) >= words else [b" ".join(part)]
        values = np.fromiter((xxh64_intdigest(s, 42) for s in shingles), np.uint64)
        set_bits += np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(set_bits * 2 > n, bitorder="little").view(np.uint64)[0])


def fingerprint_column(words: int = 3):
    """Column function giving the fingerprint as a signed 64-bit number."""

    @F.pandas_udf(LongType())
    def fingerprints(text: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, words) for t in text], dtype=np.uint64).view(np.int64))

    return fingerprints


def local_roots(a: np.ndarray, b: np.ndarray, radius: int, step: int = 1024) -> np.ndarray:
    """For each of the sorted, distinct values of ``a`` and ``b``, the smallest one it is linked to within the tiles."""
    values = np.concatenate([a, b]) if b is not a else a
    root = np.arange(len(values))
    shift = len(a) if b is not a else 0

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    counts_a, counts_b = np.bitwise_count(a), np.bitwise_count(b)
    for i in range(0, len(a), step):
        for j in range(0 if shift else i, len(b), step):
            if (int(counts_a[i: i + step].min()) - int(counts_b[j: j + step].max()) > radius
                    or int(counts_b[j: j + step].min()) - int(counts_a[i: i + step].max()) > radius):
                continue
            near = np.bitwise_count(a[i: i + step, None] ^ b[None, j: j + step]) <= radius
            for x, y in zip(*np.nonzero(near)):
                p, q = find(i + int(x)), find(shift + j + int(y))
                if p != q:
                    root[max(p, q)] = min(p, q)
    return np.array([find(i) for i in range(len(values))], dtype=np.int64)


def near_links(fingerprints: DataFrame, radius: int = 2, tile: int = TILE) -> DataFrame:
    """Links (``a``, ``b``) that connect all of the distinct ``fingerprint`` values within ``radius`` bits.

    Not every near pair is listed: each pair of tiles gives links that join the same
    groups, at most one per fingerprint.  A tile that would hold more than ``tile``
    fingerprints, such as one of many near copies, is split, and its parts are compared
    in separate tasks.
    """
    parts = radius + 1
    bounds = [round(64 * i / parts) for i in range(parts + 1)]
    total = fingerprints.count()
    # Set-bit counts spread a bucket over about six bands, of which two meet in a comparison.
    bits = min(min(b - a for a, b in zip(bounds, bounds[1:])), max(0, math.ceil(math.log2(max(1, total / tile / 2)))))
    fp = F.col("fingerprint")
    key = F.array(*[F.shiftrightunsigned(fp, a).bitwiseAND(F.lit((1 << bits) - 1)) for a in bounds[:-1]])
    band = F.floor(F.bit_count(fp) / (radius + 1)).cast("int")
    cells = fingerprints.select("fingerprint", band.alias("band"), F.posexplode(key).alias("part", "bits"))
    sizes = cells.groupBy("part", "bits", "band").count().where(F.col("count") > tile)
    split = cells.join(sizes, ["part", "bits", "band"], "left").withColumn(
        "pieces", F.ceil(F.coalesce("count", F.lit(1)) / tile).cast("int"))
    piece = F.pmod(F.xxhash64("fingerprint"), F.col("pieces")).cast("int")
    own = split.select("part", "bits", "band", "fingerprint", "pieces", piece.alias("piece"))
    # A band meets itself and the next one; each piece meets every piece of the other side.
    pieces = own.select("part", "bits", "band", "pieces").distinct()
    above = pieces.select("part", "bits", (F.col("band") - 1).alias("band"), F.col("pieces").alias("pieces_above"))
    below = pieces.select("part", "bits", (F.col("band") + 1).alias("band"), F.col("pieces").alias("pieces_below"))
    sides = own.join(above, ["part", "bits", "band"], "left").join(below, ["part", "bits", "band"], "left")
    p, place = F.col("piece"), ["part", "bits"]
    inside = sides.select(*place, F.col("band").alias("low"), F.col("band").alias("high"), F.explode(
        F.transform(F.sequence(F.lit(0), F.col("pieces") - 1), lambda o: F.struct(
            F.least(p, o).alias("i"), F.greatest(p, o).alias("j"), (p > o).alias("second")))).alias("t"), "fingerprint")
    upward = sides.where("pieces_above IS NOT NULL").select(
        *place, F.col("band").alias("low"), (F.col("band") + 1).alias("high"), F.explode(
            F.transform(F.sequence(F.lit(0), F.col("pieces_above") - 1), lambda o: F.struct(
                p.alias("i"), o.alias("j"), F.lit(False).alias("second")))).alias("t"), "fingerprint")
    downward = sides.where("pieces_below IS NOT NULL").select(
        *place, (F.col("band") - 1).alias("low"), F.col("band").alias("high"), F.explode(
            F.transform(F.sequence(F.lit(0), F.col("pieces_below") - 1), lambda o: F.struct(
                o.alias("i"), p.alias("j"), F.lit(True).alias("second")))).alias("t"), "fingerprint")
    tiles = inside.union(upward).union(downward).select(*place, "low", "high", "t.i", "t.j", "t.second", "fingerprint")

    def compare(table: pa.Table) -> pa.Table:
        values = table.column("fingerprint").to_numpy().view(np.uint64)
        second = table.column("second").to_numpy(zero_copy_only=False)
        a, b = (x[np.argsort(np.bitwise_count(x), kind="stable")] for x in (values[~second], values[second]))
        if table.column("low")[0] == table.column("high")[0] and table.column("i")[0] == table.column("j")[0]:
            b = a
        if not len(a) or not len(b):
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        root = local_roots(a, b, radius)
        every = (np.concatenate([a, b]) if b is not a else a).view(np.int64)
        linked = root != np.arange(len(root))
        return pa.table({"a": every[linked], "b": every[root[linked]]})

    return tiles.groupBy("part", "bits", "low", "high", "i", "j").applyInArrow(compare, "a long, b long").distinct()


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 3, radius: int = 2) -> DataFrame:
    """``key``, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest key reachable, per document.

    Documents with equal fingerprints are linked, and so are those whose fingerprints
    differ in ``radius`` bits or fewer; links carry on from one document to the next.
    """
    marked = written(docs.select(F.col(key).alias("key"), fingerprint_column(words)(F.col(text)).alias("fingerprint")), "fingerprints")
    first = written(marked.groupBy("fingerprint").agg(F.min("key").alias("key")), "distinct-fingerprints")
    groups = connected_components(near_links(first.select("fingerprint"), radius))
    joined = first.join(groups, first["fingerprint"] == groups["node"], "left").select(
        first["fingerprint"], "key", F.coalesce("component", "fingerprint").alias("group"))
    smallest = joined.groupBy("group").agg(F.min("key").alias("component_id"))
    named = joined.join(smallest, "group").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(
        F.col("key").alias(key), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
