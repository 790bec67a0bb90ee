"""Removal of long repeated strings with run-length indexes.

A byte goes if a string of ``length`` bytes over it also starts earlier in the corpus.

1. Every window of ``length`` bytes gets a key from its own content, the smallest hash of
   the short strings in it.  Consecutive windows with one key form a segment, so equal
   windows always lie in segments with equal keys.
2. Segments with equal keys and equal bytes are copies: all but the first go as a whole.
   Keys that occur once are done, unless the segment may repeat itself.
3. What is left are mostly different segments with equal keys, at the edges of repeated passages.
   They are gathered by key into shards.  Each shard is indexed by a run-length compressed
   Burrows-Wheeler transform with samples at the run borders, from which the matching
   statistics of all positions are streamed; long matches are marked, except the earliest.
   A key that very many segments have, such as one in a line that most documents hold, would
   make a shard too large; its windows are compared one by one, by their hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tidemark.llm.common import text_slices, written
from tidemark.llm.fm_index import suffix_order

_GRAM = 32
#: Text that one index holds; up to 2 million positions are sorted fastest.
SHARD_BYTES = 3 << 19
#: Segments of one key that go into one index.
CROWD = 8192


def _sliding(values: np.ndarray, wide: int, pick: np.ufunc) -> np.ndarray:
    """Smallest or largest of each ``wide`` consecutive values."""
    size = 1
    while 2 * size <= wide:
        values, size = pick(values[:-size], values[size:]), 2 * size
    return pick(values[: len(values) - (wide - size)], values[wide - size:])


def window_keys(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The key of each window of ``length`` bytes, the smallest hash of the 32-byte strings in it.

    Also returns the keys whose string comes again so soon that a segment may repeat itself.
    """
    hashes = np.frombuffer(data, np.uint8).astype(np.uint64)
    if len(hashes) < length:
        return hashes[:0], hashes[:0]
    factor, size = 0x9E3779B97F4A7C15, 1
    while size < _GRAM:
        hashes = hashes[:-size] * np.uint64(factor) + hashes[size:]
        factor, size = factor * factor % 2**64, 2 * size
    hashes = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    wide = length - _GRAM + 1
    keys = _sliding(hashes, wide, np.minimum)
    around = np.concatenate([np.zeros(wide - 1, np.uint64), keys, np.zeros(wide - 1, np.uint64)])
    chosen = np.flatnonzero(hashes == _sliding(around, wide, np.maximum))
    smallest = hashes[chosen]
    again = (smallest[1:] == smallest[:-1]) & (np.diff(chosen) <= wide)
    return keys, smallest[1:][again]


class RunLengthIndex:
    """Run-compressed Burrows-Wheeler transform of several strings, sampled at the first row of each run."""

    def __init__(self, strings: list[bytes]):
        sizes = np.array([len(s) for s in strings], np.int64)
        self.starts = np.cumsum(sizes + 1) - sizes - 1
        codes = np.empty(int(sizes.sum()) + len(strings), np.int64)
        ends = self.starts + sizes
        letters = np.ones(len(codes), bool)
        letters[ends] = False
        codes[letters] = np.frombuffer(b"".join(strings), np.uint8).astype(np.int64) + len(strings)
        codes[ends] = np.arange(len(strings))  # each end differs from all others, so no match runs over it
        self.codes, self.order = codes, suffix_order(codes)
        transform = codes[self.order - 1]
        self.run_starts = np.flatnonzero(np.concatenate([[True], transform[1:] != transform[:-1]]))
        self.samples = self.order[self.run_starts]

    def matching_statistics(self) -> np.ndarray:
        """For each position, how much its suffix shares with the one before it in the order.

        Inside a run this is one less than at the position before, so only the samples are compared.
        """
        a, b = self.samples[1:], self.order[self.run_starts[1:] - 1]
        shared, open_ = np.zeros(len(a), np.int64), np.arange(len(a))
        while len(open_):
            at = shared[open_]
            open_ = open_[self.codes[a[open_] + at] == self.codes[b[open_] + at]]
            shared[open_] += 1
        ends = np.zeros(len(self.codes), np.int64)
        ends[a] = a + shared
        sampled = np.zeros(len(self.codes), np.int64)
        sampled[self.samples] = self.samples
        last = np.maximum.accumulate(sampled)
        return np.maximum(0, ends[last] - np.arange(len(self.codes)))

    def later_matches(self, length: int) -> np.ndarray:
        """Positions whose next ``length`` symbols also start at an earlier position."""
        same = self.matching_statistics()[self.order] >= length
        group = np.cumsum(~same) - 1
        earliest = np.minimum.reduceat(self.order, np.flatnonzero(~same))
        return np.sort(self.order[self.order != earliest[group]])


def _runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """First and one past the last of each run of consecutive integers."""
    cuts = np.flatnonzero(np.diff(values) > 1) + 1
    for part in np.split(values, cuts) if len(values) else []:
        yield int(part[0]), int(part[-1]) + 1


def repeated_spans(
    docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 100, crowd: int = CROWD,
) -> DataFrame:
    """``doc`` and ``spans``, the byte ranges to remove (unmerged), of each document that has any.

    Earlier means a smaller key, or the same document and an earlier start.  Rows with
    equal keys are taken for one document; a null key comes first.  ``length`` is 64 or more.
    """
    if length < 2 * _GRAM:
        raise ValueError(f"length must be {2 * _GRAM} or more")
    source = docs.select(F.col(key).alias("doc"), F.col(text).alias("text")).where(F.octet_length("text") >= length)
    doc_type = source.schema["doc"].dataType.simpleString()

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = []
            for row, value in enumerate(batch.column("text")):
                data = value.as_py().encode()
                keys, again = window_keys(data, length)
                cuts = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])
                ends = cuts[1:] + length - 1
                content = np.fromiter((xxh3_64_intdigest(data[a:b]) for a, b in zip(cuts[:-1].tolist(), ends.tolist())), np.uint64, len(ends))
                keys = keys[cuts[:-1]]
                found.append((np.full(len(ends), row), keys, content, cuts[:-1], ends, np.isin(keys, again)))
            rows, keys, content, starts, ends, inner = (np.concatenate(x) for x in zip(*found))
            yield pa.RecordBatch.from_arrays([batch.column("doc").take(pa.array(rows)), pa.array(keys.view(np.int64)), pa.array(
                content.view(np.int64)), pa.array(starts.astype(np.int32)), pa.array(ends.astype(np.int32)), pa.array(inner)],
                names=["doc", "key", "content", "start", "end", "inner"])

    of_key = Window.partitionBy("key")
    marked = written(
        source.mapInArrow(segments, f"doc {doc_type}, key long, content long, start int, end int, inner boolean")
        .withColumn("n", F.count("*").over(of_key))
        .withColumn("differ", F.min("content").over(of_key) != F.max("content").over(of_key)).where("n > 1 OR inner")
        .withColumn("place", F.rank().over(Window.partitionBy("key", "content").orderBy("doc", "start")))
        .where("place > 1 OR differ OR inner").withColumn("crowded", F.col("n") > crowd).drop("n", "differ", "inner", "content"), "repeated-segments")
    copies = marked.where("place > 1").select("doc", "start", "end")
    edges = marked.where("place = 1").distinct()
    size = edges.where("NOT crowded").agg(F.sum(F.col("end") - F.col("start"))).first()[0] or 0
    shards = math.ceil(max(1, size) / SHARD_BYTES)
    wanted = edges.groupBy("doc").agg(F.collect_list(F.struct("key", "start", "end", "crowded")).alias("segments"))

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            rows, keys, starts, parts = [], [], [], []
            for row, (value, found) in enumerate(zip(batch.column("text"), batch.column("segments"))):
                data = value.as_py().encode()
                for s in found.as_py():
                    # A crowded key's windows are known by their hashes, and have no key.
                    places = range(s["start"], s["end"] - length + 1) if s["crowded"] else [s["start"]]
                    rows += [row] * len(places)
                    keys += [None if s["crowded"] else s["key"]] * len(places)
                    starts += places
                    parts += [xxh3_128_digest(data[a: a + length]) for a in places] if s["crowded"] else [data[s["start"]: s["end"]]]
            yield pa.RecordBatch.from_arrays([batch.column("doc").take(pa.array(rows, pa.int64())), pa.array(keys, pa.int64()), pa.array(
                starts, pa.int32()), pa.array(parts, pa.binary())], names=["doc", "key", "start", "part"])

    def mark(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc", "ascending"), ("start", "ascending")])
        index = RunLengthIndex(table.column("part").to_pylist())
        begins = table.column("start").to_numpy()
        rows, starts, ends = [], [], []
        # A match never runs over the end of its string, so a run of marked positions stays within one.
        for a, b in _runs(index.later_matches(length)):
            row = int(np.searchsorted(index.starts, a, side="right")) - 1
            begin = int(begins[row] - index.starts[row])
            rows.append(row)
            starts.append(a + begin)
            ends.append(b + begin + length - 1)
        return pa.table({"doc": table.column("doc").take(pa.array(rows, pa.int64())), "start": pa.array(starts, pa.int32()), "end": pa.array(ends, pa.int32())})

    parts = written(source.join(wanted, source["doc"].eqNullSafe(wanted["doc"])).select(source["doc"], "text", "segments").mapInArrow(
        cut_out, f"doc {doc_type}, key long, start int, part binary"), "repeated-parts")
    windows = parts.where("key IS NULL").select("doc", "start", "part")
    first = windows.groupBy("part").agg(F.min(F.struct("doc", "start")).alias("first"))
    later = windows.join(first, "part").where(F.struct("doc", "start") > F.col("first")).select(
        "doc", "start", (F.col("start") + length).alias("end"))
    matches = parts.where("key IS NOT NULL").distinct().groupBy(F.pmod(F.xxhash64("key"), F.lit(shards)).alias("shard")).applyInArrow(
        lambda table: mark(table.select(["doc", "start", "part"])), f"doc {doc_type}, start int, end int")
    return copies.union(matches).union(later).groupBy("doc").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def without_spans(data: bytes, spans: list[dict]) -> tuple[bytes, int]:
    """``data`` without the bytes in ``spans``, and the number of maximal runs removed."""
    gone = np.zeros(len(data) + 1, np.int64)
    np.add.at(gone, [min(s["start"], len(data)) for s in spans], 1)
    np.add.at(gone, [min(s["end"], len(data)) for s in spans], -1)
    keep = np.cumsum(gone)[:-1] == 0
    runs = int((np.diff(np.concatenate([[1], keep.astype(np.int8)])) == -1).sum())
    return np.frombuffer(data, np.uint8)[keep].tobytes(), runs


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 100) -> DataFrame:
    """Each document's ``key``, its size ``n_bytes``, the bytes ``kept`` and the number of runs removed, ``n_spans``.

    Texts are taken as UTF-8 bytes, null as empty.  Matches never cross documents.
    """
    spans = written(repeated_spans(docs, key, text, length), "repeated-spans")
    source = docs.select(F.col(key).alias("doc"), F.coalesce(text, F.lit("")).alias("text"))
    doc_type = source.schema["doc"].dataType.simpleString()

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = [t.as_py().encode() for t in batch.column("text")]
            cut = [without_spans(t, s.as_py()) if s.is_valid else (t, 0) for t, s in zip(texts, batch.column("spans"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(map(len, texts), pa.int64()), pa.array(
                [k for k, _ in cut], pa.binary()), pa.array([n for _, n in cut], pa.int64())], names=["doc", "n_bytes", "kept", "n_spans"])

    joined = source.join(spans, source["doc"].eqNullSafe(spans["doc"]), "left").select(source["doc"], "text", "spans")
    return joined.mapInArrow(remove, f"doc {doc_type}, n_bytes long, kept binary, n_spans long").withColumnRenamed("doc", key)
