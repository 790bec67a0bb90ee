"""Benchmark decontamination: every task indexes its documents and looks up the test phrases in the index.

A phrase is each run of ``window`` consecutive words of a benchmark item, or the whole
item if it is shorter.  A shard is a slice of documents in a task.  Words that no phrase
has cannot be part of a match, so the FM-index holds only the runs between them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import text_slices
from tidemark.llm.fm_index import FMIndex

#: Lower-cases A-Z, keeps digits and everything outside ASCII, and turns the rest into spaces.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
#: Benchmark text that one scan of the documents looks for; more takes more scans.
PHRASE_BYTES = 16 << 20

FOUND = "struct<n_words:bigint,n_hit:bigint,spans:array<struct<start:bigint,end:bigint>>,items:array<string>>"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_WORD_BYTES).split()


@dataclass(frozen=True)
class Phrases:
    """Numbered words, and the phrases by length with the items that have each."""

    numbers: dict[bytes, int]
    by_length: dict[int, tuple[np.ndarray, list[tuple[str, ...]]]]

    @classmethod
    def of(cls, items: list[tuple[str, str | None]], window: int) -> Phrases:
        numbers: dict[bytes, int] = {}
        owners: dict[int, dict[tuple[int, ...], set[str]]] = defaultdict(lambda: defaultdict(set))
        for item, text in items:
            words = [numbers.setdefault(w, len(numbers) + 1) for w in words_of(text)]
            for i in range(max(1, len(words) - window + 1) if words else 0):
                phrase = tuple(words[i: i + window])
                owners[len(phrase)][phrase].add(item)
        return cls(numbers, {n: (np.array(list(found), np.int64), [tuple(sorted(x)) for x in found.values()])
                             for n, found in owners.items()})

    def find(self, texts: list[str | None]) -> list[dict]:
        """For each text: its words, the merged spans of words that phrases cover, and the items found."""
        words = [words_of(t) for t in texts]
        sizes = np.array([len(w) for w in words], np.int64)
        ends = np.cumsum(sizes)
        results = [{"n_words": int(n), "n_hit": 0, "spans": [], "items": set()} for n in sizes]
        codes = np.fromiter(map(self.numbers.get, chain.from_iterable(words), repeat(0)), np.int64, int(sizes.sum()))
        del words
        if not self.by_length or not len(codes):
            return results
        at = np.flatnonzero(codes)
        owner = np.searchsorted(ends, at, side="right")
        new_run = np.concatenate([[True], (np.diff(at) > 1) | (np.diff(owner) > 0)])[: len(at)]
        run = np.cumsum(new_run) - 1
        long_enough = np.bincount(run)[run] >= min(self.by_length) if len(at) else np.zeros(0, bool)
        at, run = at[long_enough], run[long_enough]
        if not len(at):
            return results
        # One separator before each run; ``source`` leads from the index back to the words of the slice.
        place = np.arange(len(at)) + np.cumsum(np.concatenate([[1], np.diff(run) > 0]))
        text, source = np.zeros(place[-1] + 1, np.int64), np.zeros(place[-1] + 1, np.int64)
        text[place], source[place] = codes[at], at
        index = FMIndex(text)
        covered = np.zeros(len(codes) + 1, np.int64)
        for length, (phrases, items) in self.by_length.items():
            phrase, position = index.search(phrases)
            start = source[position]
            np.add.at(covered, start, 1)
            np.add.at(covered, start + length, -1)
            pairs = np.unique(np.stack([np.searchsorted(ends, start, side="right"), phrase], axis=1), axis=0)
            for doc, number in pairs.tolist():
                results[doc]["items"].update(items[number])
        hit = np.cumsum(covered[:-1]) > 0
        for doc in [i for i, r in enumerate(results) if r["items"]]:
            first = int(ends[doc] - sizes[doc])
            edges = np.flatnonzero(np.diff(np.concatenate([[0], hit[first: int(ends[doc])], [0]]).astype(np.int8)))
            results[doc]["spans"] = edges.reshape(-1, 2).tolist()
            results[doc]["n_hit"] = int((edges[1::2] - edges[::2]).sum())
        return results


def _merged(old: dict, new: dict) -> dict:
    """Results of two scans of the same text as one."""
    spans: list[list[int]] = []
    for start, end in sorted([[s["start"], s["end"]] for s in old["spans"]] + new["spans"]):
        if spans and start <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], end)
        else:
            spans.append([start, end])
    return {"n_words": new["n_words"], "n_hit": sum(b - a for a, b in spans), "spans": spans,
            "items": new["items"] | set(old["items"])}


def with_contamination(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text",
    window: int = 13, name: str = "contamination", keep_text: bool = True, phrase_bytes: int = PHRASE_BYTES,
) -> DataFrame:
    """Add what each document shares with the benchmark as a struct column ``name`` (replacing one of that name).

    Its fields: ``n_words``; ``n_hit``, the words inside any occurrence of a phrase;
    ``spans``, those words as merged ranges; ``items``, ids of the items found, sorted as
    text.  Null texts have no words, and an item without words is never found; a null id
    is listed as an empty one.  The phrases go to the tasks in blocks of about
    ``phrase_bytes`` of benchmark text, each with a scan of its own.
    """
    size = benchmark.agg(F.sum(F.octet_length(item_text))).first()[0] or 0
    blocks = 1 + int(size) // phrase_bytes
    ids = F.coalesce(F.col(item).cast("string"), F.lit(""))
    found = docs.drop(name)
    for block in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64(item_text), F.lit(blocks)) == block).select(ids, item_text).collect()
        phrases = Phrases.of([tuple(r) for r in rows], window)
        last = block == blocks - 1 and not keep_text
        source = found

        def scan(batches: Iterator[pa.RecordBatch], phrases=phrases, first=block == 0, last=last) -> Iterator[pa.RecordBatch]:
            for batch in text_slices(batches, text):
                results = phrases.find(batch.column(text).to_pylist())
                if not first:
                    results = list(map(_merged, batch.column(name).to_pylist(), results))
                column = pa.array([r | {"spans": [{"start": a, "end": b} for a, b in r["spans"]],
                                        "items": sorted(r["items"])} for r in results], pa.struct([
                    ("n_words", pa.int64()), ("n_hit", pa.int64()),
                    ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                    ("items", pa.list_(pa.string()))]))
                kept = [c for c in batch.schema.names if c != name and not (last and c == text)]
                yield pa.RecordBatch.from_arrays([batch.column(c) for c in kept] + [column], names=[*kept, name])

        kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema
                if f.name != name and not (last and f.name == text)]
        found = source.mapInArrow(scan, ", ".join([*kept, f"`{name}` {FOUND}"]))
    return found
