"""Language identification: sparse multinomial logistic regression on TF-IDF character n-grams.

The weights are learned by follow-the-regularised-leader with elastic-net penalties, so
most of them are exactly zero, and a temperature fitted on rows kept aside makes the
scores honest probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tidemark.llm.common import text_slices

BUCKETS = 1 << 14
UNDETERMINED = "und"
_CHUNK = 1 << 20
_MIX = (np.uint32(0x9E3779B1), np.uint32(0x85EBCA77), np.uint32(0xC2B2AE3D))


def has_letter(text: str | None) -> bool:
    return bool(text) and any(map(str.isalpha, text))


def gram_counts(text: str) -> np.ndarray:
    """How often each bucket of hashed 1-, 2- and 3-grams occurs in the whole lower-cased text."""
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for start in range(0, len(text), _CHUNK):
        # Each chunk also takes the two characters before it, whose own n-grams are already counted.
        lead = min(2, start)
        codes = np.frombuffer(text[start - lead: start + _CHUNK].lower().encode("utf-32-le"), np.uint32)
        codes = np.where((codes < 65) | ((codes > 90) & (codes < 97)), np.uint32(32), codes)
        key = np.zeros(len(codes), dtype=np.uint32)
        for n in (1, 2, 3):
            tail = codes[n - 1:]
            key = key[: len(tail)] * _MIX[0] + tail * _MIX[n - 1]
            own = key[max(0, lead - n + 1):]
            counts += np.bincount(((own ^ (own >> np.uint32(15))) * _MIX[1]) >> np.uint32(18), minlength=BUCKETS)
    return counts


def tfidf(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Occupied buckets of a text and their weights, scaled to length one."""
    counts = gram_counts(text)
    at = np.flatnonzero(counts)
    x = (1 + np.log(counts[at])) * idf[at]
    return at, x / max(np.sqrt((x * x).sum()), 1e-12)


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray  # buckets x languages
    temperature: float

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and its probability; ``und`` and 0 for null, a text without letters or an untrained model."""
        if not self.languages or not has_letter(text):
            return UNDETERMINED, 0.0
        at, x = tfidf(text, self.idf)
        p = softmax(x @ self.weights[at] / self.temperature)
        best = int(p.argmax())
        return self.languages[best], float(p[best])


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def inverse_document_frequencies(texts: DataFrame) -> np.ndarray:
    """Smoothed IDF of every bucket over all rows of ``texts``; each partition sends one sum per bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, rows = np.zeros(BUCKETS + 1, dtype=np.int64), 0
        for batch in text_slices(batches):
            for text in batch.column("text").to_pylist():
                found[:BUCKETS] += gram_counts(text or "") > 0
                rows += 1
        found[BUCKETS] = rows
        yield pa.RecordBatch.from_pydict({"bucket": np.arange(BUCKETS + 1), "n": found})

    rows = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect()
    totals = np.zeros(BUCKETS + 1)
    for bucket, n in rows:
        totals[bucket] = n
    return np.log((1 + totals[BUCKETS]) / (1 + totals[:BUCKETS])) + 1


def follow_the_leader(
    rows: list[tuple[np.ndarray, np.ndarray, int]], classes: int,
    rate: float = 1.0, l1: float = 0.02, l2: float = 0.02, epochs: int = 4,
) -> np.ndarray:
    """Weights of a multinomial logistic regression by per-coordinate proximal steps."""
    z, n = np.zeros((BUCKETS, classes)), np.zeros((BUCKETS, classes))

    def weights(at) -> np.ndarray:
        steep = (1 + np.sqrt(n[at])) / rate + l2
        return np.where(np.abs(z[at]) > l1, (np.sign(z[at]) * l1 - z[at]) / steep, 0.0)

    order = np.random.default_rng(7)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            at, x, label = rows[i]
            w = weights(at)
            error = softmax(x @ w)
            error[label] -= 1
            g = np.outer(x, error)
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / rate * w
            n[at] += g * g
    return weights(slice(None))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature with the lowest log loss on rows that training did not see; 1 without rows."""
    if not len(labels):
        return 1.0
    grid = np.geomspace(0.02, 5, 60)
    # A fifth of a row of each other kind keeps the temperature away from zero when no row is wrong.
    loss = [-np.log(0.999 * softmax(logits / t)[np.arange(len(labels)), labels] + 1e-6).mean() + 1e-3 / t for t in grid]
    return float(grid[int(np.argmin(loss))])


def fit_language_model(labelled: DataFrame, rows_per_language: int = 500) -> LanguageModel:
    """Fit on ``labelled`` (``key``, ``text``, ``lang``); rows with a null text or lang are left out.

    Document frequencies come from every row.  The weights are fitted on a bounded
    sample: about ``rows_per_language`` rows of each language, never more than twice as
    many, chosen by a hash of the key.  Every fifth of them sets the temperature.
    """
    labelled = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = tuple(sorted(sizes))
    if not languages:
        return LanguageModel((), np.ones(BUCKETS), np.zeros((BUCKETS, 0)), 1.0)
    idf = inverse_document_frequencies(labelled)
    draw = F.pmod(F.xxhash64("key"), F.lit(1 << 30))
    wanted = F.lit(False)
    for lang, size in sizes.items():
        wanted = wanted | ((F.col("lang") == lang) & (draw < int((1 << 30) * min(1.0, rows_per_language / size))))

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = [tfidf(t, idf) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([
                batch.column("lang"), batch.column("draw"),
                pa.array([a.astype("<i4").tobytes() for a, _ in found], pa.binary()),
                pa.array([x.astype("<f4").tobytes() for _, x in found], pa.binary()),
            ], names=["lang", "draw", "at", "x"])

    sample = (labelled.where(wanted).select("text", "lang", draw.alias("draw"))
              .limit(2 * rows_per_language * len(languages))
              .mapInArrow(vectors, "lang string, draw long, at binary, x binary").collect())
    sample.sort(key=lambda r: (r["draw"], r["lang"], r["at"]))
    rows = [(np.frombuffer(r["at"], "<i4"), np.frombuffer(r["x"], "<f4").astype(float), languages.index(r["lang"]))
            for r in sample]
    aside = rows[::5] if len(rows) >= 50 else []
    weights = follow_the_leader([r for i, r in enumerate(rows) if i % 5 or not aside], len(languages))
    logits = np.array([x @ weights[at] for at, x, _ in aside]).reshape(len(aside), len(languages))
    return LanguageModel(languages, idf, weights, fit_temperature(logits, np.array([r[2] for r in aside], dtype=int)))


def predicted_language(model: LanguageModel, text: Column) -> Column:
    """Struct of ``lang_pred`` and ``score`` for each text."""

    @F.pandas_udf(StructType([StructField("lang_pred", StringType()), StructField("score", DoubleType())]))
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang_pred", "score"])

    return predict(text)
