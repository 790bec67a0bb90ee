"""Quality classifier: regularised quadratic discriminant analysis of document statistics.

Each text becomes a short vector of statistics, transformed so that their spread is
close to normal.  A Gaussian per class, its covariance shrunk towards the pooled one and
towards a sphere, gives the score: the difference of the two log densities, computed
from Cholesky factors that are made once and sent to every task.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

STATISTICS = (
    "log characters", "log mean word length", "capitals", "digits", "sentence marks", "other symbols",
    "distinct words", "commonest word", "words without letters or digits", "repeated lines",
)

_CLASSES = np.zeros((256, 5), dtype=bool)
_CLASSES[ord("A"): ord("Z") + 1, 0] = True
_CLASSES[ord("a"): ord("z") + 1, 1] = True
_CLASSES[128:, 1] = True
_CLASSES[ord("0"): ord("9") + 1, 2] = True
_CLASSES[[ord(c) for c in ".,;:?!'\"()-"], 3] = True
_CLASSES[33:127, 4] = ~_CLASSES[33:127, :4].any(axis=1)
_ALNUM = bytes(i for i in range(256) if _CLASSES[i, :3].any())


def text_statistics(text: str | None) -> list[float]:
    """The statistics of one text, in the order of ``STATISTICS``; null counts as empty."""
    data = (text or "").encode()
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ _CLASSES
    capitals, small, digits, marks, symbols = (int(x) for x in counts)
    words, lines = data.split(), [x for x in data.split(b"\n") if x]
    seen = Counter(words)
    bare = sum(n for word, n in seen.items() if len(word.translate(None, _ALNUM)) == len(word))

    def share(part: float, whole: float) -> float:
        return float(np.arcsin(np.sqrt(min(1.0, part / whole)))) if whole else 0.0

    return [
        float(np.log1p(len(data))),
        float(np.log1p(sum(map(len, words)) / len(words))) if words else 0.0,
        share(capitals, capitals + small),
        share(digits, len(data)),
        share(marks, len(data)),
        share(symbols, len(data)),
        share(len(seen), len(words)),
        share(max(seen.values(), default=0), len(words)),
        share(bare, len(words)),
        share(len(lines) - len(set(lines)), len(lines)),
    ]


@F.pandas_udf(ArrayType(DoubleType()))
def document_statistics(text: pd.Series) -> pd.Series:
    return text.map(text_statistics, na_action=None)


@dataclass(frozen=True)
class Gaussian:
    """One class: log prior, mean and the Cholesky factor of its covariance."""

    log_prior: float
    mean: np.ndarray
    factor: np.ndarray

    def log_density(self, x: np.ndarray) -> np.ndarray:
        distance = (np.linalg.solve(self.factor, (x - self.mean).T) ** 2).sum(axis=0)
        return self.log_prior - np.log(np.diag(self.factor)).sum() - distance / 2


@dataclass(frozen=True)
class QualityModel:
    """Both classes; or only the share of good labels, where one class has no example."""

    classes: tuple[Gaussian, Gaussian] | None
    good_share: float

    def probability(self, x: np.ndarray) -> np.ndarray:
        if self.classes is None:
            return np.full(len(x), self.good_share)
        bad, good = (c.log_density(x) for c in self.classes)
        return 1 / (1 + np.exp(np.clip(bad - good, -700, 700)))


def fit_quality(labelled: DataFrame, pooled: float = 0.2, sphere: float = 0.02) -> QualityModel:
    """Fit on every row of ``labelled`` (``statistics`` array, ``label`` 0 or 1; other labels are ignored).

    Spark sums the moments of each class; only those sums reach the driver.  ``pooled``
    is the weight of the pooled covariance in each class, ``sphere`` that of a sphere
    of the same size, which keeps the factors well conditioned.  Repeated rows count
    as often as they occur.
    """
    d = len(STATISTICS)
    x = [F.col("statistics")[i] for i in range(d)]
    pairs = [(i, j) for i in range(d) for j in range(i + 1)]
    sums = labelled.where(F.col("label").isin(0, 1)).groupBy("label").agg(
        F.count("*").alias("n"),
        F.array(*[F.sum(c) for c in x]).alias("first"),
        F.array(*[F.sum(x[i] * x[j]) for i, j in pairs]).alias("second"),
    ).collect()
    by_label = {int(r["label"]): r for r in sums}
    total = sum(r["n"] for r in sums)
    good_share = (by_label[1]["n"] + 1 if 1 in by_label else 1) / (total + 2)
    if len(by_label) < 2:
        return QualityModel(None, good_share)
    means, scatters = {}, {}
    for label, r in by_label.items():
        means[label] = np.array(r["first"]) / r["n"]
        second = np.zeros((d, d))
        for (i, j), v in zip(pairs, r["second"]):
            second[i, j] = second[j, i] = v
        scatters[label] = second - r["n"] * np.outer(means[label], means[label])
    shared = sum(scatters.values()) / total
    classes = []
    for label in (0, 1):
        n = by_label[label]["n"]
        # A class with few rows leans more on the pooled covariance.
        weight = max(pooled, d / (d + n))
        cov = (1 - weight) * scatters[label] / n + weight * shared
        cov = (1 - sphere) * cov + (sphere * np.trace(cov) / d + 1e-9) * np.eye(d)
        classes.append(Gaussian(float(np.log(n / total)), means[label], np.linalg.cholesky(cov)))
    return QualityModel(tuple(classes), good_share)


def quality_score(model: QualityModel, statistics: Column) -> Column:
    """Probability between 0 and 1 that a document with these statistics is good."""

    @F.pandas_udf(DoubleType())
    def score(x: pd.Series) -> pd.Series:
        return pd.Series(model.probability(np.array(x.tolist(), dtype=float).reshape(len(x), -1)))

    return score(statistics)
