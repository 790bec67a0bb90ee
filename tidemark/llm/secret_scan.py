"""Secret scan: credential patterns plus a battery of randomness tests, in DataFrame functions only.

Patterns find what is a credential by its form.  Keys without any such form are found by
being random: every long token is held against uniform use of its encoding's alphabet,
the number of runs and the correlation of neighbours.  Ordinary words, paths and names
fail these tests.  How small a p-value must be to count as a failure is set per encoding
and length class with false-discovery control over all tokens of the corpus, because
many tokens are tested and short ones can only fail weakly.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import once

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
TOKEN = r"[A-Za-z0-9+/_-]{20,}"
#: Kinds in the order in which spans with equal starts are listed.
KINDS = ("assign", "access", "hex", "random")
BASE_KINDS = KINDS[:3]

_ALPHABETS = {
    "hex": "0123456789abcdef",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
}
_BINS = 8
_LEVELS_PER_HALVING, _TOP_LEVEL = 4, 200
_FOUND = "array<struct<start:int,end:int,token:string>>"


def _running_sums(values: Column) -> Column:
    """Sum of the values up to each one.

    An array grows by copying, so the values are summed in as many parts as a part has values.
    """
    def sums(part: Column) -> Column:
        return F.aggregate(part, F.array().cast("array<int>"), lambda done, x: F.concat(
            done, F.array(F.coalesce(F.get(done, F.size(done) - 1), F.lit(0)) + x)).cast("array<int>"))

    def joined(parts: Column) -> Column:
        before = sums(F.transform(parts, lambda p: F.coalesce(F.get(p, F.size(p) - 1), F.lit(0))))
        return once(before, lambda totals: F.flatten(F.transform(parts, lambda p, i: F.transform(
            p, lambda x: x + F.coalesce(F.get(totals, i - 1), F.lit(0))))))

    width = F.greatest(F.ceil(F.sqrt(F.size(values))).cast("int"), F.lit(1))
    return once(F.struct(values.alias("values"), width.alias("width")), lambda x: once(F.transform(
        F.sequence(F.lit(0), x["width"] - 1), lambda i: sums(F.slice(x["values"], i * x["width"] + 1, x["width"]))), joined))


def _matches(text: Column, pattern: str, value_group: int = 0, least: int = 1) -> Column:
    """Leftmost non-overlapping matches with code point positions; ``least`` characters in ``value_group``."""
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group))
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    parts = F.arrays_zip(whole.alias("token"), value.alias("value"), gaps.alias("gap"))

    parts = F.filter(parts, lambda p: p["token"].isNotNull())

    def spans(parts: Column) -> Column:
        ends = _running_sums(F.transform(parts, lambda p: F.coalesce(p["gap"], F.lit(0)) + F.length(p["token"])))
        placed = F.zip_with(parts, ends, lambda p, end: F.struct(
            (end - F.length(p["token"])).alias("start"), end.alias("end"), p["token"].alias("token"), p["value"].alias("value")))
        return F.transform(F.filter(placed, lambda p: F.length(p["value"]) >= least),
                           lambda p: F.struct(p["start"].alias("start"), p["end"].alias("end"), p["token"].alias("token")))

    found = once(parts, spans)
    # Most texts have no match: one search then takes the place of all of the above.
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(_FOUND))


def _upper_tail(z: Column) -> Column:
    """Probability that a standard normal value exceeds ``z`` (rational approximation, error below 1e-7)."""
    def tail(x: Column) -> Column:
        z, t = x["z"], x["t"]
        poly = t * (0.319381530 + t * (-0.356563782 + t * (1.781477937 + t * (-1.821255978 + t * 1.330274429))))
        return once(F.exp(-z * z / 2) / math.sqrt(2 * math.pi) * poly, lambda p: F.when(z >= 0, p).otherwise(1 - p))

    return once(z, lambda z: once(F.struct(z.alias("z"), (1 / (1 + 0.2316419 * F.abs(z))).alias("t")), tail))


def _encoding(token: Column) -> Column:
    return (F.when(token.rlike("^([0-9a-f]+|[0-9A-F]+)$"), "hex")
            .when(token.rlike("^[A-Z2-7]+$"), "base32").otherwise("base64"))


def _p_value(token: Column) -> Column:
    """Smallest p-value of the three tests, times three: how unlikely the token is if it is random."""
    def told(encoding: Column) -> Column:
        letters = F.when(encoding == "hex", F.lower(token)).otherwise(F.translate(token, "-_", "+/"))
        alphabet = F.create_map(*[F.lit(x) for kv in _ALPHABETS.items() for x in kv])[encoding]
        return once(F.struct(letters.alias("letters"), alphabet.alias("alphabet")), numbered)

    def numbered(x: Column) -> Column:
        alphabet = x["alphabet"]
        values = F.transform(F.filter(F.split(x["letters"], ""), lambda c: c != ""), lambda c: F.instr(alphabet, c) - 1)
        return once(F.struct(values.alias("v"), F.length(alphabet).alias("k")), _battery)

    return once(_encoding(token), told)


def _battery(x: Column) -> Column:
    """The tests on a token's values ``v`` in an alphabet of ``k`` letters.

    Every sum over the token is bound before a later sum uses it, so the work grows with the token's length.
    """
    v, k = x["v"], x["k"]
    n = F.size(v).cast("double")

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)

    def neighbours(of: Callable[[Column, Column], Column]) -> Column:
        pairs = F.arrays_zip(F.slice(v, 1, F.size(v) - 1).alias("a"), F.slice(v, 2, F.size(v) - 1).alias("b"))
        return total(F.transform(pairs, lambda p: of(p["a"], p["b"])))

    squares = total(F.transform(F.sequence(F.lit(0), F.lit(_BINS - 1)), lambda j: F.pow(
        F.size(F.filter(v, lambda c: F.floor(c * _BINS / k) == j)), F.lit(2.0))))
    sums = F.struct(
        squares.alias("squares"), total(F.transform(v, lambda c: (c >= k / 2).cast("double"))).alias("high"),
        (1 + neighbours(lambda a, b: ((a >= k / 2) != (b >= k / 2)).cast("double"))).alias("runs"),
        (total(F.transform(v, lambda c: c.cast("double"))) / n).alias("mean"))

    def around_mean(s: Column) -> Column:
        mean = s["mean"]
        return once(F.struct(
            s.alias("s"), total(F.transform(v, lambda c: (c - mean) * (c - mean))).alias("variance"),
            neighbours(lambda a, b: (a - mean) * (b - mean)).alias("products")), judged)

    def judged(y: Column) -> Column:
        s, variance = y["s"], y["variance"]
        chi, freedom = s["squares"] * _BINS / n - n, _BINS - 1
        uniform = _upper_tail((F.pow(chi / freedom, F.lit(1 / 3)) - (1 - 2 / (9 * freedom))) / math.sqrt(2 / (9 * freedom)))
        product = 2 * s["high"] * (n - s["high"])
        spread = product * (product - n) / (n * n * (n - 1))
        few_runs = F.when(spread > 0, 2 * _upper_tail(F.abs(s["runs"] - 1 - product / n) / F.sqrt(spread))).otherwise(0.0)
        serial = y["products"] / variance
        correlated = F.when(variance > 0, 2 * _upper_tail(F.abs(serial + 1 / n) * F.sqrt(n))).otherwise(0.0)
        return F.least(F.lit(1.0), 3 * F.least(uniform, few_runs, correlated))

    return once(sums, around_mean)


def _candidates(text: Column) -> Column:
    """Long tokens, their class and p-value level (higher: less random)."""

    def rate(m: Column) -> Column:
        level = F.floor(-F.log2(F.greatest(_p_value(m["token"]), F.lit(1e-300))) * _LEVELS_PER_HALVING)
        length_class = F.floor(F.log2(F.length(m["token"]).cast("double")) * 2)
        return F.struct(
            m["start"].alias("start"), m["end"].alias("end"),
            F.concat_ws(":", _encoding(m["token"]), length_class.cast("string")).alias("stratum"),
            F.least(F.greatest(level, F.lit(0)), F.lit(_TOP_LEVEL)).cast("int").alias("level"))

    return F.transform(_matches(text, TOKEN), rate)


@dataclass(frozen=True)
class RandomnessScreen:
    """Per encoding and length class, the level from which on a token counts as not random."""

    cutoffs: dict[str, int] = field(default_factory=dict)

    def passes(self, candidate: Column) -> Column:
        if not self.cutoffs:
            return F.lit(True)
        cutoff = F.create_map(*[F.lit(x) for kv in sorted(self.cutoffs.items()) for x in kv])[candidate["stratum"]]
        return candidate["level"] < F.coalesce(cutoff, F.lit(_TOP_LEVEL + 1))


def fit_randomness_screen(docs: DataFrame, text: str = "text", false_discovery_rate: float = 0.05) -> RandomnessScreen:
    """Set the cut-offs from the long tokens of all documents.

    Within a class, tokens are dismissed as ordinary text from the largest p-value on at
    which no more than ``false_discovery_rate`` of the dismissed ones can be random
    (Benjamini and Hochberg's rule on p-values rounded up to a quarter of a halving).
    Only counts per class and level reach the driver.
    """
    counts = (docs.select(F.explode(_candidates(F.col(text))).alias("c"))
              .groupBy("c.stratum", "c.level").count().collect())
    strata: dict[str, dict[int, int]] = defaultdict(dict)
    for stratum, level, count in counts:
        strata[stratum][level] = count
    cutoffs = {}
    for stratum, levels in strata.items():
        tokens, dismissed = sum(levels.values()), 0
        for level in sorted(levels, reverse=True):
            dismissed += levels[level]
            if 2 ** (-level / _LEVELS_PER_HALVING) <= false_discovery_rate * dismissed / tokens:
                cutoffs[stratum] = level
    return RandomnessScreen(cutoffs)


def secret_spans(text: Column, screen: RandomnessScreen) -> Column:
    """Spans of secrets in a text: array of (start, order, end, kind), by start and then kind.

    Positions are code points, ends exclusive.  Null counts as an empty text.  A random
    token is listed only where no pattern has found a span that overlaps it.
    """
    text = F.coalesce(text, F.lit(""))

    def as_kind(matches: Column, kind: str) -> Column:
        return F.transform(matches, lambda m: F.struct(
            m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("order"), m["end"].alias("end"),
            F.lit(kind).alias("kind")))

    base = F.concat(as_kind(_matches(text, ASSIGN, 2, 6), "assign"), as_kind(_matches(text, ACCESS), "access"),
                    as_kind(_matches(text, HEX), "hex"))
    random = as_kind(F.filter(_candidates(text), screen.passes), "random")
    both = once(base, lambda found: F.concat(found, F.filter(random, lambda r: ~F.exists(
        found, lambda b: (b["start"] < r["end"]) & (r["start"] < b["end"])))))
    return F.array_sort(both)


def listed(spans: Column) -> Column:
    """The spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def redacted(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with each stretch that spans cover replaced by ``mark``; null stays null.

    Finding a place in a long text means reading it from its start, so many spans are handled in groups,
    each on its own stretch of the text.
    """
    def furthest(some: Column) -> Column:
        return F.coalesce(F.array_max(F.transform(some, lambda s: s["end"])), F.lit(0))

    def group(some: Column, begin: Column) -> Column:
        """What a group of spans leaves of the text from ``begin`` to its last span."""
        stretch = F.substring(text, begin + 1, F.greatest(F.get(some, F.size(some) - 1)["start"] - begin, F.lit(0)))

        def cut(here: Column) -> Column:
            first = F.struct(begin.alias("at"), F.array().cast("array<string>").alias("parts"))
            return F.aggregate(some, first, lambda done, span: F.struct(
                F.greatest(done["at"], span["end"]).alias("at"),
                F.concat(done["parts"], F.when(span["start"] >= done["at"], F.array(F.substring(
                    here, done["at"] - begin + 1, span["start"] - done["at"]), F.lit(mark))).otherwise(F.array())).cast("array<string>").alias("parts"),
            ), lambda done: F.array_join(done["parts"], ""))

        return once(stretch, cut)

    def cleaned(spans: Column) -> Column:
        width = F.ceil(F.sqrt(F.size(spans))).cast("int")
        groups = F.transform(F.sequence(F.lit(0), F.ceil(F.size(spans) / width).cast("int") - 1), lambda i: once(F.struct(
            F.slice(spans, i * width + 1, width).alias("some"), furthest(F.slice(spans, F.lit(1), i * width)).alias("begin")),
            lambda g: group(g["some"], g["begin"])))
        return F.concat(F.array_join(groups, ""), F.substring(text, furthest(spans) + 1, F.length(text)))

    return once(spans, lambda s: F.when(F.size(s) > 0, cleaned(s)).otherwise(text))
