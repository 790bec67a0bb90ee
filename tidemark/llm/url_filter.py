"""URL filter: rules for hosts and paths, found by short hashes of each URL's expressions.

A URL is expanded into expressions, each a suffix of its host with a prefix of its path.  They
are joined to the rules by the first four bytes of their SHA-256 digests, so a large list is
held against many URLs by small keys; the full digest then confirms a match, and the longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPLIT = r"(?s)^.*?://([^/?#]*)([^?#]*)"
#: Up to this size, in bytes, the rules go to every executor; a larger list is joined in ``SALTS`` parts per key.
BROADCAST_BYTES, SALTS = 16 << 20, 16


def host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, A-Z in lower case; else empty."""
    found = F.coalesce(F.regexp_extract(url, _SPLIT, 1), F.lit(""))
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path(url: Column) -> Column:
    """What follows the host up to a question mark or hash; else empty."""
    return F.coalesce(F.regexp_extract(url, _SPLIT, 2), F.lit(""))


def _expressions(of_host: Column, of_path: Column, labels: int, endings: list[tuple[int, str]]) -> Column:
    """Every rule that could fit: host suffixes of at most ``labels`` labels, with path prefixes that end like a rule's."""
    most = F.least(F.size(F.split(of_host, r"\.")), F.lit(labels))
    suffixes = F.transform(F.sequence(F.lit(1), most), lambda n: F.call_function("substring_index", of_host, F.lit("."), -n))
    ends = F.array(*(F.struct(F.lit(n).alias("length"), F.lit(last).alias("last")) for n, last in endings))
    prefixes = F.transform(
        F.filter(ends, lambda e: (F.length(of_path) >= e["length"]) & F.endswith(F.substring(of_path, F.lit(1), e["length"]), e["last"])),
        lambda e: F.substring(of_path, F.lit(1), e["length"]))
    return F.flatten(F.transform(suffixes, lambda s: F.transform(prefixes, lambda p: F.concat(s, p))))


def with_url_verdicts(urls: DataFrame, rules: DataFrame, url: str = "url", otherwise: str = "allow",
                      broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``urls`` with ``host``, ``path``, the ``rule`` that decides (host and path together) and its ``verdict``.

    ``rules`` has the columns ``host``, ``path`` and ``verdict`` (allow or block).  A rule fits its host and
    all subdomains if the URL's path starts with the rule's.  The longest one wins, among
    equally long ones that with the longer host, and among equal rules a block.  Without
    one, ``rule`` is null and the verdict is ``otherwise``.  A null URL, or one without ``://``, has an empty host
    and path.  Every row stays, repeated ones too; earlier columns of the new names are replaced.
    """
    # A path that is neither empty nor starts with a slash fits no URL.
    listed = rules.where("host <> '' AND (path = '' OR startswith(path, '/'))").select(
        F.concat("host", "path").alias("rule"), F.length("host").alias("host_length"), "verdict",
        F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("path_length"), F.right("path", F.lit(1)).alias("last"))
    labels, size = listed.agg(F.max("labels"), F.sum(F.octet_length("rule") + 150)).first()
    if labels is None:
        endings = []
    else:
        # One row for each length of a rule's path and its last character.
        endings = [tuple(r) for r in listed.select("path_length", "last").distinct().collect()]
    names = ("host", "path", "rule", "verdict")
    kept = [c for c in urls.columns if c not in names]
    rows = urls.groupBy(F.struct(*kept).alias("row"), F.col(url).alias("url")).agg(F.count("*").alias("copies")).select(
        "row", "url", "copies", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    if not endings:
        decided = rows.withColumn("best", F.lit(None).cast("struct<rule:string,verdict:string>"))
    else:
        def keyed(df: DataFrame, text: str) -> DataFrame:
            return df.withColumn("digest", F.sha2(F.col(text).cast("binary"), 256)).withColumn("start", F.substring("digest", 1, 8))

        order = F.struct(F.length("rule").alias("length"), "host_length", (F.col("verdict") == "block").alias("blocks"), "rule", "verdict")
        by_start = keyed(listed, "rule").groupBy("start", "digest").agg(F.max(order).alias("rule")).groupBy("start").agg(
            F.collect_list(F.struct("digest", "rule")).alias("rules"))
        asked = keyed(rows.select("*", F.explode_outer(_expressions(F.col("host"), F.col("path"), labels, endings)).alias("expression")), "expression")
        if size <= broadcast_bytes:
            joined = asked.join(F.broadcast(by_start), "start", "left")
        else:
            # The expression of a large site may be in a third of all URLs.
            joined = asked.withColumn("salt", F.pmod(F.xxhash64("row", "url"), F.lit(SALTS))).join(
                by_start.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))), ["start", "salt"], "left")
        confirmed = F.filter("rules", lambda r: r["digest"] == F.col("digest"))
        decided = joined.groupBy("row", "url", "copies", "host", "path").agg(F.max(F.get(confirmed, F.lit(0))["rule"]).alias("best"))
    found = decided.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return found.select("row.*", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))
