"""Connected components of a graph given as pairs, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import written


def _stars(pairs: DataFrame, larger_only: bool) -> DataFrame:
    """Link neighbours of each node to the smallest one: its larger neighbours, or its smaller ones and itself."""
    if larger_only:
        sides = pairs.union(pairs.select("v", "u")).toDF("node", "other")
    else:
        sides = pairs.toDF("node", "other")
    least = sides.groupBy("node").agg(F.min("other").alias("m")).select("node", F.least("node", "m").alias("m"))
    linked = sides.join(least, "node")
    if larger_only:
        linked = linked.where("other > node").select(F.col("other").alias("u"), F.col("m").alias("v"))
    else:
        linked = linked.select(F.col("other").alias("u"), F.col("m").alias("v")).union(least.toDF("u", "v"))
    return linked.where("u > v").distinct()


def connected_components(pairs: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for each node of ``pairs`` that is not its own component.

    ``pairs`` has two columns of one orderable type; order, repeats and loops do not
    matter, and rows with a null are ignored.  Each round replaces the links by as many or
    fewer, so a large component never becomes more than one link per node; rounds grow
    with the logarithm of the longest path.  Links are written to the shared folder between rounds.
    """
    a, b = pairs.columns
    pairs = pairs.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"), F.expr(f"`{a}` IS NULL OR `{b}` IS NULL").alias("n"))
    links, before = written(pairs.where("NOT n AND u > v").select("u", "v").distinct(), "links"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.toDF("node", "component")
        before = state
        links = written(_stars(_stars(links, True), False), "links")
