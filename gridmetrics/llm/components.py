"""Connected components of a large graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmetrics.sources.store import stored


def _smallest(pairs: DataFrame) -> DataFrame:
    """Per node u, its smallest neighbour or itself."""
    return pairs.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every node of links (a, b): component is the smallest id reachable.

    Alternates two steps until the links stop changing: every node sends its
    larger neighbours to its smallest one, then its smaller neighbours.  Each
    component ends as a star around its smallest node, after a number of steps
    that grows with the logarithm of its size.  A node with very many links is
    reduced by a partial minimum and a join that can be split, never gathered.
    """
    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct())
        before = state
        both = edges.union(edges.select("v", "u"))
        large = both.join(_smallest(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        nearest = _smallest(large)
        small = large.join(nearest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stored(small.union(nearest.select("u", "m")).distinct(), "links")
