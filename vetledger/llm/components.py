"""Connected components of a large graph of links, without gathering any component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links (a, b)``: the smallest node that it reaches.

    Rounds of star contraction: each node ties its larger neighbours to its
    smallest one, then its smaller neighbours too. A round needs only the
    minimum of each neighbourhood, so a node with very many links costs a
    partial aggregate and a join. The number of rounds grows with the logarithm
    of the longest path. An empty table of links gives an empty result.
    """
    edges = cut_lineage(_down(links).distinct(), "links")
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = _down(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        after = cut_lineage(_down(small.union(least.select("a", "m"))).distinct(), "links")
        if _stars(after):
            return after.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                after.select("b", "b").distinct())
        edges = after


def _down(links: DataFrame) -> DataFrame:
    """Links from the larger to the smaller node, without loops."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))


def _stars(edges: DataFrame) -> bool:
    """Does every node hang on one centre only, and no centre on another node?"""
    centres = edges.select(F.col("b").alias("a")).distinct()
    hangs_twice = edges.groupBy("a").count().where("count > 1").select("a")
    return edges.join(centres, "a", "left_semi").select("a").union(hangs_twice).isEmpty()
