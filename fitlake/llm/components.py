"""Connected components of a large graph, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitlake.llm.common import saved


def _stars(links: DataFrame) -> DataFrame:
    """One contraction: every node hangs itself and its neighbours on its smallest neighbour.

    First the larger neighbours of each node move to its smallest neighbour, then the smaller
    ones. Only pairs are kept, no adjacency lists, so a node with very many links is no more
    than a frequent join key, which adaptive execution splits.
    """
    both = links.select(F.stack(F.lit(2), "a", "b", "b", "a").alias("a", "b"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
    larger = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    low = larger.groupBy("a").agg(F.min("b").alias("root"))
    hung = F.stack(F.lit(2), "b", "root", "a", "root").alias("a", "b")
    return larger.join(low, "a").select(hung).filter("a != b").distinct()


def _are_stars(links: DataFrame) -> bool:
    """Whether every node hangs on one other node only, which itself hangs on none."""
    ends = F.stack(F.lit(2), "a", F.lit(1), "b", F.lit(0)).alias("node", "hangs")
    nodes = links.select(ends).groupBy("node").agg(F.sum("hangs").alias("hangs"), F.min("hangs").alias("least"))
    return nodes.agg(F.max((F.col("hangs") > 1) | (F.col("hangs") > F.col("least")))).first()[0] is not True


def components(links: DataFrame) -> DataFrame:
    """node, root: the smallest node reachable from each node of `links` (columns a and b, numbers).

    Nodes without links are absent. The number of rounds grows with the logarithm of the
    longest chain; links that already form stars need none.
    """
    pairs = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct())
    while not _are_stars(pairs):
        pairs = saved(_stars(pairs))
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).union(pairs.select("b", "b").distinct())
