"""Connected components of a large graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchback.session import checkpoint_root


def components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from each node: columns ``node`` and ``component``.

    ``edges`` has two columns ``a`` and ``b`` of one orderable type, in any direction.  Rounds of
    large-star and small-star steps hang every node under its smallest known neighbour until
    nothing changes; the number of rounds grows with the logarithm of the longest chain.  Each
    step is an aggregate and a join, so no task holds the neighbours of a node.
    """
    checkpoint_root(edges.sparkSession)
    low, high = F.least("a", "b"), F.greatest("a", "b")
    links = edges.filter("a <> b").select(high.alias("a"), low.alias("b")).distinct().checkpoint()
    before = None
    while True:
        # Large star: every larger neighbour of a node moves to the node's smallest neighbour.
        both = links.union(links.select(F.col("b"), F.col("a")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
        large = (both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")))
        large = large.distinct()
        # Small star: the smaller neighbours of a node, and the node, move to the smallest of them.
        least = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).filter("a <> b")
        links = small.union(least.select("a", F.col("root").alias("b"))).distinct().checkpoint()
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select(F.col("b"), F.col("b")).distinct())
