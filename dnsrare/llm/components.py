"""Connected components of a graph given as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnsrare.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for all nodes of edges (a, b); a component is named by its smallest node.

    Every step links the neighbours of a node to the smallest of them, first
    those above the node, then those below, until only stars are left.  The
    number of steps grows with the logarithm of the longest path.  Only sums
    reach the driver; each step is kept in the checkpoint folder.
    """
    links = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = materialize(links), None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        above = both.filter("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = above.groupBy("a").agg(F.min("b").alias("low"))
        below = above.join(low, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        links = materialize(below.filter("a <> b").distinct())
        now = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = now
