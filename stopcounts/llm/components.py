"""Connected components of an edge table, in rounds of joins and sums."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopcounts.llm.storage import staged


def _links_to_least(pairs: DataFrame) -> DataFrame:
    """(node, near) pairs with the least of the node and its neighbours as ``least``."""
    least = pairs.groupBy("node").agg(F.min("near").alias("least"))
    least = least.withColumn("least", F.least("node", "least"))
    return pairs.join(least, "node")


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) of every node with an edge.

    ``edges`` has the columns ``a`` and ``b``.  Large-star and small-star steps
    alternate: each hangs a node's neighbours under the least of them, so that
    the number of rounds grows with the logarithm of the longest chain.  A node
    with very many neighbours is summed before the shuffle, and Spark can split
    it in the join.  The edges of each round are stored.
    """
    def tidy(df):
        return df.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    links, before = staged(tidy(edges), "links"), None
    while True:
        state = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state
        both = links.selectExpr("a AS node", "b AS near").union(links.selectExpr("b AS node", "a AS near"))
        large = tidy(_links_to_least(both).where("near > node").selectExpr("near AS a", "least AS b"))
        down = _links_to_least(large.selectExpr("a AS node", "b AS near"))
        small = down.selectExpr("near AS a", "least AS b").union(down.selectExpr("node AS a", "least AS b"))
        links = staged(tidy(small), "links")
