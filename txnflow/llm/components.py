"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from txnflow.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links(a, b)`` with the smallest node that it reaches.

    Returns ``(node, component)``.  Each pass hangs a node's larger neighbours, then its
    smaller ones, onto the smallest node around it; the passes needed grow with the logarithm
    of the longest chain.  Repeated links and links of a node to itself have no effect.
    """

    def larger_to_least(edges: DataFrame) -> DataFrame:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
        return (both.where("b > a").join(least, "a")
                .select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b").distinct())

    def smaller_to_least(edges: DataFrame) -> DataFrame:
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        hung = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        return hung.unionByName(least.select("a", F.col("least").alias("b"))).where("a <> b").distinct()

    def digest(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a <> b").distinct(), "links")
    before = digest(edges)
    while before[0]:
        edges = stored(smaller_to_least(larger_to_least(edges)), "links")
        after = digest(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
