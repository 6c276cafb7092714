"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentalytics.operators.lineage import cut


def _towards_least(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of each node to the least of them and the node itself."""
    least = edges.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    joined = edges.join(least, "a")
    if larger_only:
        return joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return joined.select(F.explode(F.array(F.struct("b", "m"), F.struct(F.col("a").alias("b"), "m"))).alias("e")) \
                 .select(F.col("e.b").alias("a"), F.col("e.m").alias("b"))


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node in the links ``(a, b)``; the root is the component's least node.

    Two steps alternate until the links stop changing: each node links its larger
    neighbours to its least one, then its smaller neighbours. The number of
    repetitions grows with the logarithm of the longest path. Links are
    checkpointed after each, and a node with very many links costs no more than
    its links do: they are joined with its least neighbour, never gathered.
    """
    def state(df):
        return df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()

    edges = cut(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = state(edges)
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _towards_least(both, True).where("a <> b").distinct()
        edges = cut(_towards_least(large, False).where("a <> b").distinct())
        after = state(edges)
        if after == before:
            break
        before = after
    roots = edges.groupBy("a").agg(F.min("b").alias("root")).withColumnRenamed("a", "node")
    return roots.union(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
