"""PageRank of the location network, where every rental is an edge from pickup to dropoff.

The edge list is first collapsed to weighted (src, dst) pairs, whose number
is bounded by the square of the number of locations however many rentals
there are.

Rank mass of nodes without out-edges is spread evenly, like the reset. With
both spread evenly, PageRank is proportional to the solution ``y`` of
``y = (0.15 / N) + 0.85 P^T y`` in which that mass is simply dropped. Each
step is then one join of the transition table with the previous values and one
aggregation by destination; nodes no edge reaches hold ``0.15 / N`` and need
no row. Ranks are ``y`` divided by its sum.

Round trips are solved directly. A location that keeps a share ``s`` of its
rentals has ``y = z / (1 - 0.85 s)``, where ``z`` is what others send it, and the
steps run on ``z`` alone. Otherwise a location with little but round trips would
hold up the whole network, as its own mass then shrinks by only 0.85 a step.

The transition table is hash-partitioned by source once, into one partition
per ``edges_per_partition`` edges, and each step's aggregation partitions
``z`` the same way, so a step's join needs no exchange and the step is a
single shuffle of partial sums. Every ``block`` steps ``z`` is stored, cutting
the plan that grows with each step, and the change over the block bounds the
remaining error: the step map contracts by at least 0.85 in L1, so
``|z - z*|_1 <= |change over a block|_1 / (1 - 0.85^block)``. Iteration stops
once that bound is under ``tol`` times the smallest possible entry,
``0.15 / N``, which bounds every node's relative error.

Locations that exchange vehicles almost only among themselves still settle
slowly, but evenly: each block then changes ``z`` by the same fraction of the
change before. After every second block the rest of that geometric series is
added at once. The error bound holds from any starting point, so this affects
the number of steps and not the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentalytics.operators.lineage import cut, store

RESET = 0.15


def _pairs(rentals: DataFrame, weight: str | None) -> DataFrame:
    """Weight per pickup and dropoff, unknown ends included; null if no rental of the pair has a valid weight."""
    valid = (F.col(weight) > 0) & (F.col(weight) < float("inf")) if weight else None
    return rentals.groupBy(F.col("pickup_location").alias("src"), F.col("dropoff_location").alias("dst")).agg(
        (F.sum(F.when(valid, F.col(weight))) if weight else F.count(F.lit(1))).alias("w"))


def pagerank(rentals: DataFrame, weight: str | None = None, tol: float = 1e-7, max_steps: int = 2000, block: int = 5,
             edges_per_partition: int = 2_000_000) -> DataFrame:
    """``location_id, rank``: PageRank with reset 0.15 over the rental network; ranks sum to 1.

    An edge weighs its number of rentals, or the sum of their positive finite values
    in column ``weight``.
    """
    pairs = store(_pairs(rentals, weight))
    edges = pairs.where("src is not null and dst is not null and w is not null")
    nodes = store(pairs.select(F.explode(F.array("src", "dst")).alias("id")).where("id is not null").distinct())
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("id").alias("location_id"), F.lit(0.0).alias("rank"))
    # What a location sends on, and what it holds per unit received, both with its round trips solved.
    kept = F.sum(F.when(F.col("src") == F.col("dst"), F.col("w")).otherwise(0))
    out = store(edges.groupBy("src").agg(F.sum("w").alias("all"), (F.sum("w") - (1 - RESET) * kept).alias("open")))
    parts = max(1, -(-edges.count() // edges_per_partition))
    transition = cut(edges.where("src <> dst").join(out, "src").select("src", "dst", (F.col("w") / F.col("open")).alias("p"))
                     .repartition(parts, "src"))
    base = RESET / n

    def step(z: DataFrame) -> DataFrame:
        flow = transition.join(z.withColumnRenamed("id", "src"), "src", "left")
        return flow.repartition(parts, "dst").groupBy(F.col("dst").alias("id")).agg(
            (F.lit(base) + F.lit(1 - RESET) * F.sum(F.col("p") * F.coalesce(F.col("z"), F.lit(base)))).alias("z"))

    start = nodes.select("id", F.lit(base).alias("z"), F.lit(None).cast("double").alias("before"))
    done = 0
    while done < max_steps:
        z = start.select("id", "z")
        for _ in range(block):
            z = step(z)
        reached = F.coalesce(z["z"], F.lit(base))
        now = store(start.join(z, "id", "left").select(
            "id", reached.alias("z"), (reached - start["z"]).alias("change"), "before"))
        change, along, before = now.agg(F.sum(F.abs("change")), F.sum(F.col("change") * F.col("before")),
                                        F.sum(F.col("before") * F.col("before"))).first()
        done += block
        if change / (1 - (1 - RESET) ** block) <= tol * base:
            break
        fraction = along / before if before else 0
        if 0 < fraction < 0.9:
            rest = F.col("change") * (fraction / (1 - fraction))
            start = now.select("id", (F.col("z") + rest).alias("z"), F.lit(None).cast("double").alias("before"))
        else:
            start = now.select("id", "z", F.col("change").alias("before"))
    else:
        raise RuntimeError(f"ranks have not converged after {max_steps} steps")
    held = F.col("z") * F.coalesce(F.col("all") / F.col("open"), F.lit(1.0))
    full = store(now.join(out.withColumnRenamed("src", "id"), "id", "left").select("id", held.alias("y")))
    total = full.agg(F.sum("y")).first()[0]
    return full.select(F.col("id").alias("location_id"), (F.col("y") / F.lit(total)).alias("rank"))
