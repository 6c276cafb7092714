"""Groups of locations that exchange most of their vehicles among themselves.

Locations move between groups as long as that raises modularity: the share of
all exchanged vehicles that stay inside groups, less the share expected if
vehicles moved at random. Groups then become the nodes of a smaller network and
move in turn (the Louvain method). Half of the nodes, chosen by a hash, move at
a time, as neighbours that all move at once can swap places forever.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentalytics.operators.lineage import store

# A level ends after this many turns in a row that raise modularity by less than the given share.
IDLE_TURNS = 2
LEAST_GAIN = 0.01


def _move_half(nodes: DataFrame, links: DataFrame, total: int, turn: int, half: int) -> DataFrame:
    """``nodes`` after those of one half joined the neighbouring group that raises modularity most."""
    groups = nodes.groupBy("grp").agg(F.sum("strength").alias("group_strength"))
    towards = links.where("a <> b").join(nodes.select(F.col("node").alias("b"), "grp"), "b").select("a", "grp", "weight")
    own = nodes.select(F.col("node").alias("a"), "grp", F.lit(0).cast("bigint").alias("weight"))
    choices = towards.unionByName(own).groupBy("a", "grp").agg(F.sum("weight").alias("shared")).join(groups, "grp")
    stays = F.col("grp") == F.col("own")
    others = F.col("group_strength") - F.when(stays, F.col("strength")).otherwise(0)
    gain = F.col("shared") - F.col("strength") * (others / F.lit(total))
    current = nodes.select(F.col("node").alias("a"), F.col("grp").alias("own"), "strength")
    best = choices.join(current, "a").groupBy("a", "own", "strength").agg(
        F.max(F.struct(gain.alias("gain"), stays.alias("stays"), (-F.col("grp")).alias("grp"))).alias("best"))
    moves = F.pmod(F.xxhash64("a", F.lit(turn)), F.lit(2)) == half
    return best.select(F.col("a").alias("node"), F.when(moves, -F.col("best.grp")).otherwise(F.col("own")).alias("grp"), "strength")


def _merge(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """The network whose nodes are the groups; links inside a group become a link to itself."""
    return (links.join(nodes.select(F.col("node").alias("a"), F.col("grp").alias("ga")), "a")
            .join(nodes.select(F.col("node").alias("b"), F.col("grp").alias("gb")), "b")
            .groupBy(F.col("ga").alias("a"), F.col("gb").alias("b")).agg(F.sum("weight").alias("weight")))


def _modularity(merged: DataFrame, total: int) -> float:
    per_group = merged.groupBy("a").agg(F.sum(F.when(F.col("a") == F.col("b"), F.col("weight")).otherwise(0)).alias("inside"),
                                        F.sum("weight").alias("strength"))
    return per_group.agg(F.sum(F.col("inside") / total - F.pow(F.col("strength") / total, 2))).first()[0]


def location_communities(rentals: DataFrame) -> DataFrame:
    """``location_id, community_id``: each location with the smallest location of its group.

    Rentals shrink to one row per pair of locations first. Round trips don't count;
    a location that exchanges no vehicle is a group of its own. Nothing depends on
    row order, so reruns agree.
    """
    pairs = store(rentals.groupBy("pickup_location", "dropoff_location").agg(F.count(F.lit(1)).alias("weight")))
    ends = F.explode(F.array("pickup_location", "dropoff_location")).alias("location_id")
    members = pairs.select(ends).where("location_id is not null").distinct().withColumn("grp", F.col("location_id"))
    one_way = pairs.where("pickup_location <> dropoff_location").toDF("a", "b", "weight")
    links = store(one_way.union(one_way.select("b", "a", "weight")).groupBy("a", "b").agg(F.sum("weight").alias("weight")))
    total = links.agg(F.sum("weight")).first()[0]
    turn, level_start = 0, _modularity(links, total) if total else None
    while total:
        nodes = links.groupBy(F.col("a").alias("node")).agg(F.sum("weight").alias("strength")).withColumn("grp", F.col("node"))
        best, best_nodes, best_links, idle = level_start, None, None, 0
        while idle < IDLE_TURNS:
            for half in (0, 1):
                nodes = _move_half(nodes, links, total, turn, half)
            nodes, turn = store(nodes), turn + 1
            merged = store(_merge(links, nodes))
            now = _modularity(merged, total)
            idle = 0 if now - best >= LEAST_GAIN * abs(best) else idle + 1
            if now > best + 1e-12:
                best, best_nodes, best_links = now, nodes, merged
        if best_nodes is None:
            break
        moved = best_nodes.select(F.col("node").alias("grp"), F.col("grp").alias("to"))
        members = store(members.join(moved, "grp", "left").select("location_id", F.coalesce("to", "grp").alias("grp")))
        links, level_start = best_links, best
    smallest = members.groupBy("grp").agg(F.min("location_id").alias("community_id"))
    return members.join(smallest, "grp").select("location_id", "community_id")
