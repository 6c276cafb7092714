"""Numbering and joining rows, in groups of any size, without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentalytics.operators.lineage import cut

HOT_SHARE = 10_000  # a key is frequent if over one in so many rows has it, so there are fewer frequent keys than that


def told_apart(rows: DataFrame) -> DataFrame:
    """``rows`` with ``copy``, which counts equal rows from 1; their order and partitions don't matter."""
    return rows.groupBy(*rows.columns).count().withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("count").cast("int")))).drop("count")


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with ``pos``, counting from 0 within ``group`` in the given order, and ``size``, the group's rows.

    Rows are sorted across the cluster and stored. Each stored partition then only
    has to know how many rows of a group lie in the partitions before it, so a
    group that fills the table costs one small row for each partition.
    """
    stored = cut(rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order))
    stored = stored.withColumn("part_", F.spark_partition_id()).withColumn("row_", F.monotonically_increasing_id())
    own = Window.partitionBy(group)
    before = F.sum("n").over(own.orderBy("part_").rowsBetween(Window.unboundedPreceding, -1))
    runs = (stored.groupBy(group, "part_").agg(F.min("row_").alias("first_"), F.count("*").alias("n"))
            .select(group, "part_", (F.coalesce(before, F.lit(0)) - F.col("first_")).alias("shift_"), F.sum("n").over(own).alias("size")))
    return stored.join(runs, [group, "part_"]).withColumn("pos", F.col("row_") + F.col("shift_")).drop("part_", "row_", "shift_")


def join_known(rows: DataFrame, known: DataFrame, key: str, row: list[str]) -> DataFrame:
    """``rows`` whose long ``key`` is in ``known``, with what is known of it as the struct ``at``.

    ``known`` has one row for each key, with ``n``, how many rows have it. Frequent
    keys go to every task, and only the others are joined by a shuffle. ``row``
    names columns that tell rows apart.
    """
    total = known.agg(F.sum("n")).first()[0] or 0
    facts = F.struct(*(c for c in known.columns if c not in (key, "n")))
    hot = known.where(F.col("n") > total / HOT_SHARE).select(key, facts.alias("hot"))
    cold = known.where(F.col("n") <= total / HOT_SHARE).select(F.col(key).alias("to"), F.lit(False).alias("found"), facts.alias("cold"))
    # Rows that found a frequent key spread out by a value of their own, and match nothing more.
    spread = rows.join(F.broadcast(hot), key, "left").withColumn("found", F.col("hot").isNotNull()).withColumn(
        "to", F.when(F.col("found"), F.xxhash64(*row)).otherwise(F.col(key)))
    return (spread.join(cold, ["to", "found"], "left").withColumn("at", F.coalesce("hot", "cold"))
            .where("at is not null").select(*rows.columns, "at"))
