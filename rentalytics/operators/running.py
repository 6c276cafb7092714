"""Running totals over groups of any size, without sorting a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentalytics.operators.lineage import cut


def running_total(rows: DataFrame, group: str, order: str, value: str, name: str) -> DataFrame:
    """``rows`` with ``name``: the sum of ``value`` up to and including each row of its ``group``, by ``order``.

    ``order`` must be unique within a group. Rows are sorted across the cluster and
    stored. A total then runs within each stored part and goes on in the next from a
    table with one small row for each group and part.
    """
    parts = cut(rows.repartitionByRange(group, order)).withColumn("part_", F.spark_partition_id())
    own = Window.partitionBy(group).orderBy("part_").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.groupBy(group, "part_").agg(F.sum(value).alias("sum_")).withColumn("before_", F.coalesce(F.sum("sum_").over(own), F.lit(0)))
    within = F.sum(value).over(Window.partitionBy(group, "part_").orderBy(order))
    return (parts.withColumn("within_", within).join(before.drop("sum_"), [group, "part_"])
            .withColumn(name, F.col("within_") + F.col("before_")).select(*rows.columns, name))
