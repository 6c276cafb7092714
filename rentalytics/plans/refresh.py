"""Keeping the published daily metrics up to date without building them anew.

The dataset has one folder for each start date. A refresh recomputes the days
that merging touched and replaces their folders; all others stay as they were
published, file by file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentalytics.operators.lineage import cut
from rentalytics.operators.metrics import daily_metrics
from rentalytics.streaming.upsert import current_rentals, touched_days

SCHEMA = ("total_transactions bigint, total_revenue double, avg_transaction_amount double, max_transaction_amount double, "
          "min_transaction_amount double, unique_users bigint, unique_vehicles bigint, rental_date date")


def _write_days(metrics: DataFrame, path: str) -> None:
    (metrics.repartition("rental_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("rental_date").parquet(path))


def publish_daily_metrics(rentals: DataFrame, path: str) -> None:
    """Publish the daily metrics of ``rentals`` as a new dataset at ``path``."""
    _write_days(daily_metrics(rentals), path)


def published_daily_metrics(spark: SparkSession, path: str) -> DataFrame:
    stored = spark.read.schema(SCHEMA).parquet(path)
    return stored.select("rental_date", *[c for c in stored.columns if c != "rental_date"])


def refresh_daily_metrics(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Recompute the days that merging into the rentals table at ``table`` touched; the dataset afterwards.

    ``refreshed`` marks those days. A day that lost all its rentals loses its row.
    Days are few, one row for each date of the calendar. Running it again changes
    nothing.
    """
    days = cut(touched_days(spark, table))
    rentals = current_rentals(spark, table)
    hit = F.to_date("rental_start_time").eqNullSafe(F.col("day"))
    fresh = cut(daily_metrics(rentals.join(F.broadcast(days), hit, "left_semi")))
    _write_days(fresh, path)
    same = F.col("day").eqNullSafe(F.col("rental_date"))
    stored = published_daily_metrics(spark, path)
    emptied = stored.join(F.broadcast(days), same, "left_semi").select("rental_date").exceptAll(fresh.select("rental_date"))
    for (day,) in emptied.collect():
        name = "__HIVE_DEFAULT_PARTITION__" if day is None else day.isoformat()
        stored.drop("rental_date").limit(0).write.mode("overwrite").parquet(f"{path}/rental_date={name}")
    marked = published_daily_metrics(spark, path).join(F.broadcast(days.withColumn("touched", F.lit(True))), same, "left")
    return marked.withColumn("refreshed", F.coalesce("touched", F.lit(False))).drop("day", "touched")
