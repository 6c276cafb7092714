"""Fleet analyses and the jobs that store clean rentals, the vehicle dimension and the wide rentals table.

Each job writes a new folder below the checkpoint folder and returns what it reads back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentalytics.operators import communities, fleet, identity, network, places, sequences
from rentalytics.operators import quality as Q
from rentalytics.operators.lineage import cut
from rentalytics.plans.jobs import replace_table, run_folder
from rentalytics.plans.quality import write_clean_rentals, write_vehicle_snapshot
from rentalytics.sources import tables as T


def _clean(spark: SparkSession, root: str) -> DataFrame:
    return Q.clean_rentals(T.rentals(spark, root)).where(F.col("reject_reason").isNull()).drop("reject_reason")


def vehicle_double_bookings(spark: SparkSession, root: str) -> DataFrame:
    return fleet.double_bookings(_clean(spark, root))


def vehicle_relocations(spark: SparkSession, root: str) -> DataFrame:
    return fleet.relocations(_clean(spark, root))


def user_retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return fleet.retention_cohorts(T.rentals(spark, root))


def location_pagerank_weighted_revenue(spark: SparkSession, root: str) -> DataFrame:
    return network.pagerank(T.rentals(spark, root), weight="total_amount")


def split_clean_rentals(rentals: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Write clean and rejected rentals apart; rows found in the written output per reject reason."""
    spark = rentals.sparkSession
    write_clean_rentals(cut(Q.clean_rentals(rentals)), clean_path, quarantine_path)
    clean = spark.read.parquet(clean_path).select(F.lit(None).cast("string").alias("reject_reason"))
    rejected = spark.read.parquet(quarantine_path).select("reject_reason")
    output = F.when(F.col("reject_reason").isNull(), "clean").otherwise("quarantine")
    return (clean.unionByName(rejected).groupBy("reject_reason").agg(F.count(F.lit(1)).alias("row_count"))
            .select("reject_reason", output.alias("output"), "row_count"))


def clean_rentals_split_job(spark: SparkSession, root: str) -> DataFrame:
    folder = run_folder(spark, "clean-rentals")
    return split_clean_rentals(T.rentals(spark, root), f"{folder}/rentals", f"{folder}/quarantine")


def vehicle_latest_snapshot_merge(spark: SparkSession, root: str) -> DataFrame:
    path = run_folder(spark, "vehicles")
    write_vehicle_snapshot(
        fleet.merge_vehicle_delivery(T.vehicles(spark, root), T.read_table(spark, root, "vehicle_updates")), path)
    return spark.read.parquet(path)


def write_rental_mart(mart: DataFrame, path: str) -> DataFrame:
    """Replace the wide rentals table at ``path``, one folder per month, and read it back."""
    mart.repartition("rental_month", F.xxhash64("rental_id") % 8).write.mode("overwrite").partitionBy(
        "rental_month").parquet(path)
    return mart.sparkSession.read.schema(mart.schema).parquet(path).select(*mart.columns)


def rental_mart_build(spark: SparkSession, root: str) -> DataFrame:
    vehicles = fleet.merge_vehicle_delivery(T.vehicles(spark, root), T.read_table(spark, root, "vehicle_updates"))
    return write_rental_mart(fleet.rental_mart(_clean(spark, root), vehicles, T.locations(spark, root)),
                             run_folder(spark, "rental-mart"))


def _history(spark: SparkSession, root: str) -> DataFrame:
    return fleet.vehicle_history(T.vehicles(spark, root), T.read_table(spark, root, "vehicle_updates"))


def vehicle_history_build(spark: SparkSession, root: str) -> DataFrame:
    return replace_table(_history(spark, root), run_folder(spark, "vehicle-history"))


def rental_vehicle_status(spark: SparkSession, root: str) -> DataFrame:
    return fleet.rental_vehicle_status(_clean(spark, root), _history(spark, root))


def location_vehicles_out(spark: SparkSession, root: str) -> DataFrame:
    return fleet.vehicles_out(_clean(spark, root))


def nearest_locations(spark: SparkSession, root: str) -> DataFrame:
    return places.nearest_locations(T.locations(spark, root))


def user_lifetime_survival(spark: SparkSession, root: str) -> DataFrame:
    return fleet.user_survival(T.rentals(spark, root))


def user_identity_resolution(spark: SparkSession, root: str) -> DataFrame:
    return identity.resolve_identities(T.users(spark, root))


def dashboard_cube_build(spark: SparkSession, root: str) -> DataFrame:
    return replace_table(fleet.rental_totals(rental_mart_build(spark, root)), run_folder(spark, "rental-totals"))


def location_communities(spark: SparkSession, root: str) -> DataFrame:
    return communities.location_communities(T.rentals(spark, root))


def frequent_pickup_sequences(spark: SparkSession, root: str) -> DataFrame:
    return sequences.frequent_pickup_sequences(_clean(spark, root))
