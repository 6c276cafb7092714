"""Metric tables and reports as runnable (spark, root) functions.

``root`` is a folder holding the raw tables as ``<name>.parquet``. Each
function reads only the tables it needs; Catalyst prunes the columns the plan
never touches and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentalytics.operators import metrics as M
from rentalytics.operators import profiling as P
from rentalytics.operators import reports as R
from rentalytics.plans.jobs import run_folder
from rentalytics.sources import tables as T


def location_metrics(spark: SparkSession, root: str) -> DataFrame:
    return M.location_metrics(T.rentals(spark, root), T.locations(spark, root))


def vehicle_type_metrics(spark: SparkSession, root: str) -> DataFrame:
    return M.vehicle_type_metrics(T.rentals(spark, root), T.vehicles(spark, root))


def brand_metrics(spark: SparkSession, root: str) -> DataFrame:
    return M.brand_metrics(T.rentals(spark, root), T.vehicles(spark, root))


def daily_metrics(spark: SparkSession, root: str) -> DataFrame:
    return M.daily_metrics(T.rentals(spark, root))


def user_metrics(spark: SparkSession, root: str) -> DataFrame:
    return M.user_metrics(T.rentals(spark, root), T.users(spark, root))


def hourly_metrics(spark: SparkSession, root: str) -> DataFrame:
    return M.hourly_metrics(T.rentals(spark, root))


def day_of_week_metrics(spark: SparkSession, root: str) -> DataFrame:
    return M.day_of_week_metrics(T.rentals(spark, root))


def top_revenue_locations(spark: SparkSession, root: str) -> DataFrame:
    return R.top_revenue_locations(location_metrics(spark, root))


def most_rented_vehicle_types(spark: SparkSession, root: str) -> DataFrame:
    return R.most_rented_vehicle_types(vehicle_type_metrics(spark, root))


def top_spending_users(spark: SparkSession, root: str) -> DataFrame:
    return R.top_spending_users(user_metrics(spark, root))


def daily_trends(spark: SparkSession, root: str) -> DataFrame:
    return R.daily_trends(daily_metrics(spark, root))


def hourly_patterns(spark: SparkSession, root: str) -> DataFrame:
    return R.hourly_patterns(hourly_metrics(spark, root))


def day_of_week_patterns(spark: SparkSession, root: str) -> DataFrame:
    return R.day_of_week_patterns(day_of_week_metrics(spark, root))


def brand_performance(spark: SparkSession, root: str) -> DataFrame:
    return R.brand_performance(brand_metrics(spark, root))


def city_performance(spark: SparkSession, root: str) -> DataFrame:
    return R.city_performance(location_metrics(spark, root))


def table_shapes(spark: SparkSession, root: str) -> DataFrame:
    return P.table_shapes(T.raw_tables(spark, root))


def table_preview(spark: SparkSession, root: str) -> DataFrame:
    return P.table_preview(T.rentals(spark, root))


def missing_values(spark: SparkSession, root: str) -> DataFrame:
    return P.missing_values(T.raw_tables(spark, root))


def exploration_profile(spark: SparkSession, root: str) -> DataFrame:
    """Profile of every column, after storing the table behind each exploration chart."""
    tables = T.raw_tables(spark, root)
    write_charts(tables, run_folder(spark, "charts"))
    return P.exploration_profile(tables)


def write_charts(tables: dict[str, DataFrame], folder: str) -> None:
    """Write each exploration chart's table to ``folder/<chart>``, replacing an earlier one."""
    for name, chart in P.exploration_charts(tables).items():
        chart.write.mode("overwrite").parquet(f"{folder}/{name}")


def fleet_by_type(spark: SparkSession, root: str) -> DataFrame:
    return P.fleet_by_type(T.vehicles(spark, root))


def fleet_top_brands(spark: SparkSession, root: str) -> DataFrame:
    return P.fleet_top_brands(T.vehicles(spark, root))


def user_activity_split(spark: SparkSession, root: str) -> DataFrame:
    return P.user_activity_split(T.users(spark, root))


def signups_by_month(spark: SparkSession, root: str) -> DataFrame:
    return P.signups_by_month(T.users(spark, root))


def locations_by_state(spark: SparkSession, root: str) -> DataFrame:
    return P.locations_by_state(T.locations(spark, root))


def top_cities_by_locations(spark: SparkSession, root: str) -> DataFrame:
    return P.top_cities_by_locations(T.locations(spark, root))


def rental_summary_stats(spark: SparkSession, root: str) -> DataFrame:
    return P.rental_summary_stats(T.rentals(spark, root))


def rentals_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    return P.rentals_by_weekday(T.rentals(spark, root))


def rentals_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return P.rentals_by_hour(T.rentals(spark, root))


def amount_histogram(spark: SparkSession, root: str) -> DataFrame:
    return P.amount_histogram(T.rentals(spark, root))


def amount_density(spark: SparkSession, root: str) -> DataFrame:
    return P.amount_density(T.rentals(spark, root))


def duration_amount_relation(spark: SparkSession, root: str) -> DataFrame:
    return P.duration_amount_relation(T.rentals(spark, root))


def avg_amount_by_vehicle_type(spark: SparkSession, root: str) -> DataFrame:
    return P.avg_amount_by_vehicle_type(T.rentals(spark, root), T.vehicles(spark, root))


def top_pickup_locations(spark: SparkSession, root: str) -> DataFrame:
    return P.top_pickup_locations(T.rentals(spark, root), T.locations(spark, root))


def top_users_by_rentals(spark: SparkSession, root: str) -> DataFrame:
    return P.top_users_by_rentals(T.rentals(spark, root), T.users(spark, root))


def grouped_amount_stats(spark: SparkSession, root: str) -> DataFrame:
    return P.grouped_amount_stats(T.rentals(spark, root))
