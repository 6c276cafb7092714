"""Reports over the published metric tables.

Every report orders with an explicit tie-break and states where nulls go, so
a top-k is repeatable. ``orderBy(...).limit(k)`` plans as a
``TakeOrderedAndProject``: each partition keeps its own k best rows and only
those reach the final merge, so no full sort of the input happens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentalytics.functions.expressions import WEEKDAYS


def top_revenue_locations(location_metrics: DataFrame, k: int = 10) -> DataFrame:
    """The k locations with the highest combined pickup and dropoff revenue."""
    return (location_metrics
            .select("location_id", "location_name", "city", "state", "total_revenue")
            .orderBy(F.col("total_revenue").desc_nulls_last(), F.col("location_id").asc_nulls_last(),
                     F.col("location_name").asc_nulls_last())
            .limit(k))


def most_rented_vehicle_types(vehicle_type_metrics: DataFrame) -> DataFrame:
    """Every rented vehicle type, most rentals first."""
    return (vehicle_type_metrics
            .select("vehicle_type", "total_rentals", "total_revenue", "avg_rental_amount",
                    "avg_rental_duration_hours")
            .orderBy(F.col("total_rentals").desc_nulls_last(), F.col("vehicle_type").asc_nulls_last()))


def top_spending_users(user_metrics: DataFrame, k: int = 20) -> DataFrame:
    """The k highest-spending users among those already tiered 'Top Spender'."""
    return (user_metrics.where(F.col("spending_category") == "Top Spender")
            .select("user_id", "first_name", "last_name", "total_spent", "total_rentals",
                    "avg_rental_amount", "spending_category", "email")
            .orderBy(F.col("total_spent").desc_nulls_last(), F.col("user_id").asc_nulls_last(),
                     F.col("email").asc_nulls_last())
            .limit(k)
            .drop("email"))


def daily_trends(daily_metrics: DataFrame) -> DataFrame:
    """Per start date: transactions, revenue, mean amount and users, by date, null last."""
    return (daily_metrics
            .select("rental_date", "total_transactions", "total_revenue", "avg_transaction_amount",
                    "unique_users")
            .orderBy(F.col("rental_date").asc_nulls_last()))


def hourly_patterns(hourly_metrics: DataFrame) -> DataFrame:
    """The hourly metric table in hour order, null hour last."""
    return (hourly_metrics
            .select("hour_of_day", "total_transactions", "total_revenue", "avg_transaction_amount")
            .orderBy(F.col("hour_of_day").asc_nulls_last()))


def day_of_week_patterns(day_of_week_metrics: DataFrame) -> DataFrame:
    """The weekday metric table in calendar order from Monday, with its day number."""
    number = F.array_position(F.array(*[F.lit(d) for d in WEEKDAYS]), F.col("day_of_week")).cast("int")
    return (day_of_week_metrics
            .select("day_of_week", F.when(number > 0, number).alias("day_number"),
                    "total_transactions", "total_revenue", "avg_transaction_amount")
            .orderBy(F.col("day_number").asc_nulls_last()))


def brand_performance(brand_metrics: DataFrame, k: int = 15) -> DataFrame:
    """The k brands with the highest rental revenue."""
    return (brand_metrics
            .select("brand", "total_rentals", "total_revenue", "avg_rental_amount", "unique_vehicles")
            .orderBy(F.col("total_revenue").desc_nulls_last(), F.col("brand").asc_nulls_last())
            .limit(k))


def city_performance(location_metrics: DataFrame, k: int = 15) -> DataFrame:
    """The k (city, state) pairs with the highest location revenue.

    The mean amount is the plain mean of the locations' rounded means, neither
    weighted nor rounded. Sums are exact decimals, so the result does not
    depend on the order in which rows meet.
    """
    rev = F.col("total_revenue").cast("decimal(28,2)")
    avg = F.col("avg_transaction_amount").cast("decimal(18,2)")
    agg = location_metrics.groupBy("city", "state").agg(
        F.count(F.lit(1)).alias("num_locations"),
        F.sum("total_transactions").alias("total_transactions"),
        F.sum(rev).alias("_rev"),
        F.sum(avg).alias("_avg_sum"),
        F.count(avg).alias("_avg_n"),
    )
    return (agg.select(
        "city", "state", "num_locations",
        F.col("total_transactions").cast("bigint").alias("total_transactions"),
        F.col("_rev").cast("double").alias("total_revenue"),
        F.when(F.col("_avg_n") > 0,
               (F.col("_avg_sum").cast("decimal(38,2)") / F.col("_avg_n").cast("decimal(38,0)")).cast("double"))
        .alias("avg_transaction_amount"))
        .orderBy(F.col("total_revenue").desc_nulls_last(), F.col("city").asc_nulls_last(),
                 F.col("state").asc_nulls_last())
        .limit(k))
