"""The seven metric tables built from the rental fact table.

Each function takes raw DataFrames and returns the metric table with the
published column names and types. Counts count non-null ``rental_id``;
revenues are exact decimal sums returned as doubles; means are exact and
rounded half up to 2 places; durations are whole seconds / 3600 rounded to
2 places per rental. Dimension joins are inner joins, so unknown ids drop out
and a dimension key listed twice yields two rows, as documented per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentalytics.functions.expressions import (
    WEEKDAYS,
    duration_centihours,
    rounded_mean,
    sum_units,
    units,
    units_to_double,
    weekday_name,
    weekday_number,
)
from rentalytics.operators.ranking import with_percent_rank

# Spending tiers by rounded spending percentile: (lower bound, label), first match wins.
SPENDING_TIERS = [
    (90, "Top Spender"),
    (75, "High Spender"),
    (50, "Medium Spender"),
    (25, "Low Spender"),
]
DEFAULT_TIER = "Occasional Spender"


def _amount_partials(prefix: str = "") -> list:
    """Partial aggregates of ``total_amount`` that can be re-summed after a join."""
    return [
        F.count("rental_id").alias(f"{prefix}n"),
        sum_units("total_amount").alias(f"{prefix}amt_units"),
        F.count("total_amount").alias(f"{prefix}amt_n"),
        F.max("total_amount").alias(f"{prefix}amt_max"),
        F.min("total_amount").alias(f"{prefix}amt_min"),
    ]


def location_metrics(rentals: DataFrame, locations: DataFrame) -> DataFrame:
    """Per location: pickups, dropoffs, revenue per side, pickup amount statistics, vehicles.

    The pickup and dropoff sides are aggregated separately and matched as a
    full outer join would match them: combined totals are null when a side is
    missing. The amount statistics cover pickups only. ``total_unique_vehicles``
    adds the two distinct counts, so a vehicle seen at both sides counts twice.

    Both sides come from one scan of the rentals: each rental is stacked into a
    pickup row and a dropoff row, aggregated per (side, location) with partial
    aggregation before the shuffle, and the two side rows of a location are
    folded into one row in an aggregation over at most two rows per location.
    """
    sides = (rentals
             .select(F.explode(F.array(
                         F.struct(F.lit("P").alias("side"), F.col("pickup_location").alias("location_id")),
                         F.struct(F.lit("D").alias("side"), F.col("dropoff_location").alias("location_id")))
                     ).alias("_s"),
                     "rental_id", "total_amount", "vehicle_id")
             .select("_s.side", "_s.location_id", "rental_id", "total_amount", "vehicle_id")
             .where(F.col("location_id").isNotNull())
             .groupBy("side", "location_id")
             .agg(F.count("rental_id").alias("_n"),
                  sum_units("total_amount").alias("_units"),
                  F.count("total_amount").alias("_amt_n"),
                  F.max("total_amount").alias("_max"),
                  F.min("total_amount").alias("_min"),
                  F.count_distinct("vehicle_id").alias("_vehicles")))

    def side(name: str, column: str):
        return F.max(F.when(F.col("side") == name, F.col(column)))

    per_location = sides.groupBy("location_id").agg(
        side("P", "_n").alias("total_pickups"),
        side("P", "_units").alias("_pick_units"),
        side("P", "_amt_n").alias("_pick_n"),
        side("P", "_max").alias("max_transaction_amount"),
        side("P", "_min").alias("min_transaction_amount"),
        side("P", "_vehicles").alias("unique_vehicles_picked_up"),
        side("D", "_n").alias("total_dropoffs"),
        side("D", "_units").alias("_drop_units"),
        side("D", "_vehicles").alias("unique_vehicles_dropped_off"))
    loc = locations.select("location_id", "location_name", "city", "state")
    joined = per_location.join(loc, "location_id", "inner")
    pickup_revenue = units_to_double(F.col("_pick_units"))
    dropoff_revenue = units_to_double(F.col("_drop_units"))
    return joined.select(
        "location_id", "location_name", "city", "state",
        "total_pickups", "total_dropoffs",
        (F.col("total_pickups") + F.col("total_dropoffs")).alias("total_transactions"),
        pickup_revenue.alias("pickup_revenue"),
        dropoff_revenue.alias("dropoff_revenue"),
        units_to_double(F.col("_pick_units") + F.col("_drop_units")).alias("total_revenue"),
        rounded_mean(F.col("_pick_units"), F.col("_pick_n")).alias("avg_transaction_amount"),
        "max_transaction_amount", "min_transaction_amount",
        "unique_vehicles_picked_up", "unique_vehicles_dropped_off",
        (F.col("unique_vehicles_picked_up") + F.col("unique_vehicles_dropped_off")).alias("total_unique_vehicles"),
    )


def per_vehicle_partials(rentals: DataFrame) -> DataFrame:
    """Rentals pre-aggregated per ``vehicle_id`` into re-summable partials.

    Joining these partials to the vehicles table gives the same totals as
    joining every rental, because each rental pairs with every vehicles row of
    its id either way; but the join then moves one row per vehicle instead of
    one per rental, and a popular vehicle no longer skews it.
    """
    hours = duration_centihours("rental_start_time", "rental_end_time")
    return (rentals.where(F.col("vehicle_id").isNotNull())
            .withColumn("_ch", hours)
            .groupBy("vehicle_id")
            .agg(*_amount_partials(),
                 F.sum("_ch").alias("h_sum"),
                 F.count("_ch").alias("h_n"),
                 F.max("_ch").alias("h_max"),
                 F.min("_ch").alias("h_min")))


def vehicle_type_metrics(rentals: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Per vehicle type as written: rentals, revenue, amount and duration statistics, vehicles."""
    return vehicle_type_totals(per_vehicle_partials(rentals), vehicles)


def vehicle_type_totals(per_vehicle: DataFrame, vehicles: DataFrame) -> DataFrame:
    """The vehicle type metrics from the partials of each vehicle."""
    parts = per_vehicle.join(vehicles.select("vehicle_id", "vehicle_type"), "vehicle_id")
    agg = parts.groupBy("vehicle_type").agg(
        F.sum("n").alias("total_rentals"),
        F.sum("amt_units").alias("_u"),
        F.sum("amt_n").alias("_an"),
        F.max("amt_max").alias("max_rental_amount"),
        F.min("amt_min").alias("min_rental_amount"),
        F.sum("h_sum").alias("_h"),
        F.sum("h_n").alias("_hn"),
        F.max("h_max").alias("_hmax"),
        F.min("h_min").alias("_hmin"),
        F.count_distinct("vehicle_id").alias("unique_vehicles"),
    )
    return agg.select(
        "vehicle_type",
        F.col("total_rentals").cast("bigint").alias("total_rentals"),
        units_to_double(F.col("_u")).alias("total_revenue"),
        rounded_mean(F.col("_u"), F.col("_an")).alias("avg_rental_amount"),
        "max_rental_amount", "min_rental_amount",
        rounded_mean(F.col("_h"), F.col("_hn")).alias("avg_rental_duration_hours"),
        (F.col("_hmax") / 100).cast("double").alias("max_rental_duration_hours"),
        (F.col("_hmin") / 100).cast("double").alias("min_rental_duration_hours"),
        "unique_vehicles",
    )


def brand_metrics(rentals: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Per brand as written: rentals, revenue, mean amount, distinct vehicles."""
    return brand_totals(per_vehicle_partials(rentals), vehicles)


def brand_totals(per_vehicle: DataFrame, vehicles: DataFrame) -> DataFrame:
    """The brand metrics from the partials of each vehicle."""
    parts = per_vehicle.join(vehicles.select("vehicle_id", "brand"), "vehicle_id")
    agg = parts.groupBy("brand").agg(
        F.sum("n").alias("total_rentals"),
        F.sum("amt_units").alias("_u"),
        F.sum("amt_n").alias("_an"),
        F.count_distinct("vehicle_id").alias("unique_vehicles"),
    )
    return agg.select(
        "brand",
        F.col("total_rentals").cast("bigint").alias("total_rentals"),
        units_to_double(F.col("_u")).alias("total_revenue"),
        rounded_mean(F.col("_u"), F.col("_an")).alias("avg_rental_amount"),
        "unique_vehicles",
    )


def daily_metrics(rentals: DataFrame) -> DataFrame:
    """Per wall-clock start date: transactions, revenue, amount statistics, users, vehicles.

    No join: rentals with unknown users, vehicles or locations count. A null
    start forms one row with a null date. Sorted by date.
    """
    agg = (rentals.groupBy(F.to_date("rental_start_time").alias("rental_date"))
           .agg(F.count("rental_id").alias("total_transactions"),
                sum_units("total_amount").alias("_u"),
                F.count("total_amount").alias("_n"),
                F.max("total_amount").alias("max_transaction_amount"),
                F.min("total_amount").alias("min_transaction_amount"),
                F.count_distinct("user_id").alias("unique_users"),
                F.count_distinct("vehicle_id").alias("unique_vehicles")))
    return agg.select(
        "rental_date", "total_transactions",
        units_to_double(F.col("_u")).alias("total_revenue"),
        rounded_mean(F.col("_u"), F.col("_n")).alias("avg_transaction_amount"),
        "max_transaction_amount", "min_transaction_amount", "unique_users", "unique_vehicles",
    ).orderBy(F.col("rental_date").asc_nulls_first())


def spending_category(percentile: str = "spending_percentile"):
    """The spending tier of a rounded percentile; the first bound it reaches wins."""
    expr = None
    for bound, label in SPENDING_TIERS:
        cond = F.col(percentile) >= bound
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(DEFAULT_TIER)


def user_totals(rentals: DataFrame) -> DataFrame:
    """Per ``user_id``: rentals, exact spend, amount and duration statistics, vehicles."""
    hours = duration_centihours("rental_start_time", "rental_end_time")
    agg = (rentals.where(F.col("user_id").isNotNull())
           .withColumn("_ch", hours)
           .groupBy("user_id")
           .agg(F.count("rental_id").alias("total_rentals"),
                sum_units("total_amount").alias("_u"),
                F.count("total_amount").alias("_n"),
                F.max("total_amount").alias("max_rental_amount"),
                F.min("total_amount").alias("min_rental_amount"),
                F.sum("_ch").alias("_h"),
                F.count("_ch").alias("_hn"),
                F.count_distinct("vehicle_id").alias("unique_vehicles_rented")))
    return agg.select(
        "user_id", "total_rentals",
        units_to_double(F.col("_u")).alias("total_spent"),
        rounded_mean(F.col("_u"), F.col("_n")).alias("avg_rental_amount"),
        "max_rental_amount", "min_rental_amount",
        rounded_mean(F.col("_h"), F.col("_hn")).alias("avg_rental_duration_hours"),
        (F.col("_h") / 100).cast("double").alias("total_rental_hours"),
        "unique_vehicles_rented",
    )


def user_rows(rentals: DataFrame, users: DataFrame) -> DataFrame:
    """Per-user totals inner-joined to users: the rows of the user metrics table before ranking.

    Features and models that need no spending percentile start here and skip
    the global rank.
    """
    profile = users.select("user_id", "first_name", "last_name", "email", "is_active")
    return user_totals(rentals).join(profile, "user_id", "inner")


def user_metrics(rentals: DataFrame, users: DataFrame, rank_buckets: int | None = None) -> DataFrame:
    """Per known user with rentals, with spending percentile and tier.

    Totals per user are inner-joined to users (a user id with several users
    rows gives one row per users row), then ranked by ``total_spent`` over all
    output rows with a distributed rank; null spend ranks lowest.
    """
    return ranked_users(user_rows(rentals, users), rank_buckets)


def ranked_users(rows: DataFrame, rank_buckets: int | None = None) -> DataFrame:
    """The user metrics from the rows of :func:`user_rows`, which are read several times."""
    ranked = with_percent_rank(rows, "total_spent", "spending_percentile", rank_buckets)
    return ranked.select(
        "user_id", "total_rentals", "total_spent", "avg_rental_amount", "max_rental_amount",
        "min_rental_amount", "avg_rental_duration_hours", "total_rental_hours",
        "unique_vehicles_rented", "first_name", "last_name", "email", "is_active",
        "spending_percentile", spending_category().alias("spending_category"),
    )


def per_hour_partials(rentals: DataFrame) -> DataFrame:
    """Rentals pre-aggregated per start weekday and hour, at most 169 rows, with their number ``rows``."""
    return rentals.groupBy(
        weekday_number("rental_start_time").alias("_dow"),
        F.hour("rental_start_time").cast("int").alias("hour_of_day"),
    ).agg(F.count("rental_id").alias("n"),
          sum_units("total_amount").alias("amt_units"),
          F.count("total_amount").alias("amt_n"),
          F.count(F.lit(1)).alias("rows"))


def _time_bucket_totals(per_hour: DataFrame, key: str) -> DataFrame:
    agg = per_hour.groupBy(key).agg(
        F.sum("n").alias("total_transactions"), F.sum("amt_units").alias("_u"), F.sum("amt_n").alias("_n"))
    return agg.select(
        key, "total_transactions",
        units_to_double(F.col("_u")).alias("total_revenue"),
        rounded_mean(F.col("_u"), F.col("_n")).alias("avg_transaction_amount"),
    )


def hourly_metrics(rentals: DataFrame) -> DataFrame:
    """Per wall-clock start hour 0-23 with rentals: transactions, revenue, mean amount."""
    return hourly_totals(per_hour_partials(rentals))


def hourly_totals(per_hour: DataFrame) -> DataFrame:
    """The hourly metrics from the partials of each weekday and hour."""
    return _time_bucket_totals(per_hour, "hour_of_day").orderBy(F.col("hour_of_day").asc_nulls_first())


def day_of_week_metrics(rentals: DataFrame) -> DataFrame:
    """Per start weekday, named in English, Monday first; a null start forms a null row."""
    return day_of_week_totals(per_hour_partials(rentals))


def day_of_week_totals(per_hour: DataFrame) -> DataFrame:
    """The weekday metrics from the partials of each weekday and hour."""
    names = F.element_at(F.array(*[F.lit(d) for d in WEEKDAYS]), F.col("_dow"))
    return _time_bucket_totals(per_hour, "_dow").orderBy(F.col("_dow").asc_nulls_last()).select(
        F.when(F.col("_dow").isNotNull(), names).alias("day_of_week"),
        "total_transactions", "total_revenue", "avg_transaction_amount")


def all_metrics(rentals: DataFrame, users: DataFrame, vehicles: DataFrame,
                locations: DataFrame, ranked: bool = True) -> dict[str, DataFrame]:
    """The seven metric tables by name; unless ``ranked``, users have no spending percentile and tier."""
    return {
        "location_metrics": location_metrics(rentals, locations),
        "vehicle_type_metrics": vehicle_type_metrics(rentals, vehicles),
        "brand_metrics": brand_metrics(rentals, vehicles),
        "daily_metrics": daily_metrics(rentals),
        "user_metrics": (user_metrics if ranked else user_rows)(rentals, users),
        "hourly_metrics": hourly_metrics(rentals),
        "day_of_week_metrics": day_of_week_metrics(rentals),
    }
