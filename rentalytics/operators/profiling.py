"""Profiles of the raw tables: shapes, missing values, distributions and top lists.

Each function returns the table behind one exploration printout or chart.
Counts of groups drop null keys, as a value count does, unless a function
says otherwise. Every scan is a single pass with map-side partial
aggregation; only scalars bounded by the number of outputs (a minimum, a
count, a few quantile ranks) ever reach the driver.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentalytics.functions.expressions import (
    WEEKDAYS,
    exact_hours,
    sum_units,
    weekday_number,
)
from rentalytics.operators.ranking import exact_quantiles


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _is_missing(df: DataFrame, name: str) -> Column:
    c = F.col(name)
    if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def table_shapes(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows (repeats included) and stored columns of each table."""
    return _union([
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(len(df.columns)).cast("int").alias("column_count"))
        for name, df in tables.items()
    ])


def table_preview(rentals: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rentals by id, start and amount, nulls last: a repeatable head."""
    return rentals.orderBy(F.col("rental_id").asc_nulls_last(), F.col("rental_start_time").asc_nulls_last(),
                           F.col("total_amount").asc_nulls_last()).limit(n)


def missing_values(tables: dict[str, DataFrame]) -> DataFrame:
    """Null (or NaN) count of every column of every table, in one pass per table."""
    frames = []
    for name, df in tables.items():
        counts = df.agg(*[F.count_if(_is_missing(df, c)).alias(c) for c in df.columns])
        frames.append(counts.unpivot([], counts.columns, "column_name", "missing_count")
                      .select(F.lit(name).alias("table_name"), "column_name", "missing_count"))
    return _union(frames)


def exploration_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per column: stored type, rows, missing values and exact distinct non-missing values.

    Each table is unpivoted to ``(column, value as text)`` and reduced to its
    distinct pairs with counts, so one shuffle serves every column; a value
    held by many rows is combined map-side before it moves.
    """
    frames = []
    for name, df in tables.items():
        cells = [F.struct(F.lit(c).alias("column_name"),
                          F.when(~_is_missing(df, c), F.col(c).cast("string")).alias("value"))
                 for c in df.columns]
        pairs = (df.select(F.explode(F.array(*cells)).alias("cell"))
                 .groupBy(F.col("cell.column_name").alias("column_name"), F.col("cell.value").alias("value"))
                 .agg(F.count(F.lit(1)).alias("_c")))
        per_col = pairs.groupBy("column_name").agg(
            F.sum("_c").alias("row_count"),
            F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("_c"))), F.lit(0)).alias("missing_count"),
            F.count("value").alias("distinct_count"))
        types = df.sparkSession.createDataFrame(
            [(c, df.schema[c].dataType.simpleString()) for c in df.columns], "column_name string, data_type string")
        frames.append(F.broadcast(types).join(per_col, "column_name", "left").select(
            F.lit(name).alias("table_name"), "column_name", "data_type",
            F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
            F.coalesce("missing_count", F.lit(0)).cast("bigint").alias("missing_count"),
            F.coalesce("distinct_count", F.lit(0)).cast("bigint").alias("distinct_count")))
    return _union(frames)


def value_counts(df: DataFrame, column: str, count_name: str) -> DataFrame:
    """Rows per non-null value of ``column`` exactly as written, most first, ties by value."""
    return (df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias(count_name))
            .orderBy(F.col(count_name).desc(), F.col(column).asc()))


def fleet_by_type(vehicles: DataFrame) -> DataFrame:
    """Vehicle records per vehicle type as written."""
    return value_counts(vehicles, "vehicle_type", "vehicle_count")


def fleet_top_brands(vehicles: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` brands with the most vehicle records."""
    return value_counts(vehicles, "brand", "vehicle_count").limit(k)


def locations_by_state(locations: DataFrame) -> DataFrame:
    """Location records per state."""
    return value_counts(locations, "state", "location_count")


def top_cities_by_locations(locations: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` city names with the most location records, ignoring state."""
    return value_counts(locations, "city", "location_count").limit(k)


def user_activity_split(users: DataFrame) -> DataFrame:
    """Count and unrounded percent of 'Active' (1) and 'Inactive' (0) user records."""
    status = F.when(F.col("is_active") == 1, "Active").when(F.col("is_active") == 0, "Inactive")
    counts = (users.select(status.alias("status")).where(F.col("status").isNotNull())
              .groupBy("status").agg(F.count(F.lit(1)).alias("user_count")))
    total = F.sum("user_count").over(Window.partitionBy())
    return counts.select("status", "user_count", (F.col("user_count") * 100.0 / total).alias("percent"))


def signups_by_month(users: DataFrame) -> DataFrame:
    """User records per creation month ``yyyy-MM``; months without sign-ups are absent."""
    return (users.where(F.col("creation_date").isNotNull())
            .groupBy(F.date_format("creation_date", "yyyy-MM").alias("month"))
            .agg(F.count(F.lit(1)).alias("user_count")).orderBy("month"))


def rentals_by_hour(rentals: DataFrame) -> DataFrame:
    """Rental records per wall-clock start hour that occurs."""
    return (rentals.where(F.col("rental_start_time").isNotNull())
            .groupBy(F.hour("rental_start_time").cast("int").alias("hour_of_day"))
            .agg(F.count(F.lit(1)).alias("rental_count")).orderBy("hour_of_day"))


def rentals_by_weekday(rentals: DataFrame) -> DataFrame:
    """Rental records per start weekday: always seven rows from Monday, null where none."""
    counts = (rentals.where(F.col("rental_start_time").isNotNull())
              .groupBy(weekday_number("rental_start_time").alias("day_number"))
              .agg(F.count(F.lit(1)).alias("rental_count")))
    days = rentals.sparkSession.createDataFrame(
        [(i + 1, d) for i, d in enumerate(WEEKDAYS)], "day_number int, day_of_week string")
    return (F.broadcast(days).join(counts, "day_number", "left")
            .select("day_of_week", "day_number", "rental_count").orderBy("day_number"))


def _measure_stats(df: DataFrame, column: str, label: str) -> DataFrame:
    vals = df.select(F.col(column).alias("v")).where(F.col("v").isNotNull())
    p25, p50, p75 = exact_quantiles(vals, "v", [0.25, 0.5, 0.75])
    return vals.agg(
        F.count("v").alias("count"),
        F.avg("v").alias("mean"),
        F.when(F.count("v") >= 2, F.stddev_samp("v")).alias("std"),
        F.min("v").cast("double").alias("min"),
        F.lit(p25).cast("double").alias("p25"),
        F.lit(p50).cast("double").alias("median"),
        F.lit(p75).cast("double").alias("p75"),
        F.max("v").cast("double").alias("max"),
    ).select(F.lit(label).alias("measure"), "*")


def rental_summary_stats(rentals: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of duration hours and of amount.

    Quartiles are exact and linearly interpolated; see :func:`exact_quantiles`.
    """
    hours = rentals.select(exact_hours("rental_start_time", "rental_end_time").alias("duration_hours"),
                           "total_amount")
    return _measure_stats(hours, "duration_hours", "duration_hours").unionByName(
        _measure_stats(hours, "total_amount", "total_amount"))


def amount_histogram(rentals: DataFrame, bins: int = 30) -> DataFrame:
    """``bins`` equal-width bins of amount from its minimum to its maximum, empty bins kept.

    The last bin is closed, so the maximum lands in it. With a zero width
    every value is in bin 0.
    """
    amounts = rentals.select(F.col("total_amount").alias("x")).where(F.col("x").isNotNull() & ~F.isnan("x"))
    lo, hi = amounts.agg(F.min("x"), F.max("x")).first()
    spark = rentals.sparkSession
    frame = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    if lo is None:
        return frame.select("bin", F.lit(None).cast("double").alias("bin_start"),
                            F.lit(None).cast("double").alias("bin_end"), F.lit(0).cast("bigint").alias("rental_count"))
    w = (hi - lo) / bins
    idx = F.lit(0) if w == 0 else F.least(F.floor((F.col("x") - F.lit(lo)) / F.lit(w)), F.lit(bins - 1))
    counts = amounts.groupBy(idx.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("rental_count"))
    return (frame.join(counts, "bin", "left").select(
        "bin",
        (F.lit(lo) + F.col("bin") * F.lit(w)).alias("bin_start"),
        (F.lit(lo) + (F.col("bin") + 1) * F.lit(w)).alias("bin_end"),
        F.coalesce("rental_count", F.lit(0)).cast("bigint").alias("rental_count")).orderBy("bin"))


def amount_density(rentals: DataFrame, points: int = 200) -> DataFrame:
    """Gaussian kernel density of amount at ``points`` even points from min to max.

    Bandwidth is Scott's rule ``s * n^(-1/5)``. Repeated amounts are first
    collapsed to (amount, count), so the kernel sum costs points x distinct
    amounts rather than points x rows.
    """
    amounts = rentals.select(F.col("total_amount").alias("a")).where(F.col("a").isNotNull() & ~F.isnan("a"))
    n, s, lo, hi = amounts.agg(F.count("a"), F.stddev_samp("a"), F.min("a"), F.max("a")).first()
    spark = rentals.sparkSession
    grid = spark.range(points).select(F.col("id").cast("int").alias("point_index"))
    step = 0.0 if lo is None or points < 2 else (hi - lo) / (points - 1)
    x = F.lit(lo).cast("double") + F.col("point_index") * F.lit(step)
    if not s or n is None or n < 2:
        return grid.select("point_index", x.alias("x"), F.lit(None).cast("double").alias("density"))
    h = s * n ** (-0.2)
    norm = 1.0 / (n * h * math.sqrt(2 * math.pi))
    distinct = amounts.groupBy("a").agg(F.count(F.lit(1)).alias("c"))
    contrib = (distinct.select("a", "c", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point_index"))
               .withColumn("x", F.lit(lo) + F.col("point_index") * F.lit(step))
               .groupBy("point_index", "x")
               .agg(F.sum(F.col("c") * F.exp(-0.5 * F.pow((F.col("x") - F.col("a")) / F.lit(h), 2))).alias("k")))
    return (contrib.select(F.col("point_index").cast("int").alias("point_index"), "x",
                           (F.col("k") * F.lit(norm)).alias("density")).orderBy("point_index"))


def duration_amount_relation(rentals: DataFrame) -> DataFrame:
    """Pearson correlation and least-squares line of amount on unrounded duration hours.

    Each statistic is null when undefined: fewer than two rows or a constant variable.
    """
    xy = (rentals.select(exact_hours("rental_start_time", "rental_end_time").alias("x"), F.col("total_amount").alias("y"))
          .where(F.col("x").isNotNull() & F.col("y").isNotNull()))
    agg = xy.agg(F.count(F.lit(1)).alias("n"), F.covar_pop("x", "y").alias("cxy"), F.var_pop("x").alias("vx"),
                 F.var_pop("y").alias("vy"), F.avg("x").alias("mx"), F.avg("y").alias("my"))
    ok = F.col("n") >= 2
    slope = F.when(ok & (F.col("vx") > 0), F.col("cxy") / F.col("vx"))
    return agg.select(
        "n",
        F.when(ok & (F.col("vx") > 0) & (F.col("vy") > 0), F.col("cxy") / F.sqrt(F.col("vx") * F.col("vy")))
        .alias("correlation"),
        slope.alias("slope"),
        (F.col("my") - slope * F.col("mx")).alias("intercept"))


def avg_amount_by_vehicle_type(rentals: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Unrounded mean amount per vehicle type over rentals joined to every vehicles row of their id.

    Rentals are first reduced to one exact partial sum per vehicle, so the
    join moves one row per vehicle and a hot vehicle cannot skew it.
    """
    per_vehicle = (rentals.where(F.col("vehicle_id").isNotNull()).groupBy("vehicle_id")
                   .agg(sum_units("total_amount").alias("u"), F.count("total_amount").alias("n")))
    joined = per_vehicle.join(vehicles.select("vehicle_id", "vehicle_type").where(F.col("vehicle_type").isNotNull()),
                              "vehicle_id")
    agg = joined.groupBy("vehicle_type").agg(F.sum("u").alias("u"), F.sum("n").alias("n"))
    return (agg.select("vehicle_type", F.when(F.col("n") > 0, F.col("u").cast("double") / (F.col("n") * 100.0))
                       .alias("avg_amount"))
            .orderBy(F.col("avg_amount").desc_nulls_last(), F.col("vehicle_type").asc()))


def top_pickup_locations(rentals: DataFrame, locations: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest pickup ids, then joined to locations (unknown ids shorten the list)."""
    top = (rentals.where(F.col("pickup_location").isNotNull())
           .groupBy(F.col("pickup_location").alias("location_id"))
           .agg(F.count(F.lit(1)).alias("transaction_count"))
           .orderBy(F.col("transaction_count").desc(), F.col("location_id").asc()).limit(k))
    return (F.broadcast(top).join(locations.select("location_id", "location_name", "city", "state"), "location_id")
            .select("location_id", "location_name", "city", "state", "transaction_count")
            .orderBy(F.col("transaction_count").desc(), F.col("location_id").asc(), F.col("location_name").asc()))


def top_users_by_rentals(rentals: DataFrame, users: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users with most rental records, with names, count and total amount.

    Fails, rather than returning rows, when a chosen id has more than one
    distinct (first_name, last_name) in users.
    """
    top = (rentals.where(F.col("user_id").isNotNull()).groupBy("user_id")
           .agg(F.count(F.lit(1)).alias("transaction_count"),
                F.coalesce(sum_units("total_amount"), F.lit(0)).alias("_u"))
           .orderBy(F.col("transaction_count").desc(), F.col("user_id").asc()).limit(k))
    names = users.select("user_id", "first_name", "last_name").distinct()
    joined = F.broadcast(top).join(names, "user_id")
    per_id = F.count(F.lit(1)).over(Window.partitionBy("user_id"))
    failure = F.raise_error(F.concat(F.lit("user join is not one-to-one for user_id "), F.col("user_id")))
    checked = joined.withColumn("_per_id", per_id).where(F.when(F.col("_per_id") > 1, failure).isNull())
    return (checked.select("user_id", "first_name", "last_name", "transaction_count",
                           (F.col("_u").cast("double") / 100.0).alias("total_amount"))
            .orderBy(F.col("transaction_count").desc(), F.col("user_id").asc()))


def exploration_charts(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The table behind each chart of a first look at the data, by chart name."""
    rentals, vehicles, users, locations = (
        tables[name] for name in ("rental_transactions", "vehicles", "users", "locations"))
    return {
        "fleet_by_type": fleet_by_type(vehicles),
        "fleet_top_brands": fleet_top_brands(vehicles),
        "user_activity_split": user_activity_split(users),
        "signups_by_month": signups_by_month(users),
        "locations_by_state": locations_by_state(locations),
        "top_cities_by_locations": top_cities_by_locations(locations),
        "rentals_by_weekday": rentals_by_weekday(rentals),
        "rentals_by_hour": rentals_by_hour(rentals),
        "amount_histogram": amount_histogram(rentals),
        "amount_density": amount_density(rentals),
        "duration_amount_points": rentals.select(
            exact_hours("rental_start_time", "rental_end_time").alias("duration_hours"), "total_amount"),
        "avg_amount_by_vehicle_type": avg_amount_by_vehicle_type(rentals, vehicles),
        "top_pickup_locations": top_pickup_locations(rentals, locations),
        "top_users_by_rentals": top_users_by_rentals(rentals, users),
    }


def grouped_amount_stats(rentals: DataFrame) -> DataFrame:
    """Per pickup location, null included: amount count, mean and sample deviation (n - 1)."""
    agg = rentals.groupBy("pickup_location").agg(
        F.count("total_amount").alias("amount_count"),
        sum_units("total_amount").alias("_u"),
        F.stddev_samp("total_amount").alias("_sd"))
    return agg.select(
        "pickup_location", "amount_count",
        F.when(F.col("amount_count") > 0, F.col("_u").cast("double") / (F.col("amount_count") * 100.0))
        .alias("amount_mean"),
        F.when(F.col("amount_count") >= 2, F.col("_sd")).alias("amount_std"))
