"""Approximate statistics for populations too large for exact global answers.

* Distinct renters per day use mergeable theta sketches (``theta_sketch_agg``),
  whose partial sketches combine map-side and count exactly while they are small.
* Quantiles use ``percentile_approx`` (a mergeable summary with rank error
  ``1 / accuracy``); only the bounded summary travels, never the values.
* Spending percentiles look every user's total up in a fixed grid of
  approximate quantiles with ``Bucketizer`` (a binary search per row, inside
  the JVM), so no step ranks the whole population in one task.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentalytics.operators.metrics import spending_category

# Quantile levels reported for rental amounts.
AMOUNT_LEVELS = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def daily_unique_users(rentals: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per start date: exact transaction count and an estimate of distinct renters.

    A theta sketch counts exactly until it holds ``2 ** lg_k`` users; beyond, with
    ``lg_k`` 14, its relative standard error is about 0.8%, so a 5% bound holds
    with a wide margin.
    """
    return (rentals.where(F.col("rental_start_time").isNotNull()).groupBy(F.to_date("rental_start_time").alias("rental_date"))
            .agg(F.count("rental_id").alias("total_transactions"),
                 F.theta_sketch_estimate(F.theta_sketch_agg("user_id", lg_k)).cast("double").alias("unique_users_estimate")))


def amount_quantiles(rentals: DataFrame, levels: list[float] = AMOUNT_LEVELS,
                     accuracy: int = 100_000) -> DataFrame:
    """``quantile, amount`` for each level: a data value whose rank is within n / accuracy of q n."""
    values = rentals.where(F.col("total_amount").isNotNull())
    qs = values.agg(F.percentile_approx("total_amount", levels, accuracy).alias("_q"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in levels]).alias("quantile"), F.col("_q").alias("amount"))
    return qs.select(F.inline(pairs)).select(F.col("quantile").cast("double"), F.col("amount").cast("double"))


def with_approx_percentile(df: DataFrame, value: str, out: str, grid: int = 2000,
                           accuracy: int = 100_000) -> DataFrame:
    """Add ``out``: an estimate of ``100 * (rows below value) / (n - 1)``, rounded to 2 places.

    Null values rank below every value, as in the exact percent rank, and get
    0. ``grid + 1`` approximate quantiles of the other values at levels
    k / grid become the splits of a ``Bucketizer``; a value's share of values
    below it is the lowest level at which its own split appears (when it
    equals one), or midway between the levels around it. The error is about
    100 / grid + 100 / accuracy percentage points plus rounding. Equal values
    get equal estimates.
    """
    present = F.col(value).isNotNull() & ~F.isnan(F.col(value))
    stats = df.agg(F.count(F.lit(1)).alias("n"), F.count_if(present).alias("m"),
                   F.percentile_approx(F.when(present, F.col(value)), [k / grid for k in range(grid + 1)],
                                       accuracy).alias("q")).first()
    n, m, cuts = stats["n"], stats["m"], stats["q"]
    if not m:
        return df.withColumn(out, F.when(F.lit(n > 0), F.lit(0.0)))
    first_level: dict[float, float] = {}
    last_level: dict[float, float] = {}
    for k, c in enumerate(cuts):
        first_level.setdefault(float(c), k / grid)
        last_level[float(c)] = k / grid
    splits = sorted(first_level)
    edges = [float("-inf")] + splits + [float("inf")]
    at_split = [0.0] + [first_level[s] for s in splits]
    between = [0.0] + [(last_level[s] + (first_level[splits[i + 1]] if i + 1 < len(splits) else 1.0)) / 2
                       for i, s in enumerate(splits)]
    bucketizer = Bucketizer(splits=edges, inputCol="_v", outputCol="_b", handleInvalid="keep")
    staged = bucketizer.transform(df.withColumn("_v", F.when(present, F.col(value).cast("double"))))
    idx = F.col("_b").cast("int") + 1
    share = F.when(F.col("_v") == F.element_at(F.array(*[F.lit(x) for x in edges]), idx),
                   F.element_at(F.array(*[F.lit(x) for x in at_split]), idx)
                   ).otherwise(F.element_at(F.array(*[F.lit(x) for x in between]), idx))
    below = F.lit(float(n - m)) + share * F.lit(float(m))
    est = F.when(F.col("_v").isNull(), F.lit(0.0)).otherwise(
        F.least(F.lit(100.0), F.round(below * F.lit(100.0 / max(n - 1, 1)), 2)))
    return staged.withColumn(out, est).drop("_v", "_b")


def spending_percentiles(user_rows: DataFrame) -> DataFrame:
    """``user_id, total_spent`` rows with an approximate spending percentile and its tier."""
    ranked = with_approx_percentile(user_rows.select("user_id", "total_spent"), "total_spent",
                                    "spending_percentile")
    return ranked.select("user_id", "total_spent", "spending_percentile",
                         spending_category().alias("spending_category"))
