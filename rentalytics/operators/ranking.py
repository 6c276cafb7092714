"""Distributed ascending rank over a whole table, without a single-partition window.

``percent_rank().over(Window.orderBy(x))`` moves every row into one task. Here
the rank of a value is 1 plus the number of rows with a smaller value:

1. ``groupBy(value).count()`` collapses repeated values map-side, so a value
   held by a third of all rows becomes one row.
2. The distinct values are split into range buckets by cut points taken from
   ``approxQuantile`` and found by binary search. Nulls get bucket -1 so they
   rank lowest. Ranking within a bucket is a window partitioned by bucket.
3. The rows of earlier buckets are added from a per-bucket count table whose
   size is the bucket count, not the data size.
4. The ranks are joined back on the value; AQE splits a hot value's partition.

The cut points only affect balance, never the result.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentalytics.functions.expressions import hundredths_percent
from rentalytics.operators.lineage import store


def _with_bucket(counts: DataFrame, value: str, cuts: list[float]) -> DataFrame:
    """Add ``_b``: -1 for null, else the number of cut points that are not above the value."""
    finite = [c for c in cuts if math.isfinite(c)] or [0.0]
    found = Bucketizer(splits=[-math.inf, *finite, math.inf], inputCol="_v", outputCol="_b", handleInvalid="keep").transform(
        counts.withColumn("_v", F.col(value).cast("double")))
    return found.withColumn("_b", F.when(F.col(value).isNull(), -1.0).otherwise(F.col("_b"))).drop("_v")


def value_ranks(df: DataFrame, value: str, buckets: int | None = None) -> DataFrame:
    """Table of ``value, _rank, _c, _n``: the ascending rank of each distinct value.

    Ties share the lowest rank; null ranks below every value. ``_c`` is the
    number of rows holding the value and ``_n`` the total number of rows.
    """
    return _ranks_of_counts(_value_counts(df, value), value, buckets)


def _value_counts(df: DataFrame, value: str) -> DataFrame:
    return df.groupBy(value).agg(F.count(F.lit(1)).alias("_c"))


def _ranks_of_counts(counts: DataFrame, value: str, buckets: int | None) -> DataFrame:
    if buckets is None:
        buckets = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    cuts: list[float] = []
    if buckets > 1:
        probs = [i / buckets for i in range(1, buckets)]
        cuts = sorted(set(counts.stat.approxQuantile(value, probs, 0.001)))
    bucketed = _with_bucket(counts, value, cuts)
    per_bucket = bucketed.groupBy("_b").agg(F.sum("_c").alias("_bc"))
    offsets = per_bucket.select(
        "_b",
        (F.sum("_bc").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
        F.sum("_bc").over(Window.partitionBy()).alias("_n"),
    ).fillna({"_before": 0})
    within = Window.partitionBy("_b").orderBy(F.col(value).asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1)
    ranked = bucketed.withColumn("_less_in_bucket", F.coalesce(F.sum("_c").over(within), F.lit(0)))
    return (ranked.join(F.broadcast(offsets), "_b")
            .select(value, (F.col("_before") + F.col("_less_in_bucket") + 1).alias("_rank"), "_c", "_n"))


def with_percent_rank(df: DataFrame, value: str, out: str, buckets: int | None = None) -> DataFrame:
    """Add ``out``: ``100 * (rank - 1) / (n - 1)`` rounded half up to 2 places, 0 when n = 1."""
    ranks = value_ranks(df, value, buckets)
    joined = df.join(ranks, df[value].eqNullSafe(ranks[value]), "inner").drop(ranks[value])
    return (joined.withColumn(out, hundredths_percent(F.col("_rank") - 1, F.col("_n") - 1))
            .drop("_rank", "_c", "_n"))


def exact_quantiles(df: DataFrame, value: str, probs: list[float], buckets: int | None = None) -> list:
    """Exact quantiles of the non-null values of ``value``, interpolated linearly.

    Quantile q sits at position q(n - 1) of the sorted values. Each distinct
    value gets its rank range from :func:`value_ranks`, and only the (at most
    2 per q) ranks that bound a position are picked out, so no task ever holds
    more than its share of the distinct values. The rows are read once: all
    passes run on the stored counts of distinct values. Returns one float per
    q, or None for each q when there are no values.
    """
    vals = df.where(F.col(value).isNotNull() & ~F.isnan(F.col(value))).select(value)
    counts = store(_value_counts(vals, value))
    n = counts.agg(F.sum("_c")).first()[0]
    if not n:
        return [None for _ in probs]
    ranks = _ranks_of_counts(counts, value, buckets)
    wanted = sorted({int(k) for q in probs for k in (math.floor(q * (n - 1)), math.ceil(q * (n - 1)))})
    lo = F.col("_rank") - 1
    hi = F.col("_rank") - 1 + F.col("_c")
    picks = ranks.select(*[F.max(F.when((lo <= k) & (F.lit(k) < hi), F.col(value))).alias(f"k{k}")
                           for k in wanted]).first()
    at = {k: picks[f"k{k}"] for k in wanted}
    out = []
    for q in probs:
        pos = q * (n - 1)
        a, b = at[math.floor(pos)], at[math.ceil(pos)]
        out.append(float(a + (b - a) * (pos - math.floor(pos))))
    return out
