"""Data-quality checks and repairs: keys, references, reconciliation, rejects, dates, snapshots.

None of these runs implicitly inside the metric tables; they report on, or
repair, the raw tables that feed them. Every check pre-aggregates by its key
before joining, so a key held by a large share of rows is combined map-side
and never lands whole in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentalytics.functions.expressions import sum_units, units_to_double
from rentalytics.sources.tables import KEYS, RENTALS_SCHEMA, VEHICLES_SCHEMA

RENTAL_COLUMNS = [f.name for f in RENTALS_SCHEMA.fields]
VEHICLE_COLUMNS = [f.name for f in VEHICLES_SCHEMA.fields]

# Rentals reference columns and the dimension key each points to.
REFERENCES = [
    ("user_id", "users", "user_id"),
    ("vehicle_id", "vehicles", "vehicle_id"),
    ("pickup_location", "locations", "location_id"),
    ("dropoff_location", "locations", "location_id"),
]

# Reject reasons of a rental record, in the order they are tested.
REJECT_REASONS = ["missing_id", "conflicting_id", "repeated_row", "missing_time",
                  "end_before_start", "missing_amount", "negative_amount"]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def key_uniqueness(tables: dict[str, DataFrame], keys: dict[str, str] = KEYS) -> DataFrame:
    """Per table: rows, null keys, distinct keys, keys on several rows and extra rows."""
    frames = []
    for name, key in keys.items():
        per_key = tables[name].groupBy(key).agg(F.count(F.lit(1)).alias("_c"))
        frames.append(per_key.agg(
            F.sum("_c").alias("row_count"),
            F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_c"))), F.lit(0)).alias("null_keys"),
            F.count(key).alias("distinct_keys"),
            F.count_if(F.col(key).isNotNull() & (F.col("_c") > 1)).alias("repeated_keys"),
        ).select(F.lit(name).alias("table_name"), F.lit(key).alias("key_column"),
                 F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
                 F.col("null_keys").cast("bigint").alias("null_keys"),
                 F.col("distinct_keys").cast("bigint").alias("distinct_keys"),
                 F.col("repeated_keys").cast("bigint").alias("repeated_keys"))
            .withColumn("extra_rows", F.col("row_count") - F.col("null_keys") - F.col("distinct_keys")))
    return _union(frames)


def referential_integrity(rentals: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Per rentals reference: rows, null values, rows and distinct values pointing nowhere.

    Rentals are first reduced to (value, rows); only distinct values meet the
    dimension keys in a left-anti join.
    """
    frames = []
    for column, target, key in REFERENCES:
        per_value = rentals.groupBy(F.col(column).alias("v")).agg(F.count(F.lit(1)).alias("_c"))
        targets = (tables[target].select(F.col(key).alias("v")).where(F.col("v").isNotNull())
                   .distinct().withColumn("_found", F.lit(True)))
        marked = per_value.join(targets, "v", "left")
        orphan = F.col("v").isNotNull() & F.col("_found").isNull()
        frames.append(marked.agg(
            F.sum("_c").alias("row_count"),
            F.sum(F.when(F.col("v").isNull(), F.col("_c"))).alias("null_refs"),
            F.sum(F.when(orphan, F.col("_c"))).alias("orphan_rows"),
            F.count_if(orphan).alias("orphan_values"),
        ).select(
            F.lit(column).alias("reference"),
            F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
            F.coalesce("null_refs", F.lit(0)).cast("bigint").alias("null_refs"),
            F.coalesce("orphan_rows", F.lit(0)).cast("bigint").alias("orphan_rows"),
            F.coalesce("orphan_values", F.lit(0)).cast("bigint").alias("orphan_values")))
    return _union(frames)


def _key_weights(dim: DataFrame, key: str, alias: str) -> DataFrame:
    return dim.where(F.col(key).isNotNull()).groupBy(F.col(key).alias(alias)).agg(F.count(F.lit(1)).alias("_w"))


# Metric tables checked by reconciliation: (table, count column, revenue column, rentals key,
# dimension, dimension key); tables without a key weight every rental 1.
RECONCILED = [
    ("location_metrics", "total_pickups", "pickup_revenue", "pickup_location", "locations", "location_id"),
    ("vehicle_type_metrics", "total_rentals", "total_revenue", "vehicle_id", "vehicles", "vehicle_id"),
    ("brand_metrics", "total_rentals", "total_revenue", "vehicle_id", "vehicles", "vehicle_id"),
    ("daily_metrics", "total_transactions", "total_revenue", None, None, None),
    ("user_metrics", "total_rentals", "total_spent", "user_id", "users", "user_id"),
    ("hourly_metrics", "total_transactions", "total_revenue", None, None, None),
    ("day_of_week_metrics", "total_transactions", "total_revenue", None, None, None),
]


def metric_reconciliation(rentals: DataFrame, tables: dict[str, DataFrame],
                          metrics: dict[str, DataFrame]) -> DataFrame:
    """Per metric table: expected and actual transaction count and revenue, and whether they agree.

    Expected values weight each rental by the number of dimension rows its
    key matches (the inner joins of the metric tables multiply or drop it);
    the time tables weight every rental 1. All expected partials come from one
    pass over the rentals with grouping sets (per pickup location, per
    vehicle, per user and overall), so the fact table is read once. In
    production ``metrics`` are the published datasets read back.
    """
    keys = ["pickup_location", "vehicle_id", "user_id"]
    everything = (1 << len(keys)) - 1
    sets = rentals.groupingSets([[k] for k in keys] + [[]], *keys).agg(
        F.grouping_id().alias("_g"), F.count("rental_id").alias("_n"), sum_units("total_amount").alias("_u"))
    code = {k: everything - (1 << (len(keys) - 1 - i)) for i, k in enumerate(keys)}

    def expected(column: str | None, dim: str | None, key: str | None) -> DataFrame:
        if column is None:
            return sets.where(F.col("_g") == everything).select(F.col("_n").alias("e_n"), F.col("_u").alias("e_u"))
        part = sets.where(F.col("_g") == code[column]).select(F.col(column).alias("_k"), "_n", "_u")
        w = _key_weights(tables[dim], key, "_k")
        return part.join(w, "_k").agg(F.sum(F.col("_n") * F.col("_w")).alias("e_n"),
                                      F.sum(F.col("_u") * F.col("_w")).alias("e_u"))

    frames = []
    for name, n_col, rev_col, column, dim, key in RECONCILED:
        exp = expected(column, dim, key).select(
            "e_n", F.col("e_u").cast("decimal(38,0)").alias("e_u"),
            F.lit(None).cast("bigint").alias("a_n"), F.lit(None).cast("double").alias("a_r"))
        act = metrics[name].agg(F.sum(n_col).cast("bigint").alias("a_n"), F.sum(rev_col).cast("double").alias("a_r"))
        both = exp.unionByName(act, allowMissingColumns=True).agg(
            F.max("e_n").alias("e_n"), F.max("e_u").alias("e_u"), F.max("a_n").alias("a_n"), F.max("a_r").alias("a_r"))
        frames.append(both.select(
            F.lit(name).alias("metric_table"),
            F.coalesce(F.col("e_n"), F.lit(0)).cast("bigint").alias("expected_transactions"),
            F.coalesce(F.col("a_n"), F.lit(0)).cast("bigint").alias("actual_transactions"),
            F.coalesce(units_to_double(F.col("e_u")), F.lit(0.0)).alias("expected_revenue"),
            F.coalesce(F.col("a_r"), F.lit(0.0)).cast("double").alias("actual_revenue"))
            .withColumn("agrees",
                        (F.col("expected_transactions") == F.col("actual_transactions"))
                        & (F.abs(F.col("expected_revenue") - F.col("actual_revenue"))
                           <= F.lit(1e-9) * F.greatest(F.abs("expected_revenue"), F.abs("actual_revenue")))))
    return _union(frames)


def clean_rentals(rentals: DataFrame) -> DataFrame:
    """Every rental record with the first reason it must be rejected, or null.

    The result does not depend on row order: of k identical rows one copy goes on
    to the later checks and k - 1 are 'repeated_row'. An id on rows that differ
    anywhere is 'conflicting_id' on all of them.

    Rows of one id are identical if the smallest equals the largest. These two are
    combined before the shuffle, however often an id occurs. Rejected ids are labelled
    apart, so that none of that is computed if only clean rentals are asked for.
    """
    cols = RENTAL_COLUMNS
    # Adding zero turns -0.0 into 0.0, which it equals.
    rows = rentals.select(*cols).withColumn("total_amount", F.col("total_amount") + F.lit(0.0))
    known = rows.where(F.col("rental_id").isNotNull())
    details = F.struct(*[c for c in cols if c != "rental_id"])
    ids = known.groupBy("rental_id").agg(
        F.count(F.lit(1)).alias("_k"), F.min(details).alias("_least"), F.max(details).alias("_most"))
    identical = F.col("_least").eqNullSafe(F.col("_most"))
    copies = ids.where(identical).select("rental_id", "_least.*", F.explode(F.sequence(F.lit(1), F.col("_k"))).alias("_copy"))
    reason = (F.when(F.col("_copy") > 1, "repeated_row")
              .when(F.col("rental_start_time").isNull() | F.col("rental_end_time").isNull(), "missing_time")
              .when(F.col("rental_end_time") < F.col("rental_start_time"), "end_before_start")
              .when(F.col("total_amount").isNull() | F.isnan("total_amount"), "missing_amount")
              .when(F.col("total_amount") < 0, "negative_amount"))
    conflicting = known.join(ids.where((F.col("_k") > 1) & ~identical).select("rental_id"), "rental_id", "left_semi")
    return _union([rows.where(F.col("rental_id").isNull()).select(*cols, F.lit("missing_id").alias("reject_reason")),
                   conflicting.select(*cols, F.lit("conflicting_id").alias("reject_reason")),
                   copies.select(*cols, reason.alias("reject_reason"))])


def strict_day_first_date(text: Column) -> Column:
    """``dd-MM-yyyy`` text as a date: exactly that shape and a real calendar day, else null."""
    ok = text.rlike(r"^[0-9]{2}-[0-9]{2}-[0-9]{4}\z")
    return F.when(ok, F.try_to_date(text, "dd-MM-yyyy"))


def strict_day_first_time(text: Column) -> Column:
    """``dd-MM-yyyy HH:mm:ss`` (or ``dd-MM-yyyy`` for midnight) as a wall-clock timestamp, else null."""
    pattern = r"^([0-9]{2})-([0-9]{2})-([0-9]{4})(?: ([0-9]{2}):([0-9]{2}):([0-9]{2}))?\z"
    ok = text.rlike(pattern)

    def part(i: int) -> Column:
        return F.regexp_extract(text, pattern, i)

    hms = [F.coalesce(F.nullif(part(i), F.lit("")), F.lit("0")).cast("int") for i in (4, 5, 6)]
    return F.when(ok, F.try_make_timestamp_ntz(part(3).cast("int"), part(2).cast("int"), part(1).cast("int"),
                                               hms[0], hms[1], hms[2].cast("decimal(16,6)")))


def normalize_vehicles(vehicles: DataFrame) -> DataFrame:
    """The vehicles' day-first text dates parsed strictly; text that is not a real date gives null."""
    return vehicles.select(
        "vehicle_id", "expiration_date",
        strict_day_first_date(F.col("expiration_date")).alias("expiration_date_value"),
        "last_update_timestamp",
        strict_day_first_time(F.col("last_update_timestamp")).alias("last_update_time"))


def vehicle_latest_snapshot(vehicles: DataFrame) -> DataFrame:
    """One row per vehicle: its most recently updated record, with the parsed update time.

    The winner is the maximum of (update time, active, the other columns), with
    unknown times and null ``active`` lowest. A maximum is associative, so
    merging later records into an earlier snapshot gives the same result as
    computing over all records, and partial aggregation keeps a vehicle with
    many records from skewing one task.
    """
    with_time = vehicles.withColumn("last_update_time", strict_day_first_time(F.col("last_update_timestamp")))
    if "last_update_time" in vehicles.columns:
        with_time = vehicles
    others = [c for c in VEHICLE_COLUMNS if c not in ("active", "vehicle_id")]
    order = F.struct(F.col("last_update_time").alias("t"), F.col("active").alias("a"),
                     *[F.col(c).alias(c) for c in others])
    best = with_time.groupBy("vehicle_id").agg(F.max(order).alias("_best"))
    return best.select(F.col("_best.a").alias("active"),
                       *[F.col(f"_best.{c}").alias(c) if c != "vehicle_id" else F.col("vehicle_id")
                         for c in VEHICLE_COLUMNS if c != "active"],
                       F.col("_best.t").alias("last_update_time"))


def merge_vehicle_snapshot(snapshot: DataFrame, records: DataFrame) -> DataFrame:
    """Upsert new vehicle records into a current snapshot: newer records replace older by vehicle_id."""
    cols = VEHICLE_COLUMNS + ["last_update_time"]
    fresh = records.withColumn("last_update_time", strict_day_first_time(F.col("last_update_timestamp")))
    return vehicle_latest_snapshot(snapshot.select(*cols).unionByName(fresh.select(*cols)))


def reject_summary(labelled: DataFrame) -> DataFrame:
    """``reject_reason, row_count, share``: rows per reject reason of :func:`clean_rentals`, clean rows as null.

    ``share`` is the fraction of all rows. One aggregation; the total comes
    from a one-row aggregate joined on a constant key.
    """
    per = labelled.groupBy("reject_reason").agg(F.count(F.lit(1)).alias("row_count"))
    total = per.agg(F.sum("row_count").alias("_t")).withColumn("_k", F.lit(1))
    return (per.withColumn("_k", F.lit(1)).join(F.broadcast(total), "_k")
            .select("reject_reason", "row_count", (F.col("row_count") / F.col("_t")).alias("share")))
