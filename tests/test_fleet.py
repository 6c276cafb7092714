"""Vehicle movements, clashes, retention, the vehicle dimension and the wide rentals table."""

from __future__ import annotations

import math
import os
from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pytest

from conftest import assert_same_rows, duckdb_rows
from rentalytics.operators import fleet_sql, places, quality, quality_sql
from rentalytics.plans import fleet as plans
from rentalytics.sources import tables as T

CASES = {
    "double_bookings": (plans.vehicle_double_bookings, fleet_sql.DOUBLE_BOOKINGS),
    "relocations": (plans.vehicle_relocations, fleet_sql.RELOCATIONS),
    "retention": (plans.user_retention_cohorts, fleet_sql.RETENTION_COHORTS),
    "vehicle_status": (plans.rental_vehicle_status, fleet_sql.VEHICLE_STATUS),
    "vehicles_out": (plans.location_vehicles_out, fleet_sql.VEHICLES_OUT),
    "nearest": (plans.nearest_locations, fleet_sql.NEAREST_LOCATIONS),
    "totals": (plans.dashboard_cube_build, fleet_sql.RENTAL_TOTALS),
    "survival": (plans.user_lifetime_survival, fleet_sql.USER_SURVIVAL),
}


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_dir, table_set, name):
    root = os.path.join(data_dir, table_set)
    fn, sql = CASES[name]
    assert_same_rows(fn(spark, root).collect(), duckdb_rows(root, sql))


def test_split_stores_every_rental_and_repeats(spark, data_dir, scratch):
    root = os.path.join(data_dir, "odd")
    want = duckdb_rows(root, f"SELECT reject_reason, CASE WHEN reject_reason IS NULL THEN 'clean' ELSE 'quarantine' END, "
                             f"count(*) FROM ({quality_sql.CLEAN_RENTALS}) c GROUP BY 1, 2")
    for _ in range(2):
        got = plans.split_clean_rentals(T.rentals(spark, root), f"{scratch}/split/clean", f"{scratch}/split/bad")
        assert_same_rows(got.collect(), want)


def vehicle(spark, rows):
    """Vehicle records from (record_id, vehicle_id, last_update_timestamp, active, brand), other columns null."""
    few = spark.createDataFrame(
        rows, "record_id long, vehicle_id string, last_update_timestamp string, active int, brand string")
    empty = spark.createDataFrame([], T.VEHICLES_SCHEMA)
    return few.unionByName(empty, allowMissingColumns=True)


def test_snapshot_keeps_the_latest_record(spark):
    # Dates are day first: the first of February is later than the second of January.
    stored = vehicle(spark, [(None, "a", "02-01-2024", 1, "old"), (None, "a", "01-02-2024", 0, "new"),
                             (None, "b", "no date", 1, "undated"), (None, "b", "01-01-2000", 1, "dated")])
    found = quality.vehicle_latest_snapshot(stored.drop("record_id")).collect()
    assert sorted((r.vehicle_id, r.brand) for r in found) == [("a", "new"), ("b", "dated")]


def test_rental_mart_holds_each_clean_rental_once(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    got = plans.rental_mart_build(spark, root).collect()
    want = duckdb_rows(root, f"""
        WITH l AS (SELECT location_id, city, state FROM locations QUALIFY row_number() OVER (
                   PARTITION BY location_id ORDER BY location_name NULLS LAST, city NULLS LAST, state NULLS LAST) = 1)
        SELECT rental_id, strftime(rental_start_time, '%Y-%m'), total_amount, p.city, p.state, d.city, d.state
        FROM ({quality_sql.CLEAN_RENTALS}) c LEFT JOIN l p ON pickup_location = p.location_id
        LEFT JOIN l d ON dropoff_location = d.location_id WHERE reject_reason IS NULL""")
    assert_same_rows([(r.rental_id, r.rental_month, r.total_amount, r.pickup_city, r.pickup_state, r.dropoff_city,
                       r.dropoff_state) for r in got], want)
    brands = {r.vehicle_id: r.brand for r in plans.vehicle_latest_snapshot_merge(spark, root).collect()}
    assert all(r.brand == brands.get(r.vehicle_id) for r in got if r.vehicle_id is not None)


def test_revenue_pagerank_solves_its_equation(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    rows = duckdb_rows(root, "SELECT pickup_location, dropoff_location, total_amount FROM rental_transactions")
    ids = sorted({v for r in rows for v in r[:2] if v is not None})
    at = {v: i for i, v in enumerate(ids)}
    w = np.zeros((len(ids), len(ids)))
    for u, v, amount in rows:
        if None not in (u, v, amount) and 0 < amount < float("inf"):
            w[at[u], at[v]] += amount
    out = w.sum(1, keepdims=True)
    p = np.where(out > 0, w / np.where(out > 0, out, 1), 1 / len(ids))
    want = np.linalg.solve(np.eye(len(ids)) - 0.85 * p.T, np.full(len(ids), 0.15 / len(ids)))
    got = {r.location_id: r.rank for r in plans.location_pagerank_weighted_revenue(spark, root).collect()}
    assert sorted(got) == ids
    assert np.allclose([got[v] for v in ids], want, rtol=1e-6, atol=0)


def test_dates_with_a_line_break_are_no_dates(spark):
    # Made-up update times: one as it should be, one followed by a line break.
    rows = spark.createDataFrame([("01-02-2024",), ("01-02-2024\n",)], "t string")
    assert rows.where(quality.strict_day_first_time(rows.t).isNotNull()).count() == 1
    assert rows.where(quality.strict_day_first_date(rows.t).isNotNull()).count() == 1


def test_neighbours_across_the_date_line_and_the_poles(spark, tmp_path):
    # Made-up places: a crowd within metres, pairs on either side of the date line and around a pole, ties, repeated and bad points.
    rng = np.random.default_rng(6)
    rows = [(k, 48 + float(x), 11 + float(y)) for k, (x, y) in enumerate(rng.normal(0, 1e-4, (60, 2)))]
    rows += [(100 + k, float(x), float(y)) for k, (x, y) in enumerate(zip(rng.uniform(-90, 90, 80), rng.uniform(-180, 180, 80)))]
    rows += [(200, 1.0, 179.999), (201, 1.0, -179.999), (202, 1.0, 180.0), (203, 1.0, -180.0), (204, 89.9, 0.0), (205, 89.9, 180.0),
             (206, 89.9, 90.0), (207, 91.0, 0.0), (208, None, 0.0), (5, -40.0, 20.0), (5, -40.0, 20.0), (209, 48.0, 11.0), (210, 48.0, 11.0)]
    rows = [(i, f"n{i}", "a", "c", "s", 1, lat, lon) for i, lat, lon in rows]
    spark.createDataFrame(rows, T.SCHEMAS["locations"]).write.parquet(f"{tmp_path}/parts")
    spark.read.parquet(f"{tmp_path}/parts").toPandas().to_parquet(f"{tmp_path}/locations.parquet")
    for kept in (rows, rows[:4]):
        got = places.nearest_locations(spark.createDataFrame(kept, T.SCHEMAS["locations"])).collect()
        if kept is rows:
            assert_same_rows(got, duckdb_rows(str(tmp_path), fleet_sql.NEAREST_LOCATIONS))
        else:
            assert len(got) == 12


def test_rejected_rentals_keep_their_first_reason(spark):
    def rental(rental_id, user_id="u", amount=1.0, hours=1):
        start = datetime(2024, 1, 1)
        return rental_id, user_id, None, start, hours and start + timedelta(hours=hours), 1, None, amount

    # Made-up rentals with missing, repeated and conflicting values; zero equals its negative and no number equals itself.
    rows = ([rental(None)] * 2 + [rental("twice", None)] * 2 + [rental("zero", amount=0.0), rental("zero", amount=-0.0)]
            + [rental("nan", amount=math.nan)] * 2 + [rental("known"), rental("known", None), rental("known")]
            + [rental("open", hours=None), rental("back", hours=-1, amount=None), rental("debt", amount=-1.0)])
    found = quality.clean_rentals(spark.createDataFrame(rows, T.RENTALS_SCHEMA)).collect()
    assert Counter((r.rental_id, r.reject_reason) for r in found) == {
        (None, "missing_id"): 2, ("twice", None): 1, ("twice", "repeated_row"): 1, ("zero", None): 1,
        ("zero", "repeated_row"): 1, ("nan", "missing_amount"): 1, ("nan", "repeated_row"): 1,
        ("known", "conflicting_id"): 3, ("open", "missing_time"): 1, ("back", "end_before_start"): 1,
        ("debt", "negative_amount"): 1}
    assert {math.copysign(1, r.total_amount) for r in found if r.rental_id == "zero"} == {1}
