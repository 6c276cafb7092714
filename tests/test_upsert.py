"""Merging landed files into the rentals table, and the daily metrics that follow it."""

from __future__ import annotations

import datetime as dt
import glob

import pytest

from conftest import assert_same_rows
from rentalytics.operators.metrics import daily_metrics
from rentalytics.plans import refresh
from rentalytics.sources.tables import RENTALS_SCHEMA
from rentalytics.streaming import upsert as U

TIMES = [dt.datetime(2024, 12, 30, h) for h in (2, 8, 14)]


def _line(rental, day, amount):
    return f"{rental},u1,v1,2024-01-{day:02d} 10:00:00,,1001,1002,{amount}"


# Made-up rentals: a repeated id, one without id, one without a start, and a day that only "d" is on.
RENTALS = [(i, "u0", "v0", s and dt.datetime(2024, 1, s, 9), None, 1, 2, a) for i, s, a in
           [("a", 1, 10.0), ("a", 1, 10.0), ("b", 2, 5.5), (None, 2, 1.0), ("c", None, 7.0), ("d", 3, None), ("e", 9, 2.0)]]
# Made-up arrivals: corrections, an id sent twice, a correction of a correction, a bad line, a header alone.
ARRIVALS = [
    (1, 0, "f1", 1, "header"), (2, 0, "f1", 2, _line("a", 1, 20)), (3, 0, "f1", 3, _line("x", 4, 1)), (4, 0, "f1", 4, _line("x", 5, 2)),
    (5, 0, "f2", 2, "a,b"), (6, 1, "f3", 1, "header"), (7, 2, "f4", 2, _line("x", 6, 3)), (8, 2, "f4", 3, _line("d", 1, 4)),
    (9, 2, "f5", 2, _line("c", 2, 4)), (10, 2, "f5", 3, _line("y", 99, 4))]


@pytest.fixture
def table(spark, tmp_path):
    """A started table, a function that merges what has arrived, and one that adds an arrival."""
    path = str(tmp_path)
    U.start_table(spark.createDataFrame(RENTALS, RENTALS_SCHEMA), f"{path}/rentals")

    def arrive(k):
        rows = [(i, TIMES[t], f, n, line) for i, t, f, n, line in ARRIVALS if t == k]
        spark.createDataFrame(rows, U.ARRIVALS).coalesce(1).write.mode("append").parquet(f"{path}/arrivals")

    def merge():
        stream = spark.readStream.schema(U.ARRIVALS).option("maxFilesPerTrigger", 1).parquet(f"{path}/arrivals")
        U.start_upserts(stream, f"{path}/rentals", f"{path}/checkpoint").awaitTermination()

    return f"{path}/rentals", arrive, merge


WANT = [(TIMES[0], 2, 3, 1, 1, 1, 7, 37.5), (TIMES[1], 1, 0, 0, 0, 0, 7, 37.5), (TIMES[2], 2, 3, 1, 0, 3, 7, 39.5)]


def test_log_and_table_after_a_crash_between_storing_and_committing(spark, table, monkeypatch):
    path, arrive, merge = table
    for k in range(3):
        arrive(k)
    store, crashes = U._merge, [0, 2]

    def crash(spark, path, version, step, lines):
        store(spark, path, version, step, lines)
        if version in crashes:
            crashes.remove(version)
            raise RuntimeError("stopped after storing")

    monkeypatch.setattr(U, "_merge", crash)
    for _ in range(2):
        with pytest.raises(Exception, match="stopped after storing"):
            merge()
    merge()
    merge()  # nothing new arrived
    assert_same_rows(U.upsert_log(spark, path).collect(), WANT)
    got = sorted((str(r["rental_id"]), str(r["rental_start_time"])[:10], r["total_amount"]) for r in U.current_rentals(spark, path).collect())
    assert got == [("None", "2024-01-02", 1.0), ("a", "2024-01-01", 20.0), ("b", "2024-01-02", 5.5), ("c", "2024-01-02", 4.0),
                   ("d", "2024-01-01", 4.0), ("e", "2024-01-09", 2.0), ("x", "2024-01-06", 3.0)]
    bad = U._part(spark, path, "quarantine").select("file_name", "line_no", "reason").collect()
    assert_same_rows(bad, [("f2", 2, "field_count"), ("f5", 3, "bad_time")])


def test_arrivals_of_one_trigger_merge_in_order(spark, table, tmp_path):
    path, _, merge = table
    rows = [(i, TIMES[t], f, n, line) for i, t, f, n, line in ARRIVALS]
    spark.createDataFrame(rows, U.ARRIVALS).coalesce(1).write.parquet(f"{tmp_path}/arrivals")
    merge()
    assert_same_rows(U.upsert_log(spark, path).collect(), WANT)


def test_refresh_rewrites_only_touched_days(spark, table, tmp_path):
    path, arrive, merge = table
    daily = f"{tmp_path}/daily"
    refresh.publish_daily_metrics(spark.createDataFrame(RENTALS, RENTALS_SCHEMA), daily)
    untouched = set(glob.glob(f"{daily}/rental_date=2024-01-09/*.parquet"))
    for k in range(3):
        arrive(k)
    merge()
    for _ in range(2):
        got = refresh.refresh_daily_metrics(spark, path, daily)
        assert_same_rows(got.drop("refreshed").collect(), daily_metrics(U.current_rentals(spark, path)).collect())
        marks = {str(r["rental_date"]): r["refreshed"] for r in got.collect()}
        assert marks == {"2024-01-01": True, "2024-01-02": True, "2024-01-06": True, "2024-01-09": False}
        assert untouched == set(glob.glob(f"{daily}/rental_date=2024-01-09/*.parquet")) and len(untouched) == 1
