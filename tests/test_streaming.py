"""Streaming jobs: final state equals the batch answer, and a restart neither loses nor repeats rows."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import DataFrame
from rentalytics.sources import tables as T
from rentalytics.streaming import ingest as I
from rentalytics.streaming import runner as R


def _rentals(spark, start_day: int, n: int):
    rows = []
    for i in range(n):
        day = dt.datetime(2024, 1, 1 + (start_day + i) % 20, (i * 7) % 24, i % 60)
        rows.append((f"r{start_day}-{i}", "u1", "v1", day, day + dt.timedelta(hours=2), 1000 + i % 3, 1001,
                     float(i % 5) * 10.25 if i % 11 else None))
    # A made-up late row and an exact repeat of the first row.
    rows.append(("late", "u2", "v2", dt.datetime(2023, 12, 1, 9, 30), dt.datetime(2023, 12, 1, 11), 1000, 1000, 5.0))
    rows.append(rows[0])
    return spark.createDataFrame(rows, T.RENTALS_SCHEMA)


def test_a_chosen_state_store_stays(spark):
    with R.rocksdb_state(spark):
        assert spark.conf.get(R.STATE_STORE) == R.ROCKSDB
    assert R.STATE_STORE not in spark.conf.getAll
    chosen = R.ROCKSDB.replace("RocksDB", "HDFSBacked")
    spark.conf.set(R.STATE_STORE, chosen)
    try:
        with R.rocksdb_state(spark):
            assert spark.conf.get(R.STATE_STORE) == chosen
    finally:
        spark.conf.unset(R.STATE_STORE)


def test_ingest_restart_processes_each_line_once(spark, scratch):
    run = os.path.join(scratch, f"ingest-{uuid.uuid4().hex}")
    os.makedirs(f"{run}/landing/raw")
    header = "rental_id,user_id,vehicle_id,rental_start_time,rental_end_time,pickup_location,dropoff_location,total_amount"

    def land(name, records):
        with open(f"{run}/landing/raw/{name}", "w") as fh:
            fh.write("\n".join([header] + records) + "\n")

    def run_once():
        I.start_ingest(I.landed_files_stream(spark, f"{run}/landing"), f"{run}/rentals", f"{run}/quarantine",
                       f"{run}/checkpoint").awaitTermination()

    land("a.csv", ["x1,u,v,2024-01-01 10:00:00,2024-01-01 11:00:00,1,2,5.5", "x2,u,v,bad,,1,2,5"])
    run_once()
    land("b.csv", ["x3,u,v,2024-01-02 10:00:00,,1,2,", "x4,u,v,2024-01-02 10:00:00,2024-01-02 11:00:00,1,2,-1"])
    run_once()
    run_once()
    got = sorted((r["file_name"], r["line_no"], r["rental_id"]) for r in I.ingested(spark, f"{run}/rentals").collect())
    assert got == [("raw/a.csv", 2, "x1"), ("raw/b.csv", 2, "x3")]
    bad = sorted((r["file_name"], r["line_no"], r["reason"])
                 for r in spark.read.parquet(f"{run}/quarantine").collect())
    assert bad == [("raw/a.csv", 3, "bad_time"), ("raw/b.csv", 3, "negative_amount")]


def test_many_waiting_files_are_ingested_in_few_triggers(spark, scratch):
    run = os.path.join(scratch, f"ingest-{uuid.uuid4().hex}")
    os.makedirs(f"{run}/landing/raw")
    for k in range(41):
        with open(f"{run}/landing/raw/{k}.csv", "w") as fh:
            fh.write(f"header\nx{k},u,v,2024-01-01 10:00:00,2024-01-01 11:00:00,1,2,5.5\n")
    I.start_ingest(I.landed_files_stream(spark, f"{run}/landing"), f"{run}/rentals", f"{run}/quarantine",
                   f"{run}/checkpoint").awaitTermination()
    assert sorted(r["rental_id"] for r in I.ingested(spark, f"{run}/rentals").collect()) == sorted(f"x{k}" for k in range(41))
    assert len([name for name in os.listdir(f"{run}/rentals") if name.startswith("batch_id=")]) == 14
