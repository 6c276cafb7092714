"""Batch jobs: datasets equal their queries, reruns change nothing, raw zone files read back equal."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import functions as F

from conftest import assert_same_rows
from rentalytics.operators import metrics as M
from rentalytics.plans import jobs as J
from rentalytics.sources import tables as T


def _fresh(scratch, name):
    return os.path.join(scratch, f"{name}-{uuid.uuid4().hex}")


def _blank_to_null(df):
    return df.select(*[F.when(F.col(f.name) != "", F.col(f.name)).alias(f.name) if f.dataType.typeName() == "string"
                       else F.col(f.name) for f in df.schema.fields])


def test_raw_zone_round_trip(spark, data_dir, scratch):
    root = os.path.join(data_dir, "odd")
    zone = _fresh(scratch, "zone")
    tables = T.raw_tables(spark, root)
    written = {r["dataset"]: r["rows_written"] for r in J.raw_zone_ingest(tables, zone).collect()}
    loaded = J.raw_zone_tables(spark, zone)
    for name, df in tables.items():
        assert written[name] == df.count()
        assert_same_rows(_blank_to_null(loaded[name]).collect(), _blank_to_null(df).collect())
    counts = {r["dataset"]: (r["row_count"], r["column_count"]) for r in J.raw_zone_load(spark, zone).collect()}
    assert counts == {n: (df.count(), len(df.columns)) for n, df in tables.items()}


def test_publish_register_and_rerun(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    out = _fresh(scratch, "publish")
    tables = T.raw_tables(spark, root)
    metrics = M.all_metrics(tables["rental_transactions"], tables["users"], tables["vehicles"], tables["locations"])
    published = {r["table_name"]: r["row_count"] for r in J.parquet_publish(tables, out).collect()}
    assert published == {n: df.count() for n, df in metrics.items()}
    for name, df in metrics.items():
        back = spark.read.parquet(J.dataset_path(out, name))
        assert back.schema.simpleString() == df.schema.simpleString()
        assert_same_rows(back.collect(), df.collect())
    database = f"t_{uuid.uuid4().hex[:8]}"
    first = sorted(map(tuple, J.catalog_register(spark, database, f"{out}/processed").collect()))
    second = sorted(map(tuple, J.catalog_register(spark, database, f"{out}/processed").collect()))
    assert first == second
    assert {r[0]: r[2] for r in first} == published


def test_workflow_marks_every_table_queryable(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    rows = J.metrics_workflow_run(T.raw_tables(spark, root), _fresh(scratch, "flow"),
                                  f"t_{uuid.uuid4().hex[:8]}").collect()
    assert len(rows) == 7 and all(r["queryable"] for r in rows)
    assert {r["output_group"] for r in rows} == {J.VEHICLE_LOCATION_GROUP, J.USER_TRANSACTION_GROUP}


def test_raw_zone_files_do_not_grow_with_their_table(spark, data_dir, scratch, monkeypatch):
    zone = os.path.join(scratch, f"zone-{uuid.uuid4().hex}")
    monkeypatch.setattr(J, "CSV_ROWS_PER_FILE", 50)
    locations = T.locations(spark, os.path.join(data_dir, "sf0.01")).coalesce(1)
    J.raw_zone_ingest({"locations": locations}, zone)
    loaded = J.raw_zone_tables(spark, zone, ["locations"])["locations"]
    assert loaded.count() == locations.count() > 50
    assert all(r["count"] <= 50 for r in loaded.groupBy("_metadata.file_path").count().collect())


def test_jobs_read_rentals_once_for_tables_that_share_totals(spark, data_dir, scratch):
    t, read = T.raw_tables(spark, os.path.join(data_dir, "sf0.001")), spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rentals = t["rental_transactions"]
    n, rentals = rentals.count(), rentals.mapInArrow(counted, rentals.schema)
    J.vehicle_location_metrics_job(rentals, t["vehicles"], t["locations"], _fresh(scratch, "read_once"))
    assert read.value == 2 * n
    J.user_transaction_analysis_job(rentals, t["users"], _fresh(scratch, "read_once"))
    assert read.value == 5 * n
