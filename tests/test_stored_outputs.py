"""Jobs that store tables: what they write is whole, and a repeated run leaves the same rows."""

from __future__ import annotations

import os
import uuid

import pytest

from conftest import assert_same_rows
from rentalytics.operators import profiling
from rentalytics.plans import batch, jobs
from rentalytics.sources import tables as T


@pytest.fixture
def folder(scratch):
    return f"{scratch}/stored-{uuid.uuid4().hex}"


def test_a_failed_write_keeps_the_stored_table(spark, folder):
    jobs.replace_table(spark.range(3), folder)
    with pytest.raises(Exception, match="made to fail"):
        jobs.replace_table(spark.range(5).selectExpr("if(id < 4, id, raise_error('made to fail')) AS id"), folder)
    assert spark.read.parquet(folder).count() == 3


def test_every_chart_table_is_stored(spark, data_dir, folder):
    tables = T.raw_tables(spark, os.path.join(data_dir, "sf0.001"))
    for _ in range(2):
        batch.write_charts(tables, folder)
    for name, chart in profiling.exploration_charts(tables).items():
        assert_same_rows(spark.read.parquet(f"{folder}/{name}").collect(), chart.collect())


def test_top_users_fail_on_a_user_with_two_names(spark):
    # Made-up user whose id stands for two people.
    rentals = spark.createDataFrame([("r1", "u1", 5.0)], "rental_id string, user_id string, total_amount double")
    users = spark.createDataFrame([("u1", "Ann", "Lee"), ("u1", "Bo", "Lee")],
                                  "user_id string, first_name string, last_name string")
    with pytest.raises(Exception, match="not one-to-one"):
        profiling.top_users_by_rentals(rentals, users).collect()


def test_exported_reports_hold_the_rows_they_count(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    counted = {r["report_name"]: r["row_count"] for r in jobs.report_suite_export_query(spark, root).collect()}
    assert counted == {name: getattr(batch, name)(spark, root).count() for name in jobs.REPORTS}
