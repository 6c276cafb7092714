"""Segments and models: their stated laws, and the z-scores against reference SQL."""

from __future__ import annotations

import os

import pytest

from conftest import assert_same_rows, duckdb_rows
from rentalytics.operators import metrics_sql, usage_sql
from rentalytics.plans import analytics


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_user_features_scaled_matches_sql(spark, data_dir, table_set):
    root = os.path.join(data_dir, table_set)
    want = duckdb_rows(root, usage_sql.user_features_scaled(metrics_sql.USER_METRICS))
    assert_same_rows(analytics.user_features_scaled(spark, root).collect(), want)


def test_user_segments_cover_every_row(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    n = analytics.user_features_scaled(spark, root).count()
    rows = analytics.user_segments(spark, root).orderBy("cluster").collect()
    assert sum(r["user_count"] for r in rows) == n
    assert [r["cluster"] for r in rows] == list(range(len(rows)))
    spent = [r["mean_total_spent"] for r in rows]
    assert spent == sorted(spent)


def test_user_activity_model_laws(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    rows = analytics.user_activity_model(spark, root).collect()
    assert rows
    for r in rows:
        assert 0.0 <= r["probability"] <= 1.0
        assert r["prediction"] == (1 if r["probability"] > 0.5 else 0)
        assert r["is_active"] in (0, 1)


def test_vehicle_type_model_laws(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    (row,) = analytics.vehicle_type_model(spark, root).collect()
    want = duckdb_rows(root, """
        SELECT count(*) FROM rental_transactions r JOIN vehicles v ON r.vehicle_id = v.vehicle_id
        WHERE v.vehicle_type IN ('basic', 'premium', 'high_end') AND r.total_amount IS NOT NULL
          AND r.rental_start_time IS NOT NULL AND r.rental_end_time IS NOT NULL""")[0][0]
    assert row["train_rows"] + row["test_rows"] == want
    assert 0.0 <= row["accuracy"] <= 1.0
