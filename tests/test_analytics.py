"""Analyses without exact SQL: checked against brute force or their stated error bounds."""

from __future__ import annotations

import os

import numpy as np
import pytest

from conftest import assert_same_rows, duckdb_rows
from rentalytics.operators import metrics_sql, usage_sql
from rentalytics.operators.ranking import value_ranks
from rentalytics.plans import analytics, batch

CASES = {
    "weekly_revenue": (analytics.weekly_revenue, usage_sql.WEEKLY_REVENUE),
    "vehicle_utilization": (analytics.vehicle_utilization, usage_sql.VEHICLE_UTILIZATION),
    "geographic_performance": (analytics.geographic_performance,
                               usage_sql.geographic_performance(metrics_sql.LOCATION_METRICS)),
    "location_flows": (analytics.location_flows, usage_sql.LOCATION_FLOWS),
    "user_vehicle_baskets": (analytics.user_vehicle_baskets, usage_sql.USER_VEHICLE_BASKETS),
}


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_dir, table_set, name):
    root = os.path.join(data_dir, table_set)
    fn, sql = CASES[name]
    assert_same_rows(fn(spark, root).collect(), duckdb_rows(root, sql))


def _dense_pagerank(edges, nodes, reset=0.15):
    """Power iteration on the full Google matrix, with dangling mass spread evenly."""
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for s, d, w in edges:
        m[idx[d], idx[s]] += w
    out = m.sum(axis=0)
    dangling = out == 0
    p = np.divide(m, out, out=np.zeros_like(m), where=~dangling)
    r = np.full(n, 1.0 / n)
    for _ in range(5000):
        nxt = reset / n + (1 - reset) * (p @ r + r[dangling].sum() / n)
        if np.abs(nxt - r).max() < 1e-15:
            break
        r = nxt
    return {v: r[idx[v]] for v in nodes}


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_pagerank_matches_dense_power_iteration(spark, data_dir, table_set):
    root = os.path.join(data_dir, table_set)
    got = {r["location_id"]: r["rank"] for r in analytics.location_pagerank(spark, root).collect()}
    edges = duckdb_rows(root, "SELECT pickup_location, dropoff_location, count(*) FROM rental_transactions "
                              "WHERE pickup_location IS NOT NULL AND dropoff_location IS NOT NULL GROUP BY ALL")
    nodes = [r[0] for r in duckdb_rows(root, "SELECT DISTINCT x FROM (SELECT pickup_location AS x FROM "
                                             "rental_transactions UNION ALL SELECT dropoff_location FROM "
                                             "rental_transactions) WHERE x IS NOT NULL")]
    want = _dense_pagerank(edges, nodes)
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1) < 1e-9
    for k, v in want.items():
        assert abs(got[k] - v) <= 1e-6 * v


def test_daily_unique_users_within_bound(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    got = {r[0]: (r[1], r[2]) for r in analytics.daily_unique_users_approx(spark, root).collect()}
    exact = {r[0]: (r[1], r[2]) for r in duckdb_rows(
        root, "SELECT rental_start_time::DATE, count(rental_id), count(DISTINCT user_id) FROM rental_transactions "
              "WHERE rental_start_time IS NOT NULL GROUP BY 1")}
    assert set(got) == set(exact)
    for day, (n, users) in exact.items():
        assert got[day][0] == n
        if users < 20:
            assert got[day][1] == users
        else:
            assert abs(got[day][1] - users) <= 0.05 * users


def test_amount_quantiles_within_rank_error(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    values = np.sort(np.array([r[0] for r in duckdb_rows(
        root, "SELECT total_amount FROM rental_transactions WHERE total_amount IS NOT NULL")]))
    n = len(values)
    rows = analytics.amount_quantiles_approx(spark, root).orderBy("quantile").collect()
    assert [r["quantile"] for r in rows] == [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
    amounts = [r["amount"] for r in rows]
    assert amounts == sorted(amounts)
    for r in rows:
        lo = np.searchsorted(values, r["amount"], side="left") + 1
        hi = np.searchsorted(values, r["amount"], side="right")
        assert hi >= lo
        target = r["quantile"] * n
        assert lo <= target + 0.01 * n and hi >= target - 0.01 * n


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_spending_percentile_within_one_point(spark, data_dir, table_set):
    root = os.path.join(data_dir, table_set)
    exact = {}
    exact_rows = batch.user_metrics(spark, root).select("total_spent", "spending_percentile").collect()
    for r in exact_rows:
        exact[r[0]] = r[1]
    got = analytics.spending_percentile_approx(spark, root).collect()
    assert len(got) == len(exact_rows)
    by_value = {}
    for r in got:
        assert abs(r["spending_percentile"] - exact[r["total_spent"]]) <= 1.0
        by_value.setdefault(r["total_spent"], set()).add(r["spending_percentile"])
    assert all(len(v) == 1 for v in by_value.values())


def test_ranks_do_not_depend_on_the_number_of_buckets(spark):
    df = spark.range(20_000).selectExpr("if(id % 50 = 0, null, round(id * 7919 % 6007 / 7.0, 2)) as v")
    few, many = (sorted(map(tuple, value_ranks(df, "v", b).collect()), key=str) for b in (8, 5000))
    assert few == many
