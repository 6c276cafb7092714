"""Weekly series: decomposition against reference SQL, forecasts against their laws."""

from __future__ import annotations

import datetime as dt
import math
import os

import numpy as np
import pytest

from conftest import assert_same_rows, duckdb_rows
from rentalytics.operators import timeseries as TS
from rentalytics.operators import usage_sql
from rentalytics.plans import analytics


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_seasonal_decomposition_matches_sql(spark, data_dir, table_set):
    root = os.path.join(data_dir, table_set)
    got = analytics.seasonal_decomposition(spark, root).collect()
    assert_same_rows(got, duckdb_rows(root, usage_sql.SEASONAL_DECOMPOSITION))


def _weekly(spark, series):
    start = dt.date(2023, 1, 1)
    rows = [(loc, start + dt.timedelta(days=7 * i), float(v), 1) for loc, values in series.items()
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "pickup_location bigint, week_end date, revenue double, rental_count bigint")


def test_decomposition_finds_the_parts_of_a_long_series(spark):
    # Made-up series of three years: a straight trend times a yearly pattern of mean 1.
    season = 1 + 0.3 * np.sin(2 * np.pi * np.arange(52) / 52)
    weeks = np.arange(156)
    series = (1000 + 2 * weeks) * season[weeks % 52]
    rows = sorted(TS.seasonal_decomposition(_weekly(spark, {1: series, 2: series[:103]})).collect(),
                  key=lambda r: (r["pickup_location"], r["week_end"]))
    assert all(r["trend"] is None and r["seasonal"] is None for r in rows[156:])
    moving = [(series[i - 26:i + 27].sum() - (series[i - 26] + series[i + 26]) / 2) / 52 for i in range(26, 130)]
    assert [r["trend"] is None for r in rows[:156]] == [not 26 <= i < 130 for i in range(156)]
    assert np.allclose([r["trend"] for r in rows[26:130]], moving, rtol=1e-9)
    assert np.allclose([r["seasonal"] for r in rows[:156]], season[weeks % 52], atol=0.01)
    assert np.allclose([r["residual"] for r in rows[26:130]], 1, atol=0.02)


def test_forecast_laws(spark):
    rng = np.random.default_rng(7)
    noisy = 1000 + np.cumsum(rng.normal(0, 50, 110))
    weekly = _weekly(spark, {1: [250.0] * 110, 2: list(noisy), 3: [10.0] * 50})
    rows = TS.revenue_forecast(weekly).collect()
    by_loc = {}
    for r in rows:
        by_loc.setdefault(r["pickup_location"], []).append(r)
    assert set(by_loc) == {1, 2}
    for loc, rs in by_loc.items():
        rs.sort(key=lambda r: r["step"])
        assert [r["step"] for r in rs] == list(range(1, 11))
        last = dt.date(2023, 1, 1) + dt.timedelta(days=7 * 109)
        assert [r["week_end"] for r in rs] == [last + dt.timedelta(days=7 * s) for s in range(1, 11)]
        assert all(math.isfinite(r["forecast"]) for r in rs)
    assert all(r["forecast"] == 250.0 for r in by_loc[1])


def test_arima_recovers_an_ar_coefficient():
    rng = np.random.default_rng(3)
    d = np.zeros(400)
    for t in range(1, 400):
        d[t] = 0.6 * d[t - 1] + rng.normal()
    phi, theta = TS.fit_arima_111(np.cumsum(d))
    assert abs(phi + theta - 0.6) < 0.15
