"""Seasonal decomposition and forecasts of each pickup location's weekly revenue series.

A series has one row per week, so its length is set by the calendar span,
not by the number of rentals: a hot location adds revenue to its weeks, not
rows. Decomposition is expressed with window functions partitioned by
location. The forecast fits a small model per series with
``applyInPandas``, one group per location, each a few hundred numbers.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PERIOD = 52
MIN_WEEKS = 104
HORIZON = 10


def seasonal_decomposition(weekly: DataFrame, period: int = PERIOD, min_weeks: int = MIN_WEEKS) -> DataFrame:
    """Multiplicative trend, seasonal index and residual per (pickup_location, week_end).

    The trend is the centred 2 x ``period`` moving average; the seasonal
    index of a position in the cycle is the mean ratio of revenue to trend at
    that position, normalised so the indices average 1. Series shorter than
    ``min_weeks`` or with a revenue that is not positive get nulls.
    """
    half = period // 2
    by_loc = Window.partitionBy("pickup_location")
    ordered = by_loc.orderBy("week_end")
    base = weekly.select(
        "pickup_location", "week_end", "revenue",
        (F.row_number().over(ordered) - 1).alias("_i"),
        F.count(F.lit(1)).over(by_loc).alias("_n"),
        F.min("revenue").over(by_loc).alias("_min"))
    around = ordered.rowsBetween(-half, half)
    ends = F.lag("revenue", half).over(ordered) + F.lead("revenue", half).over(ordered)
    qualifies = (F.col("_n") >= min_weeks) & (F.col("_min") > 0)
    inside = (F.col("_i") >= half) & (F.col("_i") <= F.col("_n") - 1 - half)
    trend = F.when(qualifies & inside, (F.sum("revenue").over(around) - F.lit(0.5) * ends) / F.lit(period))
    with_trend = base.withColumn("trend", trend).withColumn("_p", F.col("_i") % period)
    raw = (with_trend.where(F.col("trend").isNotNull())
           .groupBy("pickup_location", "_p").agg(F.avg(F.col("revenue") / F.col("trend")).alias("_raw")))
    seasonal = raw.withColumn("seasonal", F.col("_raw") / F.avg("_raw").over(Window.partitionBy("pickup_location")))
    out = with_trend.join(seasonal.select("pickup_location", "_p", "seasonal"), ["pickup_location", "_p"], "left")
    return out.select(
        "pickup_location", "week_end", "revenue", "trend",
        F.when(qualifies, F.col("seasonal")).alias("seasonal"),
        (F.col("revenue") / (F.col("trend") * F.col("seasonal"))).alias("residual"))


def _css_grid(d: np.ndarray, phi: np.ndarray, theta: np.ndarray) -> np.ndarray:
    """Conditional sum of squares of ARMA(1,1) residuals of ``d`` for each (phi, theta) pair."""
    e_prev = np.zeros_like(phi)
    total = np.zeros_like(phi)
    for t in range(1, len(d)):
        e = d[t] - phi * d[t - 1] - theta * e_prev
        total += e * e
        e_prev = e
    return total


def fit_arima_111(y: np.ndarray) -> tuple[float, float]:
    """``(phi, theta)`` of an ARIMA(1,1,1) without constant by conditional least squares.

    Both coefficients are kept inside (-0.99, 0.99), so the fitted model is
    stationary and invertible. A coarse grid is refined twice around its best
    point.
    """
    d = np.diff(y)
    if len(d) < 3 or not np.any(d):
        return 0.0, 0.0
    scale = np.abs(d).max()
    d = d / scale
    lo_p, hi_p, lo_t, hi_t = -0.99, 0.99, -0.99, 0.99
    best = (0.0, 0.0)
    for _ in range(3):
        ps, ts = np.meshgrid(np.linspace(lo_p, hi_p, 41), np.linspace(lo_t, hi_t, 41))
        css = _css_grid(d, ps.ravel(), ts.ravel())
        k = int(np.nanargmin(css))
        best = (float(ps.ravel()[k]), float(ts.ravel()[k]))
        step_p, step_t = (hi_p - lo_p) / 40, (hi_t - lo_t) / 40
        lo_p, hi_p = max(-0.99, best[0] - 2 * step_p), min(0.99, best[0] + 2 * step_p)
        lo_t, hi_t = max(-0.99, best[1] - 2 * step_t), min(0.99, best[1] + 2 * step_t)
    return best


def forecast_arima_111(y: np.ndarray, horizon: int = HORIZON) -> np.ndarray:
    """``horizon`` future levels of ``y`` from a fitted ARIMA(1,1,1)."""
    phi, theta = fit_arima_111(y)
    d = np.diff(y)
    e = 0.0
    for t in range(1, len(d)):
        e = d[t] - phi * d[t - 1] - theta * e
    out = np.empty(horizon)
    level, change = float(y[-1]), phi * float(d[-1]) + theta * e if len(d) else 0.0
    for h in range(horizon):
        if h > 0:
            change = phi * change
        level += change
        out[h] = level
    return out


def revenue_forecast(weekly: DataFrame, horizon: int = HORIZON, min_weeks: int = MIN_WEEKS) -> DataFrame:
    """``pickup_location, step, week_end, forecast`` for each series of at least ``min_weeks`` weeks."""
    def per_series(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("week_end")
        if len(pdf) < min_weeks:
            return pd.DataFrame({"pickup_location": pd.Series([], dtype="int64"),
                                 "step": pd.Series([], dtype="int32"),
                                 "week_end": pd.Series([], dtype="object"),
                                 "forecast": pd.Series([], dtype="float64")})
        values = forecast_arima_111(pdf["revenue"].to_numpy(dtype=float), horizon)
        last = pd.Timestamp(pdf["week_end"].iloc[-1])
        return pd.DataFrame({
            "pickup_location": pdf["pickup_location"].iloc[0],
            "step": np.arange(1, horizon + 1, dtype=np.int32),
            "week_end": [(last + pd.Timedelta(days=7 * s)).date() for s in range(1, horizon + 1)],
            "forecast": values,
        })

    return weekly.select("pickup_location", "week_end", "revenue").groupBy("pickup_location").applyInPandas(
        per_series, "pickup_location bigint, step int, week_end date, forecast double")
