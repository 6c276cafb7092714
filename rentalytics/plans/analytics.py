"""Usage, network, approximate, basket and model analyses as runnable (spark, root) functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentalytics.operators import approx as A
from rentalytics.operators import baskets as B
from rentalytics.operators import metrics as M
from rentalytics.operators import network as N
from rentalytics.operators import segments as S
from rentalytics.operators import timeseries as TS
from rentalytics.operators import usage as U
from rentalytics.sources import tables as T


def weekly_revenue(spark: SparkSession, root: str) -> DataFrame:
    return U.weekly_revenue(T.rentals(spark, root))


def vehicle_utilization(spark: SparkSession, root: str) -> DataFrame:
    return U.vehicle_utilization(T.rentals(spark, root), T.vehicles(spark, root))


def geographic_performance(spark: SparkSession, root: str) -> DataFrame:
    return U.geographic_performance(M.location_metrics(T.rentals(spark, root), T.locations(spark, root)))


def location_flows(spark: SparkSession, root: str) -> DataFrame:
    return U.location_flows(T.rentals(spark, root))


def location_pagerank(spark: SparkSession, root: str) -> DataFrame:
    return N.pagerank(T.rentals(spark, root))


def daily_unique_users_approx(spark: SparkSession, root: str) -> DataFrame:
    return A.daily_unique_users(T.rentals(spark, root))


def spending_percentile_approx(spark: SparkSession, root: str) -> DataFrame:
    return A.spending_percentiles(M.user_rows(T.rentals(spark, root), T.users(spark, root)))


def amount_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return A.amount_quantiles(T.rentals(spark, root))


def user_vehicle_baskets(spark: SparkSession, root: str) -> DataFrame:
    return B.user_vehicle_baskets(T.rentals(spark, root))


def frequent_itemsets(spark: SparkSession, root: str) -> DataFrame:
    return B.frequent_itemsets(user_vehicle_baskets(spark, root))


def association_rules(spark: SparkSession, root: str) -> DataFrame:
    return B.association_rules(frequent_itemsets(spark, root))


def user_features_scaled(spark: SparkSession, root: str) -> DataFrame:
    return S.scaled_features(M.user_rows(T.rentals(spark, root), T.users(spark, root)))


def user_segments(spark: SparkSession, root: str) -> DataFrame:
    return S.segments(M.user_rows(T.rentals(spark, root), T.users(spark, root)))


def user_activity_model(spark: SparkSession, root: str) -> DataFrame:
    return S.activity_scores(M.user_rows(T.rentals(spark, root), T.users(spark, root)))


def vehicle_type_model(spark: SparkSession, root: str) -> DataFrame:
    return S.vehicle_type_accuracy(S.vehicle_type_examples(T.rentals(spark, root), T.vehicles(spark, root)))


def seasonal_decomposition(spark: SparkSession, root: str) -> DataFrame:
    return TS.seasonal_decomposition(weekly_revenue(spark, root))


def revenue_forecast(spark: SparkSession, root: str) -> DataFrame:
    return TS.revenue_forecast(weekly_revenue(spark, root))
