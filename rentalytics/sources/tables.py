"""Declared schemas of the raw tables and readers for a folder of Parquet tables.

Schemas are declared rather than inferred: string ids that look like numbers
(``0123456789``) must stay strings, and postal codes keep their type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RENTALS_SCHEMA = T.StructType([
    T.StructField("rental_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("vehicle_id", T.StringType()),
    T.StructField("rental_start_time", T.TimestampNTZType()),
    T.StructField("rental_end_time", T.TimestampNTZType()),
    T.StructField("pickup_location", T.LongType()),
    T.StructField("dropoff_location", T.LongType()),
    T.StructField("total_amount", T.DoubleType()),
])

USERS_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("phone_number", T.StringType()),
    T.StructField("driver_license_number", T.StringType()),
    T.StructField("driver_license_expiry", T.DateType()),
    T.StructField("creation_date", T.DateType()),
    T.StructField("is_active", T.IntegerType()),
])

VEHICLES_SCHEMA = T.StructType([
    T.StructField("active", T.IntegerType()),
    T.StructField("vehicle_license_number", T.StringType()),
    T.StructField("registration_name", T.StringType()),
    T.StructField("license_type", T.StringType()),
    T.StructField("expiration_date", T.StringType()),
    T.StructField("permit_license_number", T.StringType()),
    T.StructField("certification_date", T.DateType()),
    T.StructField("vehicle_year", T.IntegerType()),
    T.StructField("base_telephone_number", T.StringType()),
    T.StructField("base_address", T.StringType()),
    T.StructField("vehicle_id", T.StringType()),
    T.StructField("last_update_timestamp", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("vehicle_type", T.StringType()),
])

LOCATIONS_SCHEMA = T.StructType([
    T.StructField("location_id", T.LongType()),
    T.StructField("location_name", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("zip_code", T.IntegerType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

LANDING_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

SCHEMAS = {
    "rental_transactions": RENTALS_SCHEMA,
    "users": USERS_SCHEMA,
    "vehicles": VEHICLES_SCHEMA,
    "locations": LOCATIONS_SCHEMA,
    "landing_lines": LANDING_LINES_SCHEMA,
}

# The documented key of each raw table.
KEYS = {
    "rental_transactions": "rental_id",
    "users": "user_id",
    "vehicles": "vehicle_id",
    "locations": "location_id",
}

RAW_TABLES = ("rental_transactions", "users", "vehicles", "locations")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its declared column order.

    Parquet carries its own types; selecting the declared columns keeps the
    column order stable and lets the scan prune everything a plan never uses.
    """
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    schema = SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def rentals(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "rental_transactions")


def users(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "users")


def vehicles(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "vehicles")


def locations(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "locations")


def landing_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landing_lines")


def raw_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The four raw tables of the marketplace, by name."""
    return {name: read_table(spark, root, name) for name in RAW_TABLES}
