"""Batch jobs that publish metric tables, register them for SQL and export reports.

Every job takes its input tables and an output root and replaces each
dataset it writes whole (``mode("overwrite")``), so rerunning a job after a
stop at any point rewrites the same datasets. Row counts are read back from
the written files, so they report what was stored, not what was planned.

The ``*_query`` functions run a job on a folder of raw tables into a fresh
run folder below the session's ``spark.checkpoint.dir``, the folder shared by
the cluster, and return the job's result table.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T_

from rentalytics.operators import metrics as M
from rentalytics.operators import reports as R
from rentalytics.operators.lineage import checkpoint_dir
from rentalytics.sources import tables as T

log = logging.getLogger(__name__)

VEHICLE_LOCATION_GROUP = "vehicle_location_metrics"
USER_TRANSACTION_GROUP = "user_transaction_analysis"
VEHICLE_LOCATION_TABLES = ["location_metrics", "vehicle_type_metrics", "brand_metrics"]
USER_TRANSACTION_TABLES = ["daily_metrics", "user_metrics", "hourly_metrics", "day_of_week_metrics"]
OUTPUT_GROUPS = {**{t: VEHICLE_LOCATION_GROUP for t in VEHICLE_LOCATION_TABLES},
                 **{t: USER_TRANSACTION_GROUP for t in USER_TRANSACTION_TABLES}}

# Header CSV for exported reports; values are written exactly, padding included.
EXPORT_OPTIONS = {"header": "true", "escape": '"', "multiLine": "true",
                  "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

REPORTS = {
    "top_revenue_locations": (R.top_revenue_locations, "location_metrics"),
    "most_rented_vehicle_types": (R.most_rented_vehicle_types, "vehicle_type_metrics"),
    "top_spending_users": (R.top_spending_users, "user_metrics"),
    "daily_trends": (R.daily_trends, "daily_metrics"),
    "hourly_patterns": (R.hourly_patterns, "hourly_metrics"),
    "day_of_week_patterns": (R.day_of_week_patterns, "day_of_week_metrics"),
    "brand_performance": (R.brand_performance, "brand_metrics"),
    "city_performance": (R.city_performance, "location_metrics"),
}


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run of ``name`` below the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/runs/{name}-{uuid.uuid4().hex}"


def dataset_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/processed/{OUTPUT_GROUPS[table]}/{table}"


def _write_parquet(df: DataFrame, path: str) -> int:
    df.write.mode("overwrite").option("compression", "snappy").parquet(path)
    return df.sparkSession.read.parquet(path).count()


def replace_table(table: DataFrame, path: str) -> DataFrame:
    """Store ``table`` as the Parquet table at ``path``, which it may be derived from, and read it back.

    The new version is written beside the old one and takes its name only when
    complete. The old version stays in a folder named ``<path>-before-<id>``, so a
    failure at any point loses neither.
    """
    spark, version = table.sparkSession, uuid.uuid4().hex
    path = path.rstrip("/")
    written = f"{path}-new-{version}"
    table.write.parquet(written)
    moves = [(written, path)]
    if _exists(spark, path):
        moves.insert(0, (path, f"{path}-before-{version}"))
    for source, target in moves:
        fs, source_path = _hadoop_fs(spark, source)
        if not fs.rename(source_path, _hadoop_fs(spark, target)[1]):
            raise OSError(f"could not rename {source} to {target}")
    return spark.read.parquet(path)


def _counts(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


@contextmanager
def _computed_once(table: DataFrame) -> Iterator[DataFrame]:
    """``table``, kept on the executors' disks from its first use to the end of the block."""
    kept = table.persist(StorageLevel.DISK_ONLY)
    try:
        yield kept
    finally:
        kept.unpersist()


def vehicle_location_metrics_job(rentals: DataFrame, vehicles: DataFrame, locations: DataFrame,
                                 root: str) -> DataFrame:
    """Write location, vehicle-type and brand metrics as Parquet under ``root``; ``table_name, row_count``."""
    with _computed_once(M.per_vehicle_partials(rentals)) as per_vehicle:
        built = {
            "location_metrics": M.location_metrics(rentals, locations),
            "vehicle_type_metrics": M.vehicle_type_totals(per_vehicle, vehicles),
            "brand_metrics": M.brand_totals(per_vehicle, vehicles),
        }
        rows = [(name, _write_parquet(df, dataset_path(root, name))) for name, df in built.items()]
    return _counts(rentals.sparkSession, rows, "table_name string, row_count bigint")


def user_transaction_analysis_job(rentals: DataFrame, users: DataFrame, root: str) -> DataFrame:
    """Write daily, user, hourly and weekday metrics as Parquet under ``root``; ``table_name, row_count``."""
    with (_computed_once(M.per_hour_partials(rentals)) as per_hour,
          _computed_once(M.user_rows(rentals, users)) as user_rows):
        log.info("input rows: rentals=%d users=%d", per_hour.agg(F.sum("rows")).first()[0] or 0, users.count())
        built = {
            "daily_metrics": M.daily_metrics(rentals),
            "user_metrics": M.ranked_users(user_rows),
            "hourly_metrics": M.hourly_totals(per_hour),
            "day_of_week_metrics": M.day_of_week_totals(per_hour),
        }
        rows = []
        for name, df in built.items():
            n = _write_parquet(df, dataset_path(root, name))
            log.info("wrote %s: %d rows", name, n)
            rows.append((name, n))
    return _counts(rentals.sparkSession, rows, "table_name string, row_count bigint")


def parquet_publish(tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Write the seven metric tables under ``processed/<group>/<table>/``; ``table_name, output_group, row_count``."""
    rentals = tables["rental_transactions"]
    written = [*vehicle_location_metrics_job(rentals, tables["vehicles"], tables["locations"], root).collect(),
               *user_transaction_analysis_job(rentals, tables["users"], root).collect()]
    rows = [(r["table_name"], OUTPUT_GROUPS[r["table_name"]], r["row_count"]) for r in written]
    return _counts(rentals.sparkSession, rows, "table_name string, output_group string, row_count bigint")


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def dataset_folders(spark: SparkSession, processed_root: str) -> dict[str, str]:
    """Folders ``<processed_root>/<group>/<table>`` holding files, by table name."""
    fs, root = _hadoop_fs(spark, processed_root)
    found: dict[str, str] = {}
    if not fs.exists(root):
        return found
    for group in fs.listStatus(root):
        if not group.isDirectory():
            continue
        for table in fs.listStatus(group.getPath()):
            name = table.getPath().getName()
            if table.isDirectory() and not name.startswith(("_", ".")):
                found[name] = table.getPath().toString()
    return found


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_fs(spark, path)
    return bool(fs.exists(p))


def catalog_register(spark: SparkSession, database: str, processed_root: str) -> DataFrame:
    """Register every dataset folder as an external Parquet table in ``database``.

    Creates the database if missing, creates tables for new folders, refreshes
    tables whose files changed (recreating one whose columns changed), and
    drops tables whose folder is gone. Returns ``table_name, column_count,
    row_count`` for every table in the database afterwards; a rerun changes
    nothing.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    folders = dataset_folders(spark, processed_root)
    existing = {t.name: t for t in spark.catalog.listTables(database)}
    for name in existing:
        if name not in folders:
            location = _table_location(spark, database, name)
            if location is None or not _exists(spark, location):
                spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")
    for name, path in folders.items():
        qualified = f"`{database}`.`{name}`"
        if spark.catalog.tableExists(f"{database}.{name}"):
            current = spark.table(f"{database}.{name}").schema
            fresh = spark.read.parquet(path).schema
            if _table_location(spark, database, name) != path or current != fresh:
                spark.sql(f"DROP TABLE {qualified}")
            else:
                spark.sql(f"REFRESH TABLE {qualified}")
                continue
        spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION '{path}'")
    rows = []
    for t in sorted(spark.catalog.listTables(database), key=lambda t: t.name):
        n = spark.sql(f"SELECT count(*) FROM `{database}`.`{t.name}`").first()[0]
        rows.append((t.name, len(spark.table(f"{database}.{t.name}").columns), n))
    return spark.createDataFrame(rows, "table_name string, column_count int, row_count bigint")


def _table_location(spark: SparkSession, database: str, name: str) -> str | None:
    try:
        info = spark.sql(f"DESCRIBE TABLE EXTENDED `{database}`.`{name}`").collect()
    except AnalysisException as e:  # a table whose files vanished may fail to describe
        if e.getCondition() not in ("PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND"):
            raise
        return None
    for row in info:
        if row[0] == "Location":
            return row[1]
    return None


def sql_export_csv(spark: SparkSession, sql: str, out_folder: str) -> DataFrame:
    """Run ``sql``, save its result as one header CSV file in ``out_folder`` and return the rows read back.

    A failing query raises before anything is written. The result of a report
    is small, so it is written by a single task to give one file.
    """
    result = spark.sql(sql)
    schema = T_.StructType([T_.StructField(f.name, f.dataType, True) for f in result.schema.fields])
    result.coalesce(1).write.mode("overwrite").options(**EXPORT_OPTIONS).csv(out_folder)
    return spark.read.schema(schema).options(**EXPORT_OPTIONS).csv(out_folder)


def report_suite_export(metrics: dict[str, DataFrame], out_root: str) -> DataFrame:
    """Write each of the eight reports as header CSV under ``out_root/<report>/``; ``report_name, row_count``."""
    rows = []
    spark = next(iter(metrics.values())).sparkSession
    for name, (report, source) in REPORTS.items():
        df = report(metrics[source])
        path = f"{out_root.rstrip('/')}/{name}"
        df.coalesce(1).write.mode("overwrite").options(**EXPORT_OPTIONS).csv(path)
        rows.append((name, spark.read.options(**EXPORT_OPTIONS).csv(path).count()))
    return spark.createDataFrame(rows, "report_name string, row_count bigint")


def metrics_workflow_run(tables: dict[str, DataFrame], root: str, database: str) -> DataFrame:
    """Run both metric jobs in order, then register the seven datasets; one row per dataset.

    A failing job raises, so no later step runs. ``queryable`` is true when a
    SQL count of the registered table equals the rows the job wrote.
    """
    spark = tables["rental_transactions"].sparkSession
    first = vehicle_location_metrics_job(tables["rental_transactions"], tables["vehicles"],
                                         tables["locations"], root).collect()
    second = user_transaction_analysis_job(tables["rental_transactions"], tables["users"], root).collect()
    registered = {r["table_name"]: r["row_count"]
                  for r in catalog_register(spark, database, f"{root.rstrip('/')}/processed").collect()}
    rows = [(r["table_name"], OUTPUT_GROUPS[r["table_name"]], r["row_count"],
             registered.get(r["table_name"]) == r["row_count"]) for r in first + second]
    return spark.createDataFrame(rows, "table_name string, output_group string, row_count bigint, queryable boolean")


# Raw zone: the four raw tables as header CSV, one folder per dataset. Padding
# is data (padded emails, names), so neither writing nor reading trims it.
CSV_OPTIONS = {"header": "true", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss", "dateFormat": "yyyy-MM-dd",
               "escape": '"', "multiLine": "true", "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false"}
# A file whose fields may hold line breaks is read by one task, so none may grow with its table.
CSV_ROWS_PER_FILE = 1_000_000


def raw_zone_ingest(tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Write each table as header CSV under ``raw/<table>/``, replacing earlier files; ``dataset, rows_written``."""
    rows = []
    spark = next(iter(tables.values())).sparkSession
    for name, table in tables.items():
        (table.write.mode("overwrite").options(**CSV_OPTIONS).option("maxRecordsPerFile", CSV_ROWS_PER_FILE)
         .csv(f"{root.rstrip('/')}/raw/{name}"))
        rows.append((name, table.count()))
    return spark.createDataFrame(rows, "dataset string, rows_written bigint")


def raw_zone_tables(spark: SparkSession, root: str, names: Iterable[str] = T.RAW_TABLES) -> dict[str, DataFrame]:
    """Raw datasets, all four by default, read from ``raw/<table>/`` (a CSV file or a folder of them) with declared schemas."""
    out = {}
    for name in names:
        path = f"{root.rstrip('/')}/raw/{name}"
        out[name] = spark.read.schema(T.SCHEMAS[name]).options(**CSV_OPTIONS).csv(path)
    return out


def raw_zone_load(spark: SparkSession, root: str) -> DataFrame:
    """``dataset, row_count, column_count`` of the four raw datasets loaded from a raw zone root."""
    rows = [(name, df.count(), len(df.columns)) for name, df in raw_zone_tables(spark, root).items()]
    return spark.createDataFrame(rows, "dataset string, row_count bigint, column_count int")


def multi_format_etl(spark: SparkSession, rentals_json: str, locations_parquet: str, out_path: str) -> DataFrame:
    """Complete, positive rentals from JSON lines joined to pickup locations from Parquet, written as Parquet."""
    rentals = spark.read.schema(T.RENTALS_SCHEMA).option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]") \
        .json(rentals_json)
    locations = spark.read.parquet(locations_parquet).select(
        F.col("location_id").cast("bigint").alias("pickup_location"), "location_name", "city", "state")
    complete = rentals.dropna(how="any").where(F.col("total_amount") > 0)
    joined = complete.join(locations, "pickup_location", "inner").select(
        *[f.name for f in T.RENTALS_SCHEMA.fields], "location_name", "city", "state")
    joined.write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def vehicle_location_metrics_query(spark: SparkSession, root: str) -> DataFrame:
    t = T.raw_tables(spark, root)
    return vehicle_location_metrics_job(t["rental_transactions"], t["vehicles"], t["locations"],
                                        run_folder(spark, "vehicle_location_metrics"))


def user_transaction_analysis_query(spark: SparkSession, root: str) -> DataFrame:
    t = T.raw_tables(spark, root)
    return user_transaction_analysis_job(t["rental_transactions"], t["users"],
                                         run_folder(spark, "user_transaction_analysis"))


def parquet_publish_query(spark: SparkSession, root: str) -> DataFrame:
    return parquet_publish(T.raw_tables(spark, root), run_folder(spark, "parquet_publish"))


def report_suite_export_query(spark: SparkSession, root: str) -> DataFrame:
    t = T.raw_tables(spark, root)
    metrics = M.all_metrics(t["rental_transactions"], t["users"], t["vehicles"], t["locations"])
    return report_suite_export(metrics, run_folder(spark, "report_suite_export"))


def metrics_workflow_query(spark: SparkSession, root: str) -> DataFrame:
    database = f"rental_metrics_{uuid.uuid4().hex[:8]}"
    return metrics_workflow_run(T.raw_tables(spark, root), run_folder(spark, "metrics_workflow"), database)


def raw_zone_ingest_query(spark: SparkSession, root: str) -> DataFrame:
    return raw_zone_ingest(T.raw_tables(spark, root), run_folder(spark, "raw_zone"))
