"""A rentals table that landed files are merged into as they arrive.

The table is a base of rentals and a log of changes. Each arrival adds one
version: the records that it brought, the stored rows that they replaced and a
summary. Nothing stored is ever rewritten, so an arrival costs what it brings
and one look at the stored ids, however large the table is.

A version is worked out from the versions before it alone and written under the
number of its trigger. A trigger that runs again after a failure therefore
writes the same version again instead of merging twice.

::

    <path>/base                     the rentals that the table started with
    <path>/landed/version=N/step=K  records of the K-th arrival of trigger N, one for each rental_id
    <path>/replaced/...             id, start and amount of the rows that they took the place of
    <path>/quarantine/...           lines that could not be read, with their reason
    <path>/log/...                  one row: what the arrival held, and the table's size and revenue after it
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rentalytics.functions.expressions import sum_units, units_to_double
from rentalytics.operators.lineage import cut
from rentalytics.sources import landing as L
from rentalytics.sources.tables import RENTALS_SCHEMA

RENTAL_COLUMNS = L.RENTAL_COLUMNS
ARRIVALS = "line_id bigint, arrived_at timestamp_ntz, file_name string, line_no int, line string"
REPLACED = "rental_id string, rental_start_time timestamp_ntz, total_amount double, from_base boolean"
QUARANTINE = "file_name string, line_no int, reason string"
LOG = ("arrived_at timestamp_ntz, file_count bigint, valid_lines bigint, quarantined_lines bigint, inserted bigint, "
       "replaced bigint, stored_rows bigint, stored_units decimal(38,0)")
PARTS = {"landed": ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RENTALS_SCHEMA), "replaced": REPLACED,
         "quarantine": QUARANTINE, "log": LOG}


def start_table(rentals: DataFrame, path: str) -> None:
    """Store ``rentals`` as a table without changes. An old table is folded into a new one by its current rows."""
    spark = rentals.sparkSession
    rentals.select(RENTAL_COLUMNS).write.parquet(f"{path}/base")
    stored = spark.read.parquet(f"{path}/base").agg(F.count(F.lit(1)).alias("stored_rows"), sum_units("total_amount").alias("stored_units"))
    for name, schema in PARTS.items():
        empty = spark.createDataFrame([], schema)
        first = empty.unionByName(stored, allowMissingColumns=True) if name == "log" else empty
        first.write.parquet(f"{path}/{name}/version=-1/step=0")


def _part(spark: SparkSession, path: str, name: str, before: tuple[int, int] | None = None) -> DataFrame:
    """One part of the change log, without versions from ``before`` on."""
    rows = spark.read.schema(f"{PARTS[name]}, version bigint, step int").parquet(f"{path}/{name}")
    if before is None:
        return rows
    version, step = before
    return rows.where((F.col("version") < version) | (F.col("version") == version) & (F.col("step") < step))


def _latest(landed: DataFrame) -> DataFrame:
    """The record of each id that landed last."""
    best = landed.groupBy("rental_id").agg(F.max_by(F.struct(*RENTAL_COLUMNS), F.struct("version", "step")).alias("r"))
    return best.select("r.*")


def current_rentals(spark: SparkSession, path: str) -> DataFrame:
    """The merged table: every landed rental in its last version and all other stored rows as they are."""
    landed = _part(spark, path, "landed")
    base = spark.read.schema(RENTALS_SCHEMA).parquet(f"{path}/base")
    return base.join(landed.select("rental_id"), "rental_id", "left_anti").select(RENTAL_COLUMNS).unionByName(_latest(landed))


def _merge(spark: SparkSession, path: str, version: int, step: int, lines: DataFrame) -> None:
    """Write one version: the landed ``lines`` of one arrival merged into what the versions before it hold."""
    def store(rows: DataFrame, name: str) -> DataFrame:
        rows.write.mode("overwrite").parquet(f"{path}/{name}/version={version}/step={step}")
        return spark.read.schema(PARTS[name]).parquet(f"{path}/{name}/version={version}/step={step}")

    checked = cut(L.validate(lines, keep=("line_id",)))
    valid = checked.where("status = 'valid'")
    best = valid.groupBy("rental_id").agg(F.max_by(F.struct(*RENTAL_COLUMNS), "line_id").alias("r")).select("r.*")
    landed = store(best, "landed")
    store(checked.where("status = 'quarantined'").select("file_name", "line_no", "reason"), "quarantine")

    ids = landed.select("rental_id")
    earlier = _part(spark, path, "landed", (version, step)).join(ids, "rental_id", "left_semi")
    base = spark.read.schema(RENTALS_SCHEMA).parquet(f"{path}/base").join(ids, "rental_id", "left_semi").join(
        earlier.select("rental_id"), "rental_id", "left_anti")
    columns = ["rental_id", "rental_start_time", "total_amount"]
    replaced = store(base.select(*columns, F.lit(True).alias("from_base")).unionByName(
        _latest(earlier).select(*columns, F.lit(False).alias("from_base"))), "replaced")

    def totals(rows: DataFrame, sign: int) -> DataFrame:
        return rows.agg(F.count_distinct("rental_id").alias("ids"), (sign * F.count(F.lit(1))).alias("rows"),
                        (sign * sum_units("total_amount")).cast("decimal(38,0)").alias("units"))

    (n_new, new_rows, new_units), (n_old, old_rows, old_units) = totals(landed, 1).union(totals(replaced, -1)).collect()
    counts = dict(checked.groupBy("status").count().collect())
    last = _part(spark, path, "log", (version, step)).orderBy(F.desc("version"), F.desc("step")).first()
    amounts = [u for u in (last["stored_units"], new_units, old_units) if u is not None]
    seen = lines.agg(F.first("arrived_at"), F.count_distinct("file_name")).first()
    store(spark.createDataFrame([(*seen, counts.get("valid", 0), counts.get("quarantined", 0), n_new - n_old, n_old,
                                  last["stored_rows"] + new_rows + old_rows, sum(amounts) if amounts else None)], LOG).coalesce(1), "log")


def start_upserts(arrivals: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Merge a stream of landed lines (``ARRIVALS``) into the table at ``path``, up to what has arrived by now.

    A trigger should hold whole arrivals; it merges them one by one, in order of
    time. Stopped anywhere and started again with the same ``checkpoint`` folder, it
    goes on where it was.
    """
    def merge(batch: DataFrame, trigger: int) -> None:
        times = [r[0] for r in batch.select("arrived_at").distinct().orderBy("arrived_at").collect()]
        for step, time in enumerate(times):
            _merge(batch.sparkSession, path, trigger, step, batch.where(F.col("arrived_at").eqNullSafe(F.lit(time))))

    return (arrivals.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def upsert_log(spark: SparkSession, path: str) -> DataFrame:
    """One row per arrival: its lines, the rentals it inserted and replaced, and the table's rows and revenue after it."""
    return _part(spark, path, "log").where("version >= 0").select(
        "arrived_at", "file_count", "valid_lines", "quarantined_lines", "inserted", "replaced", "stored_rows",
        units_to_double(F.col("stored_units")).alias("stored_revenue"))


def touched_days(spark: SparkSession, path: str) -> DataFrame:
    """The days that merging has changed since the table started: those of rows it took out and of records now in it."""
    starts = [rows.select(F.to_date("rental_start_time").alias("day")) for rows in
              (_part(spark, path, "replaced").where("from_base"), _latest(_part(spark, path, "landed")))]
    return starts[0].union(starts[1]).distinct()
