"""Running streaming aggregations into a replayable changelog, and reading their current state.

A running aggregation in ``update`` mode emits, per micro-batch, the new
value of every key that changed. ``foreachBatch`` writes those rows to
``<sink>/batch_id=<n>/`` with ``overwrite``: if a batch is replayed after a
failure, it rewrites the same folder, so the changelog holds each batch once.
The current table is the row of the highest batch per key.

Progress lives in the query's checkpoint folder, so a stopped query resumes
from its last committed batch; rows are neither lost nor counted twice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rentalytics.plans.jobs import _hadoop_fs

BACKLOG_TRIGGERS = 20
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
LEAST_STATE_PARTITIONS = 12  # a query keeps its first number, also when it later runs on more cores


def files_per_trigger(spark: SparkSession, folder: str) -> int:
    """How many files a trigger may take so that what lies in ``folder`` is worked off in about 20 triggers.

    Every trigger saves state and progress whatever its size, so one for each file
    of a long backlog would mostly do that. A short backlog goes file by file.
    """
    fs, path = _hadoop_fs(spark, folder)
    return max(1, -(-fs.getContentSummary(path).getFileCount() // BACKLOG_TRIGGERS))


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB, off the JVM heap, unless the session names a store."""
    if STATE_STORE in spark.conf.getAll:
        yield
        return
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.unset(STATE_STORE)


@contextmanager
def state_for_cores(spark: SparkSession) -> Iterator[None]:
    """Queries started inside split their state by the number of cores, if the session's shuffles have more partitions.

    Every trigger loads and saves the state of each partition, however few keys changed,
    so hundreds of them would take most of its time.
    """
    before = spark.conf.get(SHUFFLE_PARTITIONS)
    cores = max(LEAST_STATE_PARTITIONS, spark.sparkContext.defaultParallelism)
    spark.conf.set(SHUFFLE_PARTITIONS, min(int(before), cores))
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, before)


def start_changelog(aggregated: DataFrame, sink: str, checkpoint: str, name: str | None = None,
                    available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start writing a streaming aggregation's updates to a changelog folder at ``sink``."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink.rstrip('/')}/batch_id={batch_id}")

    writer = (aggregated.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    with state_for_cores(aggregated.sparkSession):
        return writer.start()


def start_parts(stream: DataFrame, totals: Callable[[DataFrame], DataFrame], sink: str, checkpoint: str) -> StreamingQuery:
    """Start writing the ``totals`` of each trigger's own rows to ``sink``, for totals that add up over triggers.

    Nothing is carried from one trigger to the next, so none loads or saves state. A trigger
    that is replayed after a failure rewrites its own folder.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        totals(batch).write.mode("overwrite").parquet(f"{sink.rstrip('/')}/batch_id={batch_id}")

    with state_for_cores(stream.sparkSession):
        return (stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
                .trigger(availableNow=True).start())


def current_state(spark: SparkSession, sink: str, keys: list[str]) -> DataFrame:
    """The latest value of every key in a changelog written by :func:`start_changelog`."""
    log = spark.read.parquet(sink)
    latest = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(F.col("batch_id").desc())
    return (log.withColumn("_r", F.row_number().over(latest)).where(F.col("_r") == 1)
            .drop("_r", "batch_id"))


def run_to_completion(spark: SparkSession, aggregated: DataFrame, keys: list[str], sink: str,
                      checkpoint: str, finish: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Process everything the source holds now, then return the current table."""
    with rocksdb_state(spark):
        query = start_changelog(aggregated, sink, checkpoint)
    query.awaitTermination()
    state = current_state(spark, sink, keys)
    return finish(state) if finish else state
