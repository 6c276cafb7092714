"""Streaming ingest of landed CSV rental files.

New files in the landing folder are picked up as they arrive (file by file,
or several at once if many wait at the start), split into numbered lines and validated with the
same column expressions as a batch load. Each micro-batch writes its valid
records and its quarantined lines into folders named by batch id with
``overwrite``, so a batch replayed after a failure rewrites, not duplicates,
its output. Progress is kept in the checkpoint folder: a restart resumes at
the first file not yet committed, and every line is processed exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rentalytics.sources import landing as L
from rentalytics.streaming.runner import files_per_trigger as backlog_files_per_trigger


def landed_files_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream of ``file_name, line_no, line`` for files arriving under ``folder``.

    By default the number of files in a trigger follows from those that lie there now.
    """
    files_per_trigger = files_per_trigger or backlog_files_per_trigger(spark, folder)
    files = (spark.readStream.format("text").option("wholetext", "true")
             .option("recursiveFileLookup", "true").option("maxFilesPerTrigger", files_per_trigger)
             .load(folder.rstrip("/")))
    return L.split_landed_files(files, folder)


def start_ingest(lines: DataFrame, rentals_out: str, quarantine_out: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Validate each micro-batch of lines; append valid records and quarantined lines to their folders."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        checked = L.validate(batch).persist()
        (checked.where(F.col("status") == "valid").select("file_name", "line_no", *L.RENTAL_COLUMNS)
         .write.mode("overwrite").parquet(f"{rentals_out.rstrip('/')}/batch_id={batch_id}"))
        (checked.where(F.col("status") == "quarantined").select("file_name", "line_no", "reason")
         .write.mode("overwrite").parquet(f"{quarantine_out.rstrip('/')}/batch_id={batch_id}"))
        checked.unpersist()

    writer = lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def ingested(spark: SparkSession, rentals_out: str) -> DataFrame:
    """Valid records ingested so far: ``file_name, line_no`` and the eight rental columns."""
    return spark.read.parquet(rentals_out).drop("batch_id")
