"""Cutting the lineage of iterative plans with reliable checkpoints.

Iterative jobs (PageRank, model fitting loops) grow their logical plan with
every step. Checkpoints are written to the shared folder the cluster names in
``spark.checkpoint.dir`` so a lost executor never takes state with it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, applying ``spark.checkpoint.dir`` if it is not yet set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def cut(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and return a frame that reads it back."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def store(df: DataFrame) -> DataFrame:
    """Write ``df`` as a table in the checkpoint folder and return a frame that reads it back.

    Unlike :func:`cut`, this computes ``df`` once and leaves behind what the planner
    inferred about its columns, which grows with every step of a long iteration.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/steps/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
