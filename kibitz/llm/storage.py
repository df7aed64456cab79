"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """A new folder path under the session's checkpoint folder, which all executors see."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return f"{root.rstrip('/')}/tables-{uuid.uuid4().hex}"


def stored(frame: DataFrame) -> DataFrame:
    """Write a table and read it back: later steps neither repeat its work nor depend on executors.

    The files stay under ``spark.checkpoint.dir``, as those of ``checkpoint()`` do.
    """
    path = shared_folder(frame.sparkSession)
    frame.write.option("compression", "zstd").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
