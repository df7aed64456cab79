"""Session helpers: settings the jobs rely on and the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    Streaming queries keep their progress and state below it, and iterative
    jobs cut their lineage there.  The folder must be on storage every executor
    can reach, so it is never invented here.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    return root.rstrip("/")


def use_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write under :func:`checkpoint_root`."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root + "/rdd")
    return root


def stored(frame: DataFrame) -> DataFrame:
    """Write a table below :func:`checkpoint_root` and read it back: its plan starts anew.

    ``checkpoint()`` keeps what Spark inferred about the columns, which grows from round to
    round in iterative jobs until planning takes longer than the work.
    """
    path = f"{checkpoint_root(frame.sparkSession)}/rounds/{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
