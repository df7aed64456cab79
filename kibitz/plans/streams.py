"""Streaming jobs over the stored tables, run to completion over what has landed.

Each call runs its stream with a fresh checkpoint and store below the
cluster's checkpoint folder (``spark.checkpoint.dir``) and returns the
maintained result.  Long-running deployments call the ``run_*`` functions of
:mod:`kibitz.streaming.jobs` with stable locations instead, so a restart
resumes from its checkpoint.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from kibitz.session import checkpoint_root
from kibitz.sources import tables as T
from kibitz.streaming import jobs


def _scratch(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_root(spark)}/{name}/{uuid.uuid4().hex}"


def _source(root: str, table: str) -> str:
    """Where a stream finds ``table``, be it a file or a folder of files.

    A stream takes no path of a single file, but a pattern that only this path matches.
    """
    return re.sub("t$", "[t]", T.table_path(root, table))


def stream_opening_stats(spark: SparkSession, root: str) -> DataFrame:
    """Openings report maintained over a stream of stored games."""
    base = _scratch(spark, "stream_opening_stats")
    jobs.run_game_aggregate(spark, _source(root, "parsed_games"), f"{base}/out",
                            f"{base}/checkpoint", jobs.streaming_opening_stats)
    return spark.read.parquet(f"{base}/out")


def stream_corpus_totals(spark: SparkSession, root: str) -> DataFrame:
    """Corpus totals maintained over a stream of stored games."""
    base = _scratch(spark, "stream_corpus_totals")
    jobs.run_game_aggregate(spark, _source(root, "parsed_games"), f"{base}/out",
                            f"{base}/checkpoint", jobs.streaming_corpus_totals)
    return spark.read.parquet(f"{base}/out")


def stream_tricky_positions(spark: SparkSession, root: str) -> DataFrame:
    """Tricky-positions report maintained over a stream of plies."""
    base = _scratch(spark, "stream_tricky_positions")
    jobs.run_tricky_stream(spark, _source(root, "parsed_plies"), T.games(spark, root),
                           f"{base}/store", f"{base}/checkpoint")
    return jobs.tricky_result(spark, f"{base}/store")


def stream_ingest_files(spark: SparkSession, root: str) -> DataFrame:
    """Games ingested from raw lines as they land."""
    base = _scratch(spark, "stream_ingest_files")
    jobs.run_ingest_stream(spark, _source(root, "pgn_lines"), T.corpus_specs(spark, root),
                           f"{base}/store", f"{base}/checkpoint")
    return jobs.ingested_games(spark, f"{base}/store")
