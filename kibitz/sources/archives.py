"""Stage compressed PGN archives into a splittable, line-numbered table.

A zstd or gzip archive cannot be split, so one task must decode it however
large it is.  Staging pays that cost once: every archive is decoded by its own
task (in parallel across archives), its lines are numbered in file order, and
the result is stored as Parquet in the raw-lines layout (file_name, line_no,
corpus_id, landed_at, line), which every later scan reads in parallel.
"""

from __future__ import annotations

from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kibitz.schemas import PGN_LINES
from kibitz.sources.sinks import _overwrite

COMPRESSED_SUFFIX = r"\.(zst|zstd|gz)$"
_SCHEME = r"^[A-Za-z][A-Za-z0-9+.-]*:(//)?"


def _plain_path(col) -> F.Column:
    return F.regexp_replace(F.url_decode(col), _SCHEME, "")


def _number_in_block(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Number lines within each (file, block) a task reads.  A task reads each of its
    blocks whole and in order, so the counter continues across batches."""
    seen: dict[tuple[str, int], int] = {}
    for pdf in batches:
        numbers = []
        for key in zip(pdf["_path"], pdf["_block"]):
            n = seen.get(key, 0) + 1
            seen[key] = n
            numbers.append(n)
        yield pdf.assign(_local=pd.Series(numbers, dtype="int64", index=pdf.index))


def read_pgn_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Raw PGN files (plain, or zstd/gzip compressed) as numbered lines:
    ``_path``, ``landed_at`` (file modification time), ``line_no`` (1-based, in
    file order) and ``line``.

    Plain files are split into blocks read in parallel; a line's number is the
    count of lines in the file's earlier blocks plus its place in its block,
    taken from a small per-block count table.  Lines are split on '\n' only,
    so a CRLF file keeps its CR at the end of each line, as in the raw-lines
    layout.
    """
    raw = spark.read.text(paths, lineSep="\n").select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("line"))
    local = raw.mapInPandas(_number_in_block, "_path string, _block long, landed_at timestamp, "
                                              "line string, _local long")
    blocks = local.groupBy("_path", "_block").agg(F.max("_local").alias("_n"))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = blocks.select("_path", "_block",
                            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    # One row per block, so the lines stay in the task that read them.
    return (local.join(F.broadcast(offsets), ["_path", "_block"])
            .select("_path", "landed_at", (F.col("_offset") + F.col("_local")).alias("line_no"),
                    "line"))


def lines_from_sources(spark: SparkSession, sources: DataFrame) -> DataFrame:
    """Raw PGN files named by ``sources`` (corpus_id, source_uri) in the raw-lines
    layout: file_name (base name without a compression suffix), line_no,
    corpus_id, landed_at, line.  The list of paths is metadata, one entry per
    source, and is the only thing gathered on the driver."""
    src = sources.select("corpus_id", "source_uri").distinct()
    paths = [r.source_uri for r in src.select("source_uri").distinct().collect()]
    if not paths:
        return spark.createDataFrame([], PGN_LINES)
    lines = read_pgn_files(spark, paths)
    keyed = src.select("corpus_id", _plain_path(F.col("source_uri")).alias("_key"))
    return (lines.withColumn("_key", _plain_path(F.col("_path")))
            .join(F.broadcast(keyed), "_key")
            .select(F.regexp_replace(F.regexp_extract("_key", r"([^/]+)$", 1),
                                     COMPRESSED_SUFFIX, "").alias("file_name"),
                    "line_no", "corpus_id", "landed_at", "line"))


def stage_archives(spark: SparkSession, sources: DataFrame, dest: str) -> DataFrame:
    """Decode the compressed archives named by ``sources`` (corpus_id, source_uri)
    into the raw-lines layout under ``dest``, partitioned by corpus (a rerun
    replaces the corpus).  Returns the staged lines."""
    compressed = sources.where(F.col("source_uri").rlike(COMPRESSED_SUFFIX))
    _overwrite(lines_from_sources(spark, compressed), dest, ["corpus_id"])
    return spark.read.schema(PGN_LINES).parquet(dest).select(*PGN_LINES.names)
