"""Readers for the stored tables, always with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kibitz import schemas


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` below ``root`` (a Parquet file or folder)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a stored table with its declared schema (see :mod:`kibitz.schemas`)."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


def games(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "parsed_games")


def plies(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "parsed_plies")


def game_players(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "game_players")


def pgn_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "pgn_lines")


def corpus_specs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "corpus_specs")


def job_runs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "job_runs")


def analysis_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "analysis_requests")
