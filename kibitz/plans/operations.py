"""Operational and data-quality views over the stored and raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kibitz.operators import quality, runs
from kibitz.sources import tables as T


def repeated_rows(spark: SparkSession, root: str) -> DataFrame:
    """Exact repeated rows per table and corpus."""
    return quality.repeated_rows({"parsed_games": T.games(spark, root),
                                  "parsed_plies": T.plies(spark, root),
                                  "pgn_lines": T.pgn_lines(spark, root)})


def orphan_plies(spark: SparkSession, root: str) -> DataFrame:
    """Plies whose game row is missing."""
    return quality.orphan_plies(T.plies(spark, root), T.games(spark, root))


def game_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Game ids shared by different games of a corpus."""
    return quality.game_key_conflicts(T.games(spark, root), T.plies(spark, root))


def ply_count_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Games whose stored ply count disagrees with their ply rows."""
    return quality.ply_count_mismatches(T.games(spark, root), T.plies(spark, root))


def ply_sequence_violations(spark: SparkSession, root: str) -> DataFrame:
    """Plies with wrong side, bad numbers, gaps or repeats, per game."""
    return quality.ply_sequence_violations(T.plies(spark, root))


def replay_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per corpus, plies carrying positions, evaluations and clocks."""
    return quality.replay_coverage(T.plies(spark, root), T.corpus_specs(spark, root))


def annotation_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Evaluation and clock coverage per corpus and speed class."""
    return quality.annotation_coverage(T.plies(spark, root), T.games(spark, root))


def run_history(spark: SparkSession, root: str) -> DataFrame:
    """Analysis run counts, failures, last success and mean duration per corpus."""
    return runs.run_history(T.job_runs(spark, root))


def corpora_needing_analysis(spark: SparkSession, root: str) -> DataFrame:
    """Stored corpora whose analysis must run again."""
    return runs.corpora_needing_analysis(T.games(spark, root), T.job_runs(spark, root))


def resolve_report_names(spark: SparkSession, root: str) -> DataFrame:
    """Validated and normalized report list of each analysis request."""
    return runs.resolve_report_names(T.analysis_requests(spark, root))


def corpus_catalog(spark: SparkSession, root: str) -> DataFrame:
    """One row per specified corpus with what is stored, raw and last run."""
    return runs.corpus_catalog(T.corpus_specs(spark, root), T.games(spark, root),
                               T.plies(spark, root), T.pgn_lines(spark, root),
                               T.job_runs(spark, root))
