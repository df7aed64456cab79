"""Move- and game-level analyses over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kibitz.operators import filters, moves, novelties, trends
from kibitz.sources import tables as T


def ply_think_times(spark: SparkSession, root: str) -> DataFrame:
    """Clock spent per move, with and without the increment."""
    return moves.ply_think_times(T.plies(spark, root), T.games(spark, root))


def think_time_by_phase(spark: SparkSession, root: str) -> DataFrame:
    """Mean and longest think time per speed class and game phase."""
    return moves.think_time_by_phase(T.plies(spark, root), T.games(spark, root))


def approx_think_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile think time per corpus and speed class."""
    return moves.approx_think_time_quantiles(T.plies(spark, root), T.games(spark, root))


def blunder_rate_by_band(spark: SparkSession, root: str) -> DataFrame:
    """Blunder rate and mean loss by rating band and speed class."""
    return moves.blunder_rate_by_band(T.plies(spark, root), T.games(spark, root))


def time_trouble_blunders(spark: SparkSession, root: str) -> DataFrame:
    """Blunder rate by remaining clock."""
    return moves.time_trouble_blunders(T.plies(spark, root), T.games(spark, root))


def largest_eval_swings(spark: SparkSession, root: str) -> DataFrame:
    """The 100 largest non-mate evaluation drops per corpus."""
    return moves.largest_eval_swings(T.plies(spark, root), T.games(spark, root), 100)


def opening_move_tree(spark: SparkSession, root: str) -> DataFrame:
    """Opening explorer over the first six plies."""
    return moves.opening_move_tree(T.plies(spark, root), T.games(spark, root))


def transpositions(spark: SparkSession, root: str) -> DataFrame:
    """Positions reached by more than one move order."""
    return moves.transpositions(T.plies(spark, root), T.games(spark, root))


def position_material(spark: SparkSession, root: str) -> DataFrame:
    """Dimension of distinct positions with their material description."""
    return moves.position_material(T.plies(spark, root))


def monthly_activity(spark: SparkSession, root: str) -> DataFrame:
    """Games, draw rate, length and rating per corpus, month and speed class."""
    return trends.monthly_activity(T.games(spark, root))


def opening_popularity_trend(spark: SparkSession, root: str) -> DataFrame:
    """Monthly share of each opening family per corpus."""
    return trends.opening_popularity_trend(T.games(spark, root))


def rating_gap_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """White's score by rating difference."""
    return trends.rating_gap_outcomes(T.games(spark, root))


def result_sample_estimates(spark: SparkSession, root: str) -> DataFrame:
    """Result rates per corpus from the reproducible 10% sample."""
    return trends.result_sample_estimates(T.games(spark, root), 0.1)


def sample_games(spark: SparkSession, root: str) -> DataFrame:
    """Reproducible 10% sample of stored games."""
    return filters.sample_games(T.games(spark, root), 0.1)


def slice_corpus_games(spark: SparkSession, root: str) -> DataFrame:
    """Stored games kept by their corpus spec's filters."""
    return filters.slice_games(T.games(spark, root), T.corpus_specs(spark, root))


def slice_corpus_plies(spark: SparkSession, root: str) -> DataFrame:
    """Plies of the games kept by :func:`slice_corpus_games`."""
    kept = filters.slice_games(T.games(spark, root), T.corpus_specs(spark, root))
    return filters.slice_plies(T.plies(spark, root), kept)


def spec_conformance(spark: SparkSession, root: str) -> DataFrame:
    """Stored games outside their corpus spec, per filter."""
    return filters.spec_conformance(T.games(spark, root), T.corpus_specs(spark, root))


def blunder_rate_by_phase(spark: SparkSession, root: str) -> DataFrame:
    """Blunder rate and mean centipawn loss per corpus and game phase."""
    return moves.blunder_rate_by_phase(T.plies(spark, root), T.games(spark, root))


def threefold_repetitions(spark: SparkSession, root: str) -> DataFrame:
    """Positions stored games reached three or more times, with the game's result."""
    return moves.threefold_repetitions(T.plies(spark, root), T.games(spark, root))


def opening_novelties(spark: SparkSession, root: str) -> DataFrame:
    """Each game's first move that nobody had played before in its position, and who took it up later."""
    return novelties.opening_novelties(T.plies(spark, root), T.games(spark, root))
