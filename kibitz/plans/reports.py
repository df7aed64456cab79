"""The analysis reports over the stored ``parsed_games`` / ``parsed_plies`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kibitz.operators import reports as R
from kibitz.sources import tables as T


def opening_stats(spark: SparkSession, root: str) -> DataFrame:
    """Openings report: per corpus and opening, games and White/Black/draw rates."""
    return R.sort_openings(R.opening_stats(T.games(spark, root)))


def opening_stats_by_slice(spark: SparkSession, root: str) -> DataFrame:
    """Openings report split by rating band, speed class and month."""
    return R.opening_stats(T.games(spark, root), by=["rating_band", "time_control", "year_month"])


def top_openings(spark: SparkSession, root: str) -> DataFrame:
    """The ten most played openings of each corpus."""
    return R.top_openings(T.games(spark, root), k=10)


def endgame_stats(spark: SparkSession, root: str) -> DataFrame:
    """Endgames report: per corpus and material signature, conversion by the stronger side."""
    return R.sort_endgames(R.endgame_stats(T.games(spark, root), T.plies(spark, root)))


def endgame_conversion_by_band(spark: SparkSession, root: str) -> DataFrame:
    """Endgame conversion split by rating band."""
    return R.endgame_conversion_by_band(T.games(spark, root), T.plies(spark, root))


def endgames_reached(spark: SparkSession, root: str) -> DataFrame:
    """Per game, the endgame signatures it reached."""
    return R.endgames_reached(T.plies(spark, root), T.games(spark, root))


def position_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Positions report with book depth 0 and minimum reach 1.

    The report has about one row per distinct position, so it is returned
    unsorted; :func:`kibitz.operators.reports.sort_positions` orders it, and
    a caller wanting the most reached positions takes a top-k from it."""
    return R.position_frequency(T.games(spark, root), T.plies(spark, root))


def position_explorer(spark: SparkSession, root: str) -> DataFrame:
    """Moves played in each position, with their results and mean evaluation."""
    return R.position_explorer(T.games(spark, root), T.plies(spark, root))


def material_lead_scores(spark: SparkSession, root: str) -> DataFrame:
    """What a material lead is worth: the stronger side's mean score per size of lead."""
    return R.material_lead_scores(T.games(spark, root), T.plies(spark, root))


def positions_reached(spark: SparkSession, root: str) -> DataFrame:
    """Per game, the distinct positions reached after the first 12 plies."""
    return R.positions_reached(T.plies(spark, root), T.games(spark, root))


def tricky_positions(spark: SparkSession, root: str) -> DataFrame:
    """Tricky-positions report with minimum support 1 (unsorted, like the
    positions report; see :func:`kibitz.operators.reports.sort_tricky`)."""
    return R.tricky_positions(T.plies(spark, root), T.games(spark, root))


def top_tricky_positions(spark: SparkSession, root: str) -> DataFrame:
    """The twenty hardest positions per corpus among those seen at least five times."""
    return R.top_tricky_positions(T.plies(spark, root), T.games(spark, root), 5, 20)


def ply_centipawn_loss(spark: SparkSession, root: str) -> DataFrame:
    """Per-move centipawn loss and blunder flag."""
    return R.ply_centipawn_loss(T.plies(spark, root), T.games(spark, root))


def corpus_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per corpus (specified or stored): games, draw rate, mean length, month range."""
    return R.corpus_totals(T.games(spark, root), T.corpus_specs(spark, root))


def rating_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Games per rating band and corpus."""
    return R.rating_distribution(T.games(spark, root))


def first_moves(spark: SparkSession, root: str) -> DataFrame:
    """First-move popularity per corpus."""
    return R.first_moves(T.plies(spark, root), T.games(spark, root))


def last_moves(spark: SparkSession, root: str) -> DataFrame:
    """The final recorded move of every game."""
    return R.last_moves(T.plies(spark, root), T.games(spark, root))


def termination_mix(spark: SparkSession, root: str) -> DataFrame:
    """How games ended, per corpus."""
    return R.termination_mix(T.games(spark, root), T.plies(spark, root))


def corpus_summary(spark: SparkSession, root: str) -> DataFrame:
    """Summary report: one nested row per corpus."""
    return R.corpus_summary(T.games(spark, root), T.plies(spark, root),
                            T.corpus_specs(spark, root))


def store_corpus_summary(spark: SparkSession, root: str, dest: str) -> None:
    """Store one summary row per corpus under ``dest/summary``; a rerun replaces it."""
    from kibitz.sources.sinks import write_report
    summary = corpus_summary(spark, root)
    write_report(summary, dest, "summary", summary)
