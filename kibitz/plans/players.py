"""Player reports over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kibitz.operators import accuracy, strengths
from kibitz.operators import players as P
from kibitz.sources import tables as T


def opening_stats_by_player(spark: SparkSession, root: str) -> DataFrame:
    """Opening results per player and side."""
    return P.opening_stats_by_player(T.games(spark, root), T.game_players(spark, root))


def player_reports(spark: SparkSession, root: str) -> DataFrame:
    """Each player's games, results, peak rating, accuracy and use of the clock."""
    return P.player_reports(T.games(spark, root), T.plies(spark, root),
                            T.game_players(spark, root))


def player_strengths(spark: SparkSession, root: str) -> DataFrame:
    """One strength per player from results alone, comparable across corpora."""
    return strengths.player_strengths(T.games(spark, root), T.game_players(spark, root))


def accuracy_outliers(spark: SparkSession, root: str) -> DataFrame:
    """How much more accurately each player plays than others of the same rating and speed class."""
    return accuracy.accuracy_outliers(T.games(spark, root), T.plies(spark, root), T.game_players(spark, root))


def repertoire_advice(spark: SparkSession, root: str) -> DataFrame:
    """Moves players keep choosing although another known move in the same position loses less."""
    return accuracy.repertoire_advice(T.games(spark, root), T.plies(spark, root), T.game_players(spark, root))
