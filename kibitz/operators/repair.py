"""What interrupted or repeated ingestion left wrong in stored games and plies, and its repair."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kibitz.operators.keys import join_lookup
from kibitz.schemas import KEY

#: States of games that ingestion should read again.
TO_INGEST = ["ambiguous", "incomplete"]


def game_states(games: DataFrame, plies: DataFrame) -> DataFrame:
    """One row per game id of either table: state, and rows that a repair keeps and removes.

    ``state`` is the first that applies: orphan (no game row), ambiguous (different
    games share the id), incomplete (not exactly one ply for each number up to
    ``ply_count``), repeated (a row of either table occurs more than once), clean.  Plies are
    counted by game and number first, so that no id gathers all its plies in one task.
    """
    stored = (games.groupBy(*games.columns).agg(F.count("*").alias("_copies")).groupBy(*KEY)
              .agg(F.count("*").alias("_games"), F.sum("_copies").alias("_game_rows"),
                   F.greatest(F.max("ply_count"), F.lit(0)).alias("_expected")))
    moves = (plies.repartition(*KEY, "ply").groupBy(*plies.columns).agg(F.count("*").alias("_copies"))
             .groupBy(*KEY, "ply").agg(F.count("*").alias("_rows"), F.sum("_copies").alias("_copies"))
             .groupBy(*KEY).agg(
                 F.count("*").alias("_numbers"), F.sum("_rows").alias("_plies"), F.sum("_copies").alias("_ply_rows"),
                 F.min("ply").alias("_low"), F.max("ply").alias("_high")))
    counts = ["_games", "_game_rows", "_numbers", "_plies", "_ply_rows"]
    both = stored.join(moves, KEY, "full").fillna(0, counts)
    expected = F.col("_expected")
    complete = (F.col("_plies") == expected) & (F.col("_numbers") == expected) & (
        (expected == 0) | ((F.col("_low") == 1) & (F.col("_high") == expected)))
    state = (F.when(F.col("_games") == 0, "orphan").when(F.col("_games") > 1, "ambiguous")
             .when(~complete, "incomplete")
             .when((F.col("_game_rows") > F.col("_games")) | (F.col("_ply_rows") > F.col("_plies")), "repeated")
             .otherwise("clean"))
    kept = F.when(F.col("_games") == 0, 0).otherwise(F.col("_plies"))
    return both.select(
        *KEY, state.alias("state"), F.col("_games").alias("games_kept"),
        (F.col("_game_rows") - F.col("_games")).alias("games_removed"), kept.alias("plies_kept"),
        (F.col("_ply_rows") - kept).alias("plies_removed"))


def repaired(games: DataFrame, plies: DataFrame, states: DataFrame) -> dict[str, DataFrame]:
    """Tables after the repair: ``games`` and ``plies`` without repeats and orphans, ``quarantine``
    with the orphans' plies as they were, and ``to_ingest`` with the games to read again."""
    orphans = states.where("state = 'orphan'").select(*KEY, F.lit(True).alias("_orphan"))
    marked = join_lookup(plies, orphans, KEY, "left")
    return {"games": games.distinct(),
            "plies": marked.where("_orphan IS NULL").select(*plies.columns).distinct(),
            "quarantine": marked.where("_orphan").select(*plies.columns),
            "to_ingest": states.where(F.col("state").isin(TO_INGEST)).select(*KEY, "state")}
