"""Maintenance of stored corpora: jobs that write mended tables to a new store.

Each takes ``(spark, root)``, writes below the checkpoint folder and returns what it found;
the ``*_to`` functions name the store, which keeps versions of each corpus (see
:mod:`kibitz.sources.sinks`).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from kibitz.operators import openings, repair
from kibitz.session import checkpoint_root
from kibitz.sources import sinks
from kibitz.sources import tables as T

GAME_ORDER = ("corpus_id", "year_month", "rating_band")


def _kept(spark: SparkSession, frame: DataFrame, store: str) -> DataFrame:
    """A result that several writes read, stored so that it is computed once and survives lost executors."""
    path = f"{store}/results/{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def repair_corpora_to(spark: SparkSession, root: str, store: str) -> DataFrame:
    """Write the repaired ``games`` and ``plies`` of every corpus to ``store``, with the orphans' plies in
    ``quarantine`` and the games to read again in ``to_ingest``; returns the state of each game.

    One note switches all four tables, so a stop midway leaves the last state whole, and the
    tables under ``root`` are never changed.
    """
    games, plies = T.games(spark, root), T.plies(spark, root)
    states = _kept(spark, repair.game_states(games, plies), store)
    sinks.replace_together(repair.repaired(games, plies, states), store, states, {"games": GAME_ORDER})
    return states


def repair_corpora(spark: SparkSession, root: str) -> DataFrame:
    """Mend all corpora after interrupted or repeated ingestion; per game, what was wrong and removed."""
    return repair_corpora_to(spark, root, f"{checkpoint_root(spark)}/repaired-{uuid.uuid4().hex}")


def backfill_openings_to(spark: SparkSession, root: str, store: str) -> DataFrame:
    """Write the games of every corpus to ``store/games``, unnamed ones with the opening found for them;
    returns what was found."""
    games, plies = T.games(spark, root), T.plies(spark, root)
    found = _kept(spark, openings.found_openings(games, plies), store)
    sinks.replace_corpora(openings.with_openings(games, found), f"{store}/games", games, GAME_ORDER)
    return found


def backfill_openings(spark: SparkSession, root: str) -> DataFrame:
    """Name the opening of stored games that carry none, from positions they share with named games."""
    return backfill_openings_to(spark, root, f"{checkpoint_root(spark)}/openings-{uuid.uuid4().hex}")
