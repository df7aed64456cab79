"""Export of stored corpora to files that chess programs read."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kibitz.operators import export
from kibitz.session import checkpoint_root
from kibitz.sources import sinks
from kibitz.sources import tables as T


def export_corpus_pgn_to(spark: SparkSession, root: str, dest: str) -> DataFrame:
    """Write every corpus of ``root`` to the new folder ``dest``; returns the exported games.

    ``dest/pgn/corpus_id=<corpus>/`` gets text files of whole games, an empty line after each;
    ``dest/left_out`` lists the other games with the reason, and ``dest/games`` keeps the texts
    by game id.  An existing export is never overwritten.
    """
    texts = export.pgn_texts(T.games(spark, root), T.plies(spark, root), T.game_players(spark, root))
    texts.write.parquet(f"{dest}/games")
    texts = spark.read.schema(texts.schema).parquet(f"{dest}/games")
    games = texts.where("reason IS NULL").drop("reason")
    sinks.write_texts(games.select("corpus_id", F.concat("pgn", F.lit("\n"))), f"{dest}/pgn", ["corpus_id"])
    texts.where("reason IS NOT NULL").drop("pgn").write.parquet(f"{dest}/left_out")
    return games


def export_corpus_pgn(spark: SparkSession, root: str) -> DataFrame:
    """Write all corpora as PGN files below the checkpoint folder; one row per exported game."""
    return export_corpus_pgn_to(spark, root, f"{checkpoint_root(spark)}/export-{uuid.uuid4().hex}")
