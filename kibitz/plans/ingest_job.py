"""The ingestion job: raw PGN lines of every specified corpus to stored games and
plies, and the position backfill for corpora ingested without replay.

The parsed and sliced games are kept (memory, spilling to disk) for the two
writes that read them, so each game is parsed and replayed once per run.
Writes replace the corpora of the run whole and leave others alone, so a rerun
after a stop, or with a narrower spec, leaves exactly its own rows.
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kibitz.operators import ingest, split
from kibitz.operators.replay import replay_positions
from kibitz.operators.validation import quarantine_from_texts
from kibitz.schemas import GAMES, KEY, PLIES
from kibitz.sources import sinks
from kibitz.sources import tables as T

log = logging.getLogger(__name__)


def run_ingest(spark: SparkSession, root: str, dest: str, corpora: list[str] | None = None
               ) -> dict[str, int]:
    """Ingest the raw lines of ``root`` for the specified corpora (all, or ``corpora``)
    into ``dest/games`` and ``dest/plies``, with rejected texts in
    ``dest/quarantine``.  Returns counts of stored games and skipped texts."""
    lines = T.pgn_lines(spark, root)
    specs = T.corpus_specs(spark, root)
    if corpora is not None:
        specs = specs.where(F.col("corpus_id").isin(*corpora))
        lines = lines.where(F.col("corpus_id").isin(*corpora))
    # The raw text is split into games once and shared by the stored games and
    # the quarantine; the kept games are shared by the games and plies writes.
    texts = split.game_texts(lines, rule="tags").persist(StorageLevel.MEMORY_AND_DISK)
    kept = ingest.kept_from_texts(texts, specs).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        games = ingest.games_table(kept)
        plies = ingest.plies_table(kept)
        sinks.write_corpus(games, plies, dest, specs)
        rejected = quarantine_from_texts(texts, lines).join(
            lines.select("file_name", "corpus_id").distinct(), "file_name")
        sinks.write_report(rejected, dest, "quarantine",
                           lines.select("corpus_id").union(specs.select("corpus_id")))
        stats = (rejected
                 .join(specs.select("corpus_id"), "corpus_id", "left_semi")
                 .where(F.col("reason") == "no_tags").count())
        stored = kept.count()
    finally:
        kept.unpersist()
        texts.unpersist()
    log.info("stored %d games; skipped %d texts that are not PGN", stored, stats)
    return {"games": stored, "skipped_non_pgn": stats}


def read_stored(spark: SparkSession, dest: str, corpus_id: str | None = None
                ) -> tuple[DataFrame, DataFrame]:
    """Games and plies as :func:`run_ingest` last stored them;
    with ``corpus_id`` only that corpus's partitions are read."""
    games = sinks.read_current(spark, f"{dest}/games").select(*GAMES.names)
    plies = sinks.read_current(spark, f"{dest}/plies").select(*PLIES.names)
    if corpus_id is not None:
        games = games.where(F.col("corpus_id") == corpus_id)
        plies = plies.where(F.col("corpus_id") == corpus_id)
    return games, plies


def backfill_positions(spark: SparkSession, root: str, dest: str) -> DataFrame:
    """Rewrite the plies of every corpus that gains positions, with uci and
    fen_before filled in by replay, under ``dest/plies`` partitioned by corpus.
    Plies keep their other columns; those past the first unplayable move stay
    without a position."""
    plies, games = T.plies(spark, root), T.games(spark, root)
    found = replay_positions(plies, games)
    touched = found.select("corpus_id").distinct()
    base = plies.join(touched, "corpus_id", "left_semi")
    filled = (base.join(found.withColumnRenamed("uci", "_uci")
                        .withColumnRenamed("fen_before", "_fen"), [*KEY, "ply"], "left")
              .select(*KEY, "ply", "side", "san",
                      F.coalesce("_uci", "uci").alias("uci"),
                      F.coalesce("_fen", "fen_before").alias("fen_before"),
                      "eval_cp", "clock_ms"))
    sinks.replace_corpora(filled, f"{dest}/plies", touched, folders=True)
    return sinks.read_current(spark, f"{dest}/plies")
