"""Openings of games that name none, from positions they share with named games."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kibitz.functions import fen as fenf
from kibitz.operators.keys import SLICED_KEY, attach_games, join_lookup, unique_games
from kibitz.operators.replay import replay_positions
from kibitz.schemas import KEY
from kibitz.session import stored

BOOK_PLIES = 12
OPENING = ["eco", "opening_name"]


def is_unnamed(eco: str = "eco"):
    return F.col(eco).isin("", "?")


def book_positions(plies: DataFrame, games: DataFrame, last_ply: int = BOOK_PLIES) -> DataFrame:
    """Positions before plies 2 to ``last_ply``: corpus_id, game_id, ply, normalized_fen.

    Games stored without any position are replayed that far.
    """
    stored = plies.where(F.col("ply").between(2, last_ply) & F.col("fen_before").isNotNull())
    replayed = replay_positions(plies, games, first_plies=last_ply).where("ply >= 2")
    columns = [*KEY, "ply", fenf.normalize_fen("fen_before").alias("normalized_fen")]
    return stored.select(*columns).unionByName(replayed.select(*columns))


def opening_index(positions: DataFrame) -> DataFrame:
    """Per position, the opening that most named games having it carry, and their number (``support``).

    ``positions`` are book positions with their game's opening.  Ties go to the smaller ECO code, then name.
    """
    held = positions.where(~is_unnamed()).select(*SLICED_KEY, "normalized_fen", *OPENING).distinct()
    support = held.groupBy("normalized_fen", *OPENING).agg(F.count("*").alias("support"))
    best = F.min(F.struct((-F.col("support")).alias("_order"), *OPENING, "support"))
    return support.groupBy("normalized_fen").agg(best.alias("_best")).select(
        "normalized_fen", *(F.col("_best")[c].alias(c) for c in (*OPENING, "support")))


def found_openings(games: DataFrame, plies: DataFrame) -> DataFrame:
    """One row per unnamed game: eco, opening_name, ply and support of its latest book position
    that a named game of any corpus has too; null without one.

    Ids shared by different games are left out.
    """
    # Both sides of the search read them, and replaying games takes long.
    positions = stored(attach_games(book_positions(plies, games), games, keep_orphans=False, game_columns=OPENING,
                                    spread=["normalized_fen"]))
    unnamed = positions.where(is_unnamed()).select(*KEY, "ply", "normalized_fen")
    # The first positions stand in very many games.
    hits = join_lookup(unnamed, opening_index(positions), ["normalized_fen"])
    latest = hits.groupBy(*KEY).agg(F.max(F.struct("ply", *OPENING, "support")).alias("_hit"))
    return (unique_games(games).where(is_unnamed()).select(*KEY).join(latest, KEY, "left")
            .select(*KEY, *(F.col("_hit")[c].alias(c) for c in (*OPENING, "ply", "support"))))


def with_openings(games: DataFrame, found: DataFrame) -> DataFrame:
    """All rows of ``games``, the unnamed ones with the openings that ``found`` has for them."""
    better = found.where("eco IS NOT NULL").select(*KEY, *(F.col(c).alias(f"_{c}") for c in OPENING))
    return games.join(better, KEY, "left").select(
        *(F.coalesce(f"_{c}", c).alias(c) if c in OPENING else F.col(c) for c in games.columns))
