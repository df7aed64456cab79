"""Game keys: exact-repeat removal and ambiguous (corpus_id, game_id) keys.

A stored game id can be shared by different games (a bare ``Site`` such as '?'),
and files delivered twice repeat rows exactly.  The reports count an exact
repeat once and leave ambiguous keys out of both tables, since such keys make
joins fan out and per-game windows mix games.

Games collapse map-side before their one shuffle by key.  Rows that hang on a game
can be many for one id, so they are dealt by key and slice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kibitz.schemas import KEY


def key_status(games: DataFrame) -> DataFrame:
    """One row per (corpus_id, game_id) of ``games``.

    ``unique_key`` is true when all rows of the key are exact copies of one
    game; the game's columns are then that game's values (null otherwise).
    The smallest and largest whole row per key are compared, which needs one
    partial-then-final aggregation instead of a distinct followed by a count.
    """
    rest = [c for c in games.columns if c not in KEY]
    row = F.struct(*rest)
    agg = games.groupBy(*KEY).agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    unique = F.col("_lo").eqNullSafe(F.col("_hi"))
    return agg.select(*KEY, unique.alias("unique_key"),
                      *[F.when(unique, F.col("_lo")[c]).alias(c) for c in rest])


def unique_games(games: DataFrame) -> DataFrame:
    """Games of unambiguous keys, one row each (exact repeats collapsed)."""
    return key_status(games).where("unique_key").drop("unique_key")


#: A game id's rows are dealt to this many slices (a power of two), so that one with very many rows is not one task.
SLICES = 8
SLICED_KEY = [*KEY, "_slice"]


def attach_games(rows: DataFrame, games: DataFrame, keep_orphans: bool,
                 game_columns: list[str] | tuple[str, ...] = (),
                 spread: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Rows keyed by (corpus_id, game_id) without ambiguous keys, with game columns.

    ``keep_orphans`` keeps rows whose game row is missing (their game columns
    are null); otherwise only rows of a stored, unambiguous game remain.  The
    join is keyed by game, so later per-game distincts and groupings reuse its
    partitioning instead of shuffling again.  It is always a merge join: games are so
    small on disk that Spark would broadcast all of them, and run out of memory.

    With ``spread``, rows of a game that differ in these columns may go to
    different tasks: they are dealt by ``SLICED_KEY``, whose last column stays in
    the result.  Groupings by ``SLICED_KEY`` and all ``spread`` columns need no shuffle.
    """
    status = key_status(games).select(*KEY, "unique_key", *game_columns)
    keys = KEY
    if spread:
        keys = SLICED_KEY
        # Never null: a null check would work out the columns below twice.
        rows = rows.withColumn("_slice", F.xxhash64(*spread).bitwiseAND(F.lit(SLICES - 1).cast("long")))
        status = status.withColumn("_slice", F.explode(F.array(*(F.lit(n).cast("long") for n in range(SLICES)))))
    if keep_orphans:
        joined = (rows.join(status.hint("merge"), keys, "left")
                  .where(F.col("unique_key").isNull() | F.col("unique_key")))
    else:
        joined = rows.join(status.where("unique_key").hint("merge"), keys, "inner")
    return joined.drop("unique_key")


def keyed_plies(plies: DataFrame, games: DataFrame, keep_orphans: bool,
                game_columns: list[str] | tuple[str, ...] = (),
                spread: list[str] | tuple[str, ...] = ("ply",)) -> DataFrame:
    """Plies with exact repeats removed and ambiguous game keys left out
    (see :func:`attach_games`)."""
    return attach_games(plies, games, keep_orphans, game_columns, spread).distinct()


def join_lookup(rows: DataFrame, lookup: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join with a table that has few rows per ``keys``, also if very many rows share a key.

    A grouped table is dealt by its keys already, which keeps adaptive execution
    from splitting a large key.  With a hash of the keys as one more, it is dealt anew.
    """
    mark = F.xxhash64(*keys)
    return (rows.withColumn("_mark", mark).join(lookup.withColumn("_mark", mark), [*keys, "_mark"], how)
            .drop("_mark"))
