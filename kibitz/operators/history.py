"""What came earlier in a game, for every ply, without one window over a whole game.

A game id can hold a large part of all plies (orphans of many games share ids such as
'?').  Plies are therefore dealt by game and span of ply numbers.  Each span is sorted
and scanned on its own; one row per span carries what later spans need, and games are
joined to these rows.  So plies are shuffled once, and none of the shuffles
gathers a whole game's plies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kibitz.operators.keys import attach_games
from kibitz.schemas import KEY

SPAN_PLIES = 16
#: Span of rows without a ply number, before all others.
NO_PLY = -(1 << 62)
#: Rows with equal ply numbers go by their other columns.
ORDER = ["ply", "san", "uci", "fen_before", "eval_cp", "clock_ms"]
SPAN = [*KEY, "_span"]


def with_history(plies: DataFrame, games: DataFrame, keep_orphans: bool,
                 game_columns: list[str] | tuple[str, ...] = (),
                 latest: dict[str, Column] | None = None, sums: dict[str, Column] | None = None,
                 hashes: dict[str, Column] | None = None) -> DataFrame:
    """Distinct plies of unambiguous keys with columns about earlier plies of the game.

    ``latest`` gives the last value that isn't null among earlier rows; a struct tells a
    null reading from none.  ``sums`` adds up, and ``hashes`` combines by exclusive or, a value
    over all rows with a smaller ply number (0 if there are none); they may use column ``new_ply``,
    which is false where a ply number repeats.  Orphans and ``game_columns`` are
    treated as in :func:`kibitz.operators.keys.attach_games`.
    """
    latest, sums, hashes = latest or {}, sums or {}, hashes or {}
    order = [c for c in ORDER if c in plies.columns] + [c for c in plies.columns if c not in (*ORDER, *KEY)]
    first, here = Window.unboundedPreceding, Window.currentRow
    # With the same nulls left out for both uses of the rows, Spark shuffles the plies only once.
    span = F.coalesce(F.floor(F.col("ply") / SPAN_PLIES), F.lit(NO_PLY))
    rows = plies.dropna(subset=KEY).withColumn("_span", span).repartition(*SPAN).distinct()
    by_row = Window.partitionBy(*SPAN).orderBy(*order)
    by_ply = Window.partitionBy(*SPAN).orderBy("ply")
    rows = rows.withColumn("new_ply", ~F.lag("ply").over(by_row).eqNullSafe(F.col("ply")))
    by_span = Window.partitionBy(*KEY).orderBy("_span").rowsBetween(first, -1)

    def running(row_end: int, ply_end: int) -> dict[str, Column]:
        rows_until, plies_until = by_row.rowsBetween(first, row_end), by_ply.rangeBetween(first, ply_end)
        return ({n: F.last(c, ignorenulls=True).over(rows_until) for n, c in latest.items()}
                | {n: F.sum(c).over(plies_until) for n, c in sums.items()}
                | {n: F.bit_xor(c).over(plies_until) for n, c in hashes.items()})

    names = [*latest, *sums, *hashes]
    ends = (rows.withColumns(running(here, here) | {"_next": F.lead("ply").over(by_row)})
            .where(F.col("_next").isNull()).select(*SPAN, *names))
    before = attach_games(ends, games, keep_orphans, game_columns).select(
        *SPAN, *game_columns,
        *(F.last(n, ignorenulls=True).over(by_span).alias(f"_{n}") for n in latest),
        *(F.sum(n).over(by_span).alias(f"_{n}") for n in sums),
        *(F.bit_xor(n).over(by_span).alias(f"_{n}") for n in hashes))

    def zero(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0))

    # The plies are sorted by span already, and a merge join leaves them where they are.
    joined = rows.withColumns(running(-1, -1)).join(before.hint("merge"), SPAN).where("ply IS NOT NULL")
    return joined.withColumns(
        {n: F.coalesce(F.col(n), F.col(f"_{n}")) for n in latest}
        | {n: zero(n) + zero(f"_{n}") for n in sums}
        | {n: zero(n).bitwiseXOR(zero(f"_{n}")) for n in hashes}).drop("_span", "new_ply", *(f"_{n}" for n in names))


def side_readings(column: str) -> dict[str, Column]:
    """``latest`` columns that hold each side's last reading of ``column``, null readings included."""
    return {f"{column}_{side}": F.when(F.col("side") == side, F.struct(column)) for side in ("white", "black")}


def own_reading(column: str) -> Column:
    """The mover's last reading, from the columns of :func:`side_readings`."""
    return F.when(F.col("side") == "white", F.col(f"{column}_white")).otherwise(F.col(f"{column}_black"))[column]
