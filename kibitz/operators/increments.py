"""Reports as sums over games, so that stored ones can follow changes.

Every count and mean of a report is made of integer sums, and each game adds to them on its
own.  What a changed game added before can therefore be taken away again exactly, and
the other games need not be read.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kibitz.functions import results as res
from kibitz.operators import reports as R
from kibitz.schemas import KEY

Sums = dict[str, Column]


class SummedReport(NamedTuple):
    """How a report comes from sums: ``n`` is among them and tells how large a document is."""

    keys: list[str]
    measures: list[str]
    #: Rows to add up, from games and plies, and what each of them adds.
    cases: Callable[[DataFrame, DataFrame], DataFrame]
    sums: Callable[[], list[Column]]
    #: The report's own columns, from its sums.
    columns: Callable[[Sums], Sums]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([*(T.StructField(k, T.StringType()) for k in self.keys),
                             *(T.StructField(m, T.LongType()) for m in self.measures)])


def _by_result(keys: list[str], amount: str, cases: Callable[[DataFrame, DataFrame], DataFrame]) -> SummedReport:
    return SummedReport(
        keys, ["n", "white", "black", "draws"], cases,
        lambda: [F.count(F.lit(1)), F.count_if(res.is_white_win("result")), F.count_if(res.is_black_win("result")),
                 F.count_if(res.is_draw("result"))],
        lambda s: {amount: s["n"], "white_win_rate": F.try_divide(s["white"], s["n"]),
                   "black_win_rate": F.try_divide(s["black"], s["n"]), "draw_rate": F.try_divide(s["draws"], s["n"])})


REPORTS = {
    "openings": _by_result(["corpus_id", "eco", "opening_name"], "game_count",
                           lambda games, plies: R.opening_games(games)),
    "endgames": SummedReport(
        ["corpus_id", "material_signature"], ["n", "wins", "draws", "losses"],
        lambda games, plies: R.endgame_outcomes(plies, games),
        lambda: [F.count(F.lit(1)), *(F.count_if(F.col("outcome") == o) for o in ("win", "draw", "loss"))],
        lambda s: {"frequency": s["n"], "stronger_side_win_rate": F.try_divide(s["wins"], s["n"]),
                   "draw_rate": F.try_divide(s["draws"], s["n"]),
                   "stronger_side_loss_rate": F.try_divide(s["losses"], s["n"])}),
    "positions": _by_result(["corpus_id", "normalized_fen"], "reach_count",
                            lambda games, plies: R.position_results(plies, games)),
    "tricky": SummedReport(
        ["corpus_id", "normalized_fen"], ["n", "loss", "blunders", "think_ms", "timed"],
        lambda games, plies: R.judged_moves(plies, games),
        lambda: [F.count(F.lit(1)), F.sum("loss"), F.count_if(F.col("is_blunder")),
                 F.coalesce(F.sum("think_ms"), F.lit(0)), F.count("think_ms")],
        lambda s: {"support": s["n"], "avg_centipawn_loss": F.try_divide(s["loss"], s["n"]),
                   "blunder_probability": F.try_divide(s["blunders"], s["n"]),
                   "avg_think_time_ms": F.coalesce(F.try_divide(s["think_ms"], s["timed"]), F.lit(0.0))}),
}

#: Sums that tell one state of a game's rows in both tables from another.
FINGERPRINT = ["rows", "high", "low"]
GAME_SUMS = T.StructType([*(T.StructField(k, T.StringType()) for k in KEY),
                          *(T.StructField(m, T.LongType()) for m in FINGERPRINT)])


def added_up(rows: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    """One row per key with the total of each measure; keys whose totals are all zero go."""
    totals = rows.groupBy(*keys).agg(*(F.sum(m).cast("long").alias(m) for m in measures))
    return totals.where(" OR ".join(f"{m} <> 0" for m in measures))


def difference(now: DataFrame, before: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    """What must be added to ``before`` to get ``now``."""
    taken = before.select(*keys, *((-F.col(m)).alias(m) for m in measures))
    return added_up(now.select(*keys, *measures).unionByName(taken), keys, measures)


def report_sums(name: str, games: DataFrame, plies: DataFrame) -> DataFrame:
    """The sums of each document of report ``name``."""
    report = REPORTS[name]
    sums = [s.cast("long").alias(m) for m, s in zip(report.measures, report.sums())]
    return report.cases(games, plies).groupBy(*report.keys).agg(*sums)


def game_fingerprints(games: DataFrame, plies: DataFrame) -> DataFrame:
    """Per game id of either table, sums over the hashes of its rows.

    They combine before the shuffle, so that an id with very many plies is one small row per task.
    """
    def hashed(rows: DataFrame, table: str) -> DataFrame:
        # A hash passes over nulls, so where they stand is hashed too.
        row = F.xxhash64(F.lit(table), *rows.columns, *(F.col(c).isNull() for c in rows.columns))
        return rows.select(*KEY, row.alias("_hash"))

    rows = hashed(games, "games").unionByName(hashed(plies, "plies")).select(
        *KEY, F.lit(1).alias("rows"), F.shiftrightunsigned("_hash", 32).alias("high"),
        F.col("_hash").bitwiseAND(F.lit(0xFFFFFFFF)).alias("low"))
    return added_up(rows, KEY, FINGERPRINT)


def rows_of_games(rows: DataFrame, games: DataFrame) -> DataFrame:
    """The rows whose game is in ``games``.

    Hashes of the games are small, so Spark can mostly send them to the rows instead of moving all
    rows.  The few that pass by chance go in the second join.
    """
    mark = F.xxhash64(*KEY)
    near = rows.withColumn("_mark", mark).join(games.select(mark.alias("_mark")), "_mark", "left_semi")
    return near.drop("_mark").join(games, KEY, "left_semi")


def report_rows(name: str, sums: DataFrame) -> DataFrame:
    """The report itself, from the sums of its documents."""
    report = REPORTS[name]
    columns = report.columns({m: F.col(m) for m in report.measures})
    return sums.where("n > 0").select(*report.keys, *(c.alias(n) for n, c in columns.items()))


def changed_documents(name: str, stored: DataFrame, delta: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Documents that differ once ``delta`` is added to the ``stored`` sums, which may have several rows per document.

    Per document: corpus, report, item, opening name ('' outside openings), whether it was added,
    removed or changed, its size before and after, and its new columns as JSON (null if removed).
    Shares and means that differ by no more than ``tolerance`` of their size are equal.
    """
    report = REPORTS[name]
    mark = F.xxhash64(*report.keys)
    both = (stored.select(*report.keys, *report.measures, F.lit(False).alias("_new"))
            .unionByName(delta.select(*report.keys, *report.measures, F.lit(True).alias("_new"))))
    sums = both.groupBy(*report.keys).agg(
        F.max("_new").alias("_touched"),
        *(F.coalesce(F.sum(F.when(~F.col("_new"), F.col(m))), F.lit(0)).alias(f"_old_{m}") for m in report.measures),
        *(F.sum(m).alias(f"_new_{m}") for m in report.measures)).where("_touched")
    old, new = (report.columns({m: F.col(f"_{age}_{m}") for m in report.measures}) for age in ("old", "new"))
    differs = F.lit(False)
    for column in old:
        a, b = old[column], new[column]
        differs = differs | (F.abs(a - b) > tolerance * F.greatest(F.abs(a), F.abs(b)))
    amount = next(iter(new))
    had, has = F.col("_old_n") > 0, F.col("_new_n") > 0
    change = F.when(had & ~has, "removed").when(has & ~had, "added").when(had & has & differs, "changed")
    document = F.to_json(F.struct(*report.keys, *(c.alias(n) for n, c in new.items())))
    return sums.select(
        "corpus_id", F.lit(name).alias("report"), F.col(report.keys[1]).alias("item"),
        (F.col("opening_name") if "opening_name" in report.keys else F.lit("")).alias("opening_name"),
        change.alias("change"), F.when(had, old[amount]).alias("old_amount"),
        F.when(has, new[amount]).alias("new_amount"), F.when(has, document).alias("document"),
    ).where(F.col("change").isNotNull())
