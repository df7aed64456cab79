"""The analysis reports: openings, endgames, positions, tricky positions and the
corpus summary, with the per-game intermediates they are built from.

Every function takes the stored ``games`` and ``plies`` DataFrames and returns
a lazy DataFrame; nothing is collected.  Exact repeated rows count once, and a
(corpus_id, game_id) held by several different games is left out wherever a
ply must be tied to its game (see :mod:`kibitz.operators.keys`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kibitz.functions import fen as fenf
from kibitz.functions import results as res
from kibitz.operators.history import own_reading, side_readings, with_history
from kibitz.operators.keys import SLICED_KEY, attach_games, keyed_plies
from kibitz.schemas import KEY
from kibitz.session import use_checkpoint_dir

DEFAULT_BOOK_PLIES = 0
DEFAULT_MIN_REACH = 1
DEFAULT_MIN_SUPPORT = 1
POSITIONS_REACHED_BOOK = 12


# --------------------------------------------------------------------------- openings

def opening_stats(games: DataFrame, by: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Per corpus and opening (ECO and name): game count and result rates.

    ``by`` splits each opening further, e.g. by rating band, speed or month.
    Games without an ECO are left out; '*' results count only in the
    denominator.  The distinct is keyed by whole rows (spread evenly), and
    the grouping aggregates map-side, so a very popular opening stays cheap.
    """
    keys = ["corpus_id", "eco", "opening_name", *by]
    return opening_games(games).groupBy(*keys).agg(*res.result_rates())


def opening_games(games: DataFrame) -> DataFrame:
    """The games that openings are counted from."""
    return games.distinct().where(F.col("eco") != "")


def ranked(df: DataFrame, partition: str, order: list, k: int, name: str = "rank") -> DataFrame:
    """Top ``k`` rows per ``partition`` by ``order``, numbered from 1.

    A row-number filter lets Spark limit each group before the shuffle, so a
    corpus with most of the rows does not sort them all in one task.
    """
    w = Window.partitionBy(partition).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)


def top_openings(games: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most played openings of each corpus."""
    stats = opening_stats(games)
    top = ranked(stats, "corpus_id", [F.desc("game_count"), "eco", "opening_name"], k)
    return top.select("corpus_id", "rank", "eco", "opening_name", "game_count",
                      "white_win_rate", "black_win_rate", "draw_rate")


def numbered(df: DataFrame, group: list[str], order: list, name: str = "place") -> DataFrame:
    """Number the rows of each group from 1 in the given order.

    The rows are sorted once over all tasks and kept in a checkpoint; a row's number
    is its place in its task plus the group's rows in earlier tasks.  So a
    group of any size is numbered without passing through one task.
    """
    use_checkpoint_dir(df.sparkSession)
    rows = (df.orderBy(*group, *order).withColumn("_id", F.monotonically_increasing_id())
            .withColumn("_task", F.shiftright("_id", 33)).checkpoint())
    earlier = Window.partitionBy(*group).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy(*group, "_task").agg(F.min("_id").alias("_task_start"),
                                           F.count(F.lit(1)).alias("_task_rows"))
              .withColumn("_rows_before", F.coalesce(F.sum("_task_rows").over(earlier), F.lit(0))))
    return (rows.join(starts, [*group, "_task"])
            .withColumn(name, F.col("_id") - F.col("_task_start") + F.col("_rows_before") + 1)
            .drop("_id", "_task", "_task_start", "_task_rows", "_rows_before"))


def sort_openings(df: DataFrame) -> DataFrame:
    return df.orderBy(F.desc("game_count"), "eco", "opening_name")


# --------------------------------------------------------------------------- endgames

ENDGAME = ["material_signature", "stronger_is_white"]


def _endgame_plies(plies: DataFrame) -> DataFrame:
    return (plies.where(F.col("fen_before").isNotNull() & fenf.is_endgame("fen_before"))
            .withColumns({"material_signature": fenf.material_signature("fen_before"),
                          "stronger_is_white": fenf.stronger_is_white("fen_before")}))


def endgames_reached(plies: DataFrame, games: DataFrame) -> DataFrame:
    """Per game, each distinct (endgame signature, stronger side) it reached, with
    the first ply showing it and how many plies show it."""
    rows = keyed_plies(_endgame_plies(plies), games, keep_orphans=True, spread=ENDGAME)
    return (rows.groupBy(*SLICED_KEY, *ENDGAME)
            .agg(F.min("ply").alias("first_ply"), F.count(F.lit(1)).alias("plies_in"))
            .drop("_slice"))


def endgame_outcomes(plies: DataFrame, games: DataFrame,
                     game_columns: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Each game's distinct endgames with the result for the stronger side, in ``outcome``."""
    items = _endgame_plies(plies).select(*KEY, *ENDGAME)
    joined = attach_games(items, games, keep_orphans=False, game_columns=["result", *game_columns],
                          spread=ENDGAME).distinct()
    return joined.withColumn("outcome", res.stronger_outcome("result", "stronger_is_white"))


def _conversion_rates(df: DataFrame, keys: list[str]) -> DataFrame:
    n = F.count(F.lit(1))
    return df.groupBy(*keys).agg(
        n.alias("frequency"),
        (F.count_if(F.col("outcome") == "win") / n).alias("stronger_side_win_rate"),
        (F.count_if(F.col("outcome") == "draw") / n).alias("draw_rate"),
        (F.count_if(F.col("outcome") == "loss") / n).alias("stronger_side_loss_rate"))


def endgame_stats(games: DataFrame, plies: DataFrame) -> DataFrame:
    """Per corpus and material signature: games reaching it and how the stronger side fared.

    A game counts once per distinct (signature, stronger side) it reached;
    plies without a stored game are dropped.  The rates sum to 1 ('*' is a draw).
    """
    return _conversion_rates(endgame_outcomes(plies, games),
                             ["corpus_id", "material_signature"])


def endgame_conversion_by_band(games: DataFrame, plies: DataFrame) -> DataFrame:
    """:func:`endgame_stats` split by the game's rating band."""
    return _conversion_rates(endgame_outcomes(plies, games, ["rating_band"]),
                             ["corpus_id", "rating_band", "material_signature"])


def sort_endgames(df: DataFrame) -> DataFrame:
    return df.orderBy(F.desc("frequency"), "material_signature")


# --------------------------------------------------------------------------- positions

def positions_reached(plies: DataFrame, games: DataFrame,
                      book_plies: int = POSITIONS_REACHED_BOOK) -> DataFrame:
    """Per game, each distinct position reached after ``book_plies``, with the first
    ply reaching it and the number of plies (repetitions) showing it."""
    p = plies.where(F.col("fen_before").isNotNull() & (F.col("ply") > book_plies))
    p = p.withColumn("normalized_fen", fenf.normalize_fen("fen_before"))
    rows = keyed_plies(p, games, keep_orphans=True, spread=["normalized_fen"])
    return (rows.groupBy(*SLICED_KEY, "normalized_fen")
            .agg(F.min("ply").alias("first_ply"), F.count(F.lit(1)).alias("times"))
            .drop("_slice"))


def position_frequency(games: DataFrame, plies: DataFrame,
                       book_plies: int = DEFAULT_BOOK_PLIES,
                       min_reach: int = DEFAULT_MIN_REACH) -> DataFrame:
    """Per corpus and position: games reaching it (after ``book_plies``) and their
    result rates, keeping positions reached by at least ``min_reach`` games.

    A game counts once per position however often it repeats it; the move
    counters are not part of a position.  The per-game distinct follows the
    join, whose partitioning by game it reuses, and the final grouping
    aggregates map-side, so the start position (reached by every game) does
    not pile up in one task.
    """
    return (position_results(plies, games, book_plies).groupBy("corpus_id", "normalized_fen")
            .agg(*res.result_rates(count_name="reach_count"))
            .where(F.col("reach_count") >= min_reach))


def position_results(plies: DataFrame, games: DataFrame, book_plies: int = DEFAULT_BOOK_PLIES) -> DataFrame:
    """Each game's distinct positions after ``book_plies``, with the game's result."""
    reached = (plies.where(F.col("fen_before").isNotNull() & ~res.is_in_book("ply", book_plies))
               .select(*KEY, fenf.normalize_fen("fen_before").alias("normalized_fen")))
    return attach_games(reached, games, keep_orphans=False, game_columns=["result"],
                        spread=["normalized_fen"]).distinct()


def position_explorer(games: DataFrame, plies: DataFrame) -> DataFrame:
    """Per corpus, position and move played there: games, their result rates and the
    mean evaluation, whatever the move order that led to the position.

    A game counts once per position and move; every ply with an evaluation that
    isn't a mate score counts in the mean.
    """
    p = (plies.where(F.col("fen_before").isNotNull())
         .withColumn("normalized_fen", fenf.normalize_fen("fen_before")))
    rows = keyed_plies(p, games, keep_orphans=False, game_columns=["result"],
                       spread=["normalized_fen"])
    score = F.when(~res.is_mate_score("eval_cp"), F.col("eval_cp"))
    per_game = (rows.groupBy(*SLICED_KEY, "result", "normalized_fen", "san")
                .agg(F.sum(score).alias("_sum"), F.count(score).alias("_n")))
    return (per_game.groupBy("corpus_id", "normalized_fen", "san")
            .agg(*res.result_rates(count_name="games"),
                 F.try_divide(F.sum("_sum"), F.sum("_n")).alias("avg_eval_cp")))


def material_lead_scores(games: DataFrame, plies: DataFrame) -> DataFrame:
    """Per corpus and size of a material lead: how often games reached it, and the mean
    score of the side that was ahead (White when even).  A game counts once for each
    distinct pair of lead and stronger side."""
    leads = (plies.where(F.col("fen_before").isNotNull())
             .select(*KEY, fenf.material_lead("fen_before").alias("lead"),
                     fenf.stronger_is_white("fen_before").alias("_white")))
    reached = attach_games(leads, games, keep_orphans=False, game_columns=["result"],
                           spread=["lead", "_white"]).distinct()
    return (reached.groupBy("corpus_id", "lead")
            .agg(F.count(F.lit(1)).alias("cases"),
                 F.avg(res.stronger_score("result", "_white")).alias("avg_score")))


def sort_positions(df: DataFrame) -> DataFrame:
    return df.orderBy(F.desc("reach_count"), "normalized_fen")


# --------------------------------------------------------------------------- moves

def loss_rows(plies: DataFrame, games: DataFrame, keep_orphans: bool = True,
              game_columns: list[str] | tuple[str, ...] = (),
              threshold: int = res.BLUNDER_CP, eval_cap: int | None = None,
              adjacent_only: bool = False) -> DataFrame:
    """Retained plies (with a position and an evaluation) that have a previous
    retained ply in their game, with the mover's centipawn loss.

    ``prev_eval`` is the evaluation of the game's previous retained ply and
    ``prev_clock`` the clock of the same side's previous retained ply.  ``eval_cap`` clips evaluations (mate scores
    included) to +/- the cap before the loss is taken; ``adjacent_only``
    keeps a previous evaluation only when it belongs to the immediately
    preceding ply.
    """
    p = plies.where(F.col("fen_before").isNotNull() & F.col("eval_cp").isNotNull())
    clocks = side_readings("clock_ms")
    rows = with_history(p, games, keep_orphans, game_columns, latest={
        "prev_eval": F.col("eval_cp"), "_prev_ply": F.col("ply"), **clocks})
    rows = rows.withColumn("prev_clock", own_reading("clock_ms")).drop(*clocks)
    if adjacent_only:
        rows = rows.withColumn("prev_eval", F.when(F.col("_prev_ply") == F.col("ply") - 1,
                                                   F.col("prev_eval")))
    if eval_cap is not None:
        def capped(c: str):
            return F.least(F.greatest(F.col(c), F.lit(-eval_cap)), F.lit(eval_cap))
        rows = rows.withColumn("prev_eval", capped("prev_eval")).withColumn("eval_cp", capped("eval_cp"))
    loss = res.cp_loss("prev_eval", "eval_cp", "side")
    return (rows.where(F.col("prev_eval").isNotNull()).drop("_prev_ply")
            .withColumn("loss", loss)
            .withColumn("is_blunder", res.is_blunder("loss", threshold)))


def ply_centipawn_loss(plies: DataFrame, games: DataFrame) -> DataFrame:
    """Per-move centipawn loss and blunder flag (plies of orphan games included)."""
    return loss_rows(plies, games).select(*KEY, "ply", "side", "prev_eval", "eval_cp",
                                          "loss", "is_blunder")


def tricky_positions(plies: DataFrame, games: DataFrame,
                     min_support: int = DEFAULT_MIN_SUPPORT,
                     blunder_threshold_cp: int = res.BLUNDER_CP,
                     eval_cap: int | None = None, adjacent_only: bool = False,
                     with_increment: bool = False) -> DataFrame:
    """Per corpus and position: moves played there, mean centipawn loss, blunder
    share and mean think time (0.0 when no clock pair exists).

    By default mate scores enter the loss uncapped, a previous evaluation may
    lie across plies without one, think time leaves out the increment, and a
    missing current clock after a known one counts as 0 ms; ``eval_cap``,
    ``adjacent_only`` and ``with_increment`` change those choices.
    """
    rows = judged_moves(plies, games, blunder_threshold_cp, eval_cap, adjacent_only, with_increment)
    return (rows.groupBy("corpus_id", "normalized_fen")
            .agg(F.count(F.lit(1)).alias("support"),
                 F.avg("loss").alias("avg_centipawn_loss"),
                 F.avg(F.col("is_blunder").cast("double")).alias("blunder_probability"),
                 F.coalesce(F.avg("think_ms"), F.lit(0.0)).alias("avg_think_time_ms"))
            .where(F.col("support") >= min_support))


def judged_moves(plies: DataFrame, games: DataFrame, blunder_threshold_cp: int = res.BLUNDER_CP,
                 eval_cap: int | None = None, adjacent_only: bool = False,
                 with_increment: bool = False) -> DataFrame:
    """Each move with its position, centipawn loss, blunder flag and think time, as
    :func:`tricky_positions` counts them."""
    rows = loss_rows(plies, games, threshold=blunder_threshold_cp, eval_cap=eval_cap,
                     adjacent_only=adjacent_only,
                     game_columns=["increment_ms"] if with_increment else ())
    spent = F.col("prev_clock") - F.col("clock_ms")
    if with_increment:
        spent = spent + F.coalesce(F.col("increment_ms"), F.lit(0))
    think = F.when(F.col("prev_clock").isNotNull(), F.greatest(F.lit(0), spent))
    return rows.select("corpus_id", fenf.normalize_fen("fen_before").alias("normalized_fen"),
                       "loss", "is_blunder", think.alias("think_ms"))


def sort_tricky(df: DataFrame) -> DataFrame:
    return df.orderBy(F.desc("avg_centipawn_loss"), F.desc("avg_think_time_ms"), "normalized_fen")


def top_tricky_positions(plies: DataFrame, games: DataFrame, min_support: int = 5,
                         k: int = 20) -> DataFrame:
    """The ``k`` hardest positions per corpus among those seen ``min_support`` times."""
    t = tricky_positions(plies, games, min_support=min_support)
    top = ranked(t, "corpus_id", [F.desc("avg_centipawn_loss"), F.desc("avg_think_time_ms"),
                                  "normalized_fen"], k)
    return top.select("corpus_id", "rank", "normalized_fen", "support", "avg_centipawn_loss",
                      "blunder_probability", "avg_think_time_ms")


# --------------------------------------------------------------------------- summary

def corpus_totals(games: DataFrame, corpus_ids: DataFrame | None = None) -> DataFrame:
    """Per corpus: games, draw rate, mean ply count and month range.

    'unknown' months are ignored unless nothing else exists.  ``corpus_ids``
    (one ``corpus_id`` column) adds corpora without games, which get zeros
    and '' months.
    """
    g = games.distinct()
    known = F.when(F.col("year_month") != "unknown", F.col("year_month"))
    totals = g.groupBy("corpus_id").agg(
        F.count(F.lit(1)).alias("total_games"),
        (F.count_if(res.is_draw("result")) / F.count(F.lit(1))).alias("draw_rate"),
        F.avg("ply_count").cast("double").alias("avg_ply_count"),
        F.coalesce(F.min(known), F.min("year_month")).alias("date_from"),
        F.coalesce(F.max(known), F.max("year_month")).alias("date_to"))
    if corpus_ids is not None:
        ids = corpus_ids.select("corpus_id").union(games.select("corpus_id")).distinct()
        totals = ids.join(totals, "corpus_id", "left")
    return totals.select(
        "corpus_id",
        F.coalesce("total_games", F.lit(0).cast("long")).alias("total_games"),
        F.coalesce("draw_rate", F.lit(0.0)).alias("draw_rate"),
        F.coalesce("avg_ply_count", F.lit(0.0)).alias("avg_ply_count"),
        F.coalesce("date_from", F.lit("")).alias("date_from"),
        F.coalesce("date_to", F.lit("")).alias("date_to"))


def rating_distribution(games: DataFrame) -> DataFrame:
    """Games per rating band in each corpus."""
    return (games.distinct().groupBy("corpus_id", "rating_band")
            .agg(F.count(F.lit(1)).alias("game_count")))


def first_moves(plies: DataFrame, games: DataFrame) -> DataFrame:
    """How often each first move is played in each corpus."""
    rows = keyed_plies(plies.where(F.col("ply") == 1), games, keep_orphans=True, spread=["san"])
    return rows.groupBy("corpus_id", "san").agg(F.count(F.lit(1)).alias("game_count"))


def last_moves(plies: DataFrame, games: DataFrame) -> DataFrame:
    """The final recorded move of every game having plies."""
    rows = attach_games(plies.select(*KEY, "ply", "san"), games, keep_orphans=True, spread=["ply"])
    slices = rows.groupBy(*SLICED_KEY).agg(F.max(F.struct("ply", "san")).alias("_last"),
                                           F.count_distinct("ply").alias("_plies"))
    last = F.max("_last")
    return (slices.groupBy(*KEY)
            .agg(last["ply"].alias("last_ply"), last["san"].alias("last_san"),
                 F.sum("_plies").alias("plies")))


def termination_mix(games: DataFrame, plies: DataFrame) -> DataFrame:
    """Games per way of ending (mate, timeout, resign, other) in each corpus."""
    last = last_moves(plies, games).select(*KEY, "last_san")
    g = games.distinct().join(last, KEY, "left")
    return (g.groupBy("corpus_id", res.termination_kind("termination", "last_san").alias("kind"))
            .agg(F.count(F.lit(1)).alias("game_count")))


def _pairs(df: DataFrame, key: str) -> DataFrame:
    item = F.struct((-F.col("game_count")).alias("n"), F.coalesce(F.col(key), F.lit("")).alias("k"))
    ordered = F.sort_array(F.collect_list(item))
    as_pairs = F.transform(ordered, lambda e: F.struct(e["k"].alias("key"),
                                                       (-e["n"]).alias("game_count")))
    return df.groupBy("corpus_id").agg(as_pairs.alias(key + "_items"))


def corpus_summary(games: DataFrame, plies: DataFrame,
                   corpus_ids: DataFrame | None = None) -> DataFrame:
    """One nested row per corpus: totals, month range, and (key, game_count) arrays of
    rating bands, termination kinds and first moves, each sorted by count
    descending then key.  The arrays are bounded by the number of bands, kinds
    and distinct first moves, not by the corpus size."""
    empty = F.array().cast("array<struct<key:string,game_count:bigint>>")
    totals = corpus_totals(games, corpus_ids)
    bands = _pairs(rating_distribution(games), "rating_band")
    kinds = _pairs(termination_mix(games, plies), "kind")
    firsts = _pairs(first_moves(plies, games), "san")
    out = (totals.join(bands, "corpus_id", "left").join(kinds, "corpus_id", "left")
           .join(firsts, "corpus_id", "left"))
    return out.select(
        "corpus_id", "total_games", "date_from", "date_to", "draw_rate", "avg_ply_count",
        F.coalesce("rating_band_items", empty).alias("rating_distribution"),
        F.coalesce("kind_items", empty).alias("termination_mix"),
        F.coalesce("san_items", empty).alias("first_moves"))


REPORT_NAMES = ["openings", "endgames", "positions", "tricky", "summary"]


def analyze(games: DataFrame, plies: DataFrame, reports: str | list[str] | None = "all",
            book_plies: int = DEFAULT_BOOK_PLIES, min_reach: int = DEFAULT_MIN_REACH,
            min_support: int = DEFAULT_MIN_SUPPORT) -> dict[str, DataFrame]:
    """The requested reports over one corpus's games and plies, by name, in order.

    Names ignore case and spaces and repeat once; empty or 'all' means all
    five.  An unknown name raises before any work.
    """
    if reports is None or isinstance(reports, str):
        items = [r.strip().lower() for r in (reports or "").split(",")]
    else:
        items = [r.strip().lower() for r in reports]
    items = list(dict.fromkeys(i for i in items if i))
    unknown = [i for i in items if i not in REPORT_NAMES and i != "all"]
    if unknown:
        raise ValueError(f"unknown report: {unknown[0]}")
    if not items or "all" in items:
        items = REPORT_NAMES
    build = {
        "openings": lambda: opening_stats(games),
        "endgames": lambda: endgame_stats(games, plies),
        "positions": lambda: position_frequency(games, plies, book_plies, min_reach),
        "tricky": lambda: tricky_positions(plies, games, min_support),
        "summary": lambda: corpus_summary(games, plies),
    }
    return {name: build[name]() for name in items}
