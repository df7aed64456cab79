"""Stored games written back as PGN texts, with evaluations and clocks in their comments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kibitz.functions import results as res
from kibitz.functions.annotations import MATE_BASE
from kibitz.operators.keys import SLICED_KEY, key_status, keyed_plies
from kibitz.schemas import KEY


def eval_command(eval_cp: str = "eval_cp") -> Column:
    """``[%eval -0.34]``, or ``[%eval #-3]`` for a mate; null without a valid evaluation."""
    cp = F.col(eval_cp).cast("long")
    distance = F.lit(MATE_BASE) - F.abs(cp)
    mate = F.concat(F.when(cp < 0, "#-").otherwise("#"), distance.cast("string"))
    pawns = (cp.cast("decimal(12,2)") / 100).cast("decimal(12,2)").cast("string")
    value = F.when(distance < 0, None).when(res.is_mate_score(cp), mate).otherwise(pawns)
    return F.concat(F.lit("[%eval "), value, F.lit("]"))


def clock_command(clock_ms: str = "clock_ms") -> Column:
    """``[%clk 0:05:00]``, with milliseconds unless they are zero; null without a valid clock."""
    ms = F.when(F.col(clock_ms) >= 0, F.col(clock_ms))
    seconds = F.floor(ms / 1000)
    whole = F.format_string("%d:%02d:%02d", F.floor(seconds / 3600), F.floor(seconds / 60) % 60, seconds % 60)
    part = F.when(ms % 1000 == 0, "").otherwise(F.format_string(".%03d", ms % 1000))
    return F.when(ms.isNotNull(), F.concat(F.lit("[%clk "), whole, part, F.lit("]")))


def move_text() -> Column:
    """A ply with its number and comment, such as ``1... e5 { [%clk 0:05:00] }``."""
    number = F.concat(F.floor((F.col("ply") + 1) / 2).cast("string"),
                      F.when(F.col("ply") % 2 == 1, ".").otherwise("..."))
    commands = F.concat_ws(" ", eval_command(), clock_command())
    comment = F.when(commands != "", F.concat(F.lit("{ "), commands, F.lit(" }")))
    return F.concat_ws(" ", number, F.nullif("san", F.lit("")), comment)


def _tag(key: str, value: Column) -> Column:
    return F.concat(F.lit(f'[{key} "'), value, F.lit('"]'))


def _tag_lines() -> Column:
    """All tag lines; those of optional tags are missing where nothing is stored."""
    def known(column: str) -> Column:
        return F.coalesce(F.nullif(column, F.lit("")), F.lit("?"))

    date = F.coalesce(F.date_format("game_date", "yyyy.MM.dd"), F.lit("????.??.??"))
    always = {"Event": F.col("corpus_id"), "Site": F.lit("?"), "Date": date, "Round": F.lit("?"),
              "White": known("white"), "Black": known("black"), "Result": F.col("result"),
              "GameId": F.col("game_id")}
    stored = {"ECO": "eco", "Opening": "opening_name", "WhiteElo": "white_elo", "BlackElo": "black_elo",
              "Termination": "termination"}
    return F.concat_ws("\n", *(_tag(k, v) for k, v in always.items()),
                       *(_tag(k, F.nullif(F.col(v).cast("string"), F.lit(""))) for k, v in stored.items()))


def pgn_texts(games: DataFrame, plies: DataFrame, players: DataFrame) -> DataFrame:
    """One row per stored game id: ``pgn``, or the ``reason`` why it can't be written.

    ``ambiguous``: different games share the id; ``ambiguous_players``: so do different pairs of
    players; ``incomplete``: there isn't exactly one ply for each number up to the ply count.
    Exact repeats count once.

    Plies of one number are reduced to one row before a game's moves come together, and numbers
    beyond the ply count bring no text, so a row never holds more than the moves of one whole game.
    """
    moves = (keyed_plies(plies, games, keep_orphans=False, game_columns=["ply_count"])
             .groupBy(*SLICED_KEY, "ply", "ply_count")
             .agg(F.count(F.lit(1)).alias("_rows"), F.min(move_text()).alias("_text")))
    expected = F.col("ply").between(1, F.col("ply_count")) & (F.col("_rows") == 1)
    movetext = moves.groupBy(*KEY).agg(
        F.count_if(~expected).alias("_wrong"), F.count_if(expected).alias("_moves"),
        F.array_sort(F.collect_list(F.when(expected, F.struct("ply", "_text")))).alias("_texts"))
    pairs = key_status(players).select(*KEY, F.col("unique_key").alias("_one_pair"), "white", "black")
    complete = ((F.coalesce("_wrong", F.lit(0)) == 0)
                & (F.coalesce("_moves", F.lit(0)) == F.greatest(F.col("ply_count"), F.lit(0))))
    reason = (F.when(~F.col("unique_key"), "ambiguous").when(~F.col("_one_pair"), "ambiguous_players")
              .when(~complete, "incomplete"))
    line = F.concat_ws(" ", F.transform("_texts", lambda m: m["_text"]), "result")
    return (key_status(games).join(movetext, KEY, "left").join(pairs, KEY, "left")
            .withColumn("reason", reason)
            .select(*KEY, "reason",
                    F.when(F.col("reason").isNull(), F.concat(_tag_lines(), F.lit("\n\n"), line)).alias("pgn")))
