"""Player reports: openings, results, accuracy and use of the clock per player.

A game's players come from ``players`` (corpus_id, game_id, white, black).  Every
game becomes one row first, with what its plies add summed per side, and only
then two rows, one for each player.  So plies are shuffled once, by game, and
the busiest player costs no more than a partial sum in each task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kibitz.functions import results as res
from kibitz.operators.history import own_reading, side_readings, with_history
from kibitz.operators.keys import unique_games
from kibitz.schemas import KEY

#: Names that stand for no player.
NO_PLAYER = ["", "?"]
SIDES = ["white", "black"]


def game_sides(games: DataFrame, per_side: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """One row per player of each game: the game's columns with ``player``, ``side``,
    ``elo`` and ``outcome`` ('win', 'draw', 'loss', or null for an unfinished game).

    ``games`` holds white and black.  For each name in ``per_side``, the columns
    white_<name> and black_<name> become <name>, taken from the player's side.
    """
    def seen_from(side: str, won, lost):
        outcome = (F.when(won("result"), "win").when(lost("result"), "loss")
                   .when(res.is_draw("result"), "draw"))
        return F.struct(F.lit(side).alias("side"), F.col(side).alias("player"),
                        F.col(f"{side}_elo").alias("elo"), outcome.alias("outcome"),
                        *[F.col(f"{side}_{c}").alias(c) for c in per_side])

    both = F.array(seen_from("white", res.is_white_win, res.is_black_win),
                   seen_from("black", res.is_black_win, res.is_white_win))
    rest = [c for c in games.columns if c not in SIDES and not c.startswith(("white_", "black_"))]
    return (games.select(*rest, F.inline(both))
            .where(F.col("player").isNotNull() & ~F.col("player").isin(*NO_PLAYER)))


def named_games(games: DataFrame, players: DataFrame) -> DataFrame:
    """Games with their players' names, leaving out keys that stand for several
    games or several pairs of players, and games without a row of players."""
    return unique_games(games).join(unique_games(players.select(*KEY, *SIDES)), KEY)


def opening_stats_by_player(games: DataFrame, players: DataFrame) -> DataFrame:
    """Per corpus, player, side and opening: games and the player's result rates."""
    n = F.count(F.lit(1))
    rows = game_sides(named_games(games, players).where(F.col("eco") != ""))
    return (rows.groupBy("corpus_id", "player", "side", "eco", "opening_name")
            .agg(n.alias("game_count"),
                 *[(F.count_if(F.col("outcome") == o) / n).alias(f"{o}_rate")
                   for o in ("win", "draw", "loss")]))


def side_accuracy(plies: DataFrame, games: DataFrame) -> DataFrame:
    """Per game, for each side: moves with a centipawn loss, their sum and blunders,
    and moves with a think time and its sum (increment included).

    Losses compare a ply that has a position and an evaluation with the last such
    ply before it; think times need two readings of one side's clock in a row.
    """
    counted = F.col("fen_before").isNotNull() & F.col("eval_cp").isNotNull()
    rows = with_history(plies, games, keep_orphans=False, game_columns=["increment_ms"], latest={
        "_eval": F.when(counted, F.col("eval_cp")), **side_readings("clock_ms")})
    rows = (rows.withColumn("_clock", own_reading("clock_ms"))
            .withColumn("_loss", F.when(counted & F.col("_eval").isNotNull(),
                                        res.cp_loss("_eval", "eval_cp", "side")))
            .withColumn("_think", F.when(F.col("clock_ms").isNotNull(),
                                         res.think_time_ms("_clock", "clock_ms", "increment_ms"))))
    sums = []
    for side in SIDES:
        mine = F.col("side") == side
        loss, think = F.when(mine, F.col("_loss")), F.when(mine, F.col("_think"))
        sums += [F.count(loss).alias(f"{side}_moves"), F.sum(loss).alias(f"{side}_loss"),
                 F.count_if(res.is_blunder(loss)).alias(f"{side}_blunders"),
                 F.count(think).alias(f"{side}_timed"), F.sum(think).alias(f"{side}_think")]
    return rows.groupBy(*KEY).agg(*sums)


def player_reports(games: DataFrame, plies: DataFrame, players: DataFrame) -> DataFrame:
    """Per corpus and player: games, results, peak rating, accuracy and mean think time."""
    measures = ["moves", "loss", "blunders", "timed", "think"]
    rows = game_sides(named_games(games, players).join(side_accuracy(plies, games), KEY, "left"),
                      measures)
    moves = F.coalesce(F.sum("moves"), F.lit(0))
    return rows.groupBy("corpus_id", "player").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("outcome") == "win").alias("wins"),
        F.count_if(F.col("outcome") == "draw").alias("draws"),
        F.count_if(F.col("outcome") == "loss").alias("losses"),
        F.max("elo").alias("peak_elo"), moves.alias("moves"),
        F.try_divide(F.sum("loss"), F.sum("moves")).alias("avg_centipawn_loss"),
        F.try_divide(F.sum("blunders"), F.sum("moves")).alias("blunder_rate"),
        F.try_divide(F.sum("think"), F.sum("timed")).alias("avg_think_ms"))
