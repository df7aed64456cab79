"""Accuracy of players' moves: against players of their own strength, and against other moves they could choose.

Both reports first sum centipawn losses per game, so a busy player or a position that stands in
most games reaches each later step as few rows per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kibitz.functions import fen as fenf
from kibitz.functions import results as res
from kibitz.functions import tags
from kibitz.operators.keys import join_lookup
from kibitz.operators.players import SIDES, game_sides, named_games
from kibitz.operators.reports import loss_rows
from kibitz.schemas import KEY

#: Losses that differ less than this among peers say nothing about a player.
LEAST_SPREAD = 1e-6


def accuracy_outliers(games: DataFrame, plies: DataFrame, players: DataFrame) -> DataFrame:
    """Per player over all corpora: how far their mean loss per game lies below that of their peers.

    Peers are all rated sides of games with the same speed class and the same band of their own
    rating.  ``deviation`` is the mean distance in standard deviations times the root of the number
    of ``performances``, so it is about normal for ordinary players; positive means more accurate.
    Moves from or to a mate score don't count.
    """
    moves = loss_rows(plies, games, keep_orphans=False).where(
        ~res.is_mate_score("prev_eval") & ~res.is_mate_score("eval_cp"))
    per_game = moves.groupBy(*KEY).agg(
        *(F.avg(F.when(F.col("side") == side, F.col("loss"))).alias(f"{side}_loss") for side in SIDES))
    group = ["time_control", "band"]
    shown = (game_sides(named_games(games, players).join(per_game, KEY), ["loss"])
             .where(F.col("elo").isNotNull() & F.col("loss").isNotNull())
             .select("player", "time_control", tags.band_of("elo").alias("band"), "loss"))
    peers = (shown.groupBy(*group).agg(F.avg("loss").alias("usual"), F.stddev_samp("loss").alias("spread"))
             .where(F.col("spread") >= LEAST_SPREAD))
    n = F.count(F.lit(1))
    return join_lookup(shown, peers, group).groupBy("player").agg(
        n.alias("performances"), F.avg("loss").alias("avg_loss"), F.avg("usual").alias("peer_loss"),
        (F.sum((F.col("usual") - F.col("loss")) / F.col("spread")) / F.sqrt(n)).alias("deviation"))


def repertoire_advice(games: DataFrame, plies: DataFrame, players: DataFrame,
                      chosen: int = 3, known: int = 5) -> DataFrame:
    """Moves that a player chose in at least ``chosen`` games although another one loses less.

    A move's record is its number of games and mean loss in a position, whoever played it.  The
    better move is the one with the smallest mean loss among those of at least ``known`` games;
    ties go to more games, then to the smaller move.
    """
    move = ["normalized_fen", "uci"]
    sums = []
    for side in SIDES:
        loss = F.when(F.col("side") == side, F.col("loss"))
        sums += [F.count(loss).alias(f"{side}_moves"), F.sum(loss).alias(f"{side}_loss")]
    per_game = (loss_rows(plies, games).where("uci != ''")
                .withColumn("normalized_fen", fenf.normalize_fen("fen_before")).groupBy(*KEY, *move).agg(*sums))

    def total(name: str):
        return F.sum(sum(F.coalesce(f"{side}_{name}", F.lit(0)) for side in SIDES))

    n = F.count(F.lit(1))
    records = per_game.groupBy(*move).agg(n.alias("all_games"), (total("loss") / total("moves")).alias("all_loss"))
    order = F.struct("all_loss", (-F.col("all_games")).alias("_order"), "uci")
    best = (records.where(F.col("all_games") >= known).groupBy("normalized_fen").agg(F.min(order).alias("_best"))
            .select("normalized_fen", F.col("_best.uci").alias("better_uci"), (-F.col("_best._order")).alias("better_games"),
                    F.col("_best.all_loss").alias("better_avg_loss")))
    habits = (game_sides(per_game.join(named_games(games, players), KEY), ["moves", "loss"]).where("moves > 0")
              .groupBy("player", *move)
              .agg(n.alias("games"), (F.sum("loss") / F.sum("moves")).alias("avg_loss")).where(F.col("games") >= chosen))
    judged = join_lookup(join_lookup(habits, records, move), best, ["normalized_fen"])
    return judged.where("better_avg_loss < all_loss").select(
        "player", *move, "games", "avg_loss", "better_uci", "better_games", "better_avg_loss")
