"""One strength per player from game results alone, over all corpora together.

White is expected to score 1 / (1 + 10^(-(white + advantage - black) / 400)).  Strengths and
advantage minimize the cross-entropy of all results plus a pull towards the mean, which keeps
the strengths of players finite who won or lost all their games.

Games between the same two players become one row first.  Each round then passes over these
pairs twice: players gather the slope of the loss from their pairs, and pairs fetch the
direction in which their players want to move.  The step is the best combination of that
direction, the last step and the advantage, by Newton's method for these three numbers.  Should
the loss ever grow, later steps use a quadratic that touches the loss from above, with which it
can't.  Only sums for the three numbers reach Spark's driver.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kibitz.functions import results as res
from kibitz.operators.keys import join_lookup
from kibitz.operators.players import NO_PLAYER, named_games
from kibitz.session import stored

MEAN_STRENGTH = 1500.0
#: Expected distance of a player from the mean, in rating points.
SPREAD = 350.0
#: One rating point in the logistic's own unit.
POINT = math.log(10.0) / 400.0
PULL = 1.0 / (SPREAD * POINT) ** 2


def results_by_pair(games: DataFrame, players: DataFrame) -> DataFrame:
    """Per White and Black player: finished games of unambiguous keys and White's total score."""
    named = (F.col("white") != F.col("black")) & ~F.col("white").isin(*NO_PLAYER) & ~F.col("black").isin(*NO_PLAYER)
    return (named_games(games, players).where(F.col("result").isin(*res.RESULTS) & named)
            .groupBy("white", "black")
            .agg(F.count(F.lit(1)).alias("games"), F.sum(res.white_score("result")).alias("score")))


def _per_player(pairs: DataFrame, white: dict, black: dict) -> DataFrame:
    """Sums over the pairs of each player, from the columns named for the player's side."""
    seen = [F.struct(F.col(side).alias("player"), *(c.alias(n) for n, c in columns.items()))
            for side, columns in (("white", white), ("black", black))]
    return pairs.select(F.inline(F.array(*seen))).groupBy("player").agg(*(F.sum(n).alias(n) for n in white))


def _products(names: list[str], weight=1.0) -> list:
    """Weighted sums of the products of all pairs of columns, row by row of their matrix."""
    return [F.sum(F.col(a) * F.col(b) * weight) for a in names for b in names]


def player_strengths(games: DataFrame, players: DataFrame, tolerance: float = 0.5) -> DataFrame:
    """player, games and strength of everybody with a finished game against another named player.

    Rounds go on until no strength is further than ``tolerance`` points from its best value
    for the advantage found: with a pull of this size towards the mean, a player's error is at
    most the largest remaining slope divided by the pull.
    """
    zero = F.lit(0.0)
    # margin: what White is ahead by; moved: how the last step changed it.
    pairs = stored(results_by_pair(games, players).withColumns({"margin": zero, "moved": zero}))
    n = {"games": F.col("games")}
    strengths = _per_player(pairs, n, n).withColumns({"strength": zero, "step": zero})
    chance = 1 / (1 + F.exp(-F.col("margin")))
    miss, bend = F.col("games") * chance - F.col("score"), F.col("games") * chance * (1 - chance)
    touching = F.col("games") * F.when(F.abs("margin") < 1e-6, 0.25).otherwise(
        F.tanh(F.col("margin") / 2) / (2 * F.col("margin")))
    # Written so that large margins don't overflow.
    surprise = (F.col("games") * (F.greatest("margin", zero) + F.log1p(F.exp(-F.abs("margin"))))
                - F.col("score") * F.col("margin"))
    ways = ["wish", "moved", "one"]
    advantage, last_loss, careful = 0.0, math.inf, False
    while True:
        slopes = _per_player(pairs, {"slope": miss, "bend": bend}, {"slope": -miss, "bend": bend})
        strengths = stored(strengths.join(slopes, "player")
                           .withColumn("slope", F.col("slope") + PULL * F.col("strength"))
                           .withColumn("wish", -F.col("slope") / (F.col("bend") + PULL))
                           .select("player", "games", "strength", "step", "slope", "wish"))
        worst, *sums = strengths.agg(F.max(F.abs("slope")), *_products(["strength", "wish", "step"])).first()
        if worst is None or worst <= tolerance * POINT * PULL:
            return strengths.select("player", "games", (MEAN_STRENGTH + F.col("strength") / POINT).alias("strength"))

        for side in ("white", "black"):
            wishes = strengths.select(F.col("player").alias(side), F.col("wish").alias(f"{side}_wish"))
            pairs = join_lookup(pairs, wishes, [side])
        pairs = stored(pairs.select("white", "black", "games", "score", "margin", "moved",
                                    (F.col("white_wish") - F.col("black_wish")).alias("wish")))
        loss, *found = pairs.withColumn("one", F.lit(1.0)).agg(
            F.sum(surprise), *(F.sum(miss * F.col(c)) for c in ways), *_products(ways, bend),
            *_products(ways, touching)).first()
        pull = PULL * np.array(sums).reshape(3, 3)
        loss += (pull[0, 0] + PULL * advantage ** 2) / 2
        careful = careful or loss > last_loss * (1 + 1e-12)
        last_loss = loss
        down = np.array(found[:3]) + [*pull[0, 1:], PULL * advantage]
        curve = np.array(found[12:] if careful else found[3:12]).reshape(3, 3)
        curve[:2, :2] += pull[1:, 1:]
        curve[2, 2] += PULL
        # Steps shrink from round to round, so each way counts in its own unit.  The first round has no
        # last step, and two ways can be one; least squares then shares the step among them.
        unit = np.sqrt(np.diag(curve))
        unit[unit == 0] = 1.0
        best = np.linalg.lstsq(curve / np.outer(unit, unit), -down / unit, rcond=1e-12)[0] / unit
        by_wish, by_step, more = (float(x) for x in best)
        advantage += more
        moved, step = (by_wish * F.col("wish") + by_step * F.col(c) for c in ("moved", "step"))
        pairs = pairs.withColumn("moved", moved).withColumn("margin", F.col("margin") + F.col("moved") + more).drop("wish")
        strengths = (strengths.withColumn("step", step).withColumn("strength", F.col("strength") + F.col("step"))
                     .drop("slope", "wish"))
