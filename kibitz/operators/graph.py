"""Back up game results through the move graph.

Positions reached by enough games are nodes; consecutive plies of a game give
edges (position -> next position).  A node starts with the empirical score of
the side to move (mean result of the games reaching it, from that side's
view); each round it takes the best child's score from its own side, 1 minus
the child's score, when it has frequent children.  Rounds go on until no score
changes.  A move to a position that some game reached as early or earlier, such
as a repetition, counts the child's empirical score; all other moves lead to
later positions, so the scores settle whatever cycles the games contain.  The
rounds are joins and aggregations over the edge table, with the lineage cut
after each round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kibitz.functions import fen as fenf
from kibitz.functions import results as res
from kibitz.operators.history import with_history
from kibitz.operators.keys import SLICED_KEY, attach_games
from kibitz.schemas import KEY

MIN_REACH = 5


def position_score_backup(plies: DataFrame, games: DataFrame, min_reach: int = MIN_REACH) -> DataFrame:
    """Per corpus and frequent position: games reaching it, the empirical score for
    the side to move, and the score backed up through the move graph."""
    placed = (plies.where(F.col("fen_before").isNotNull())
              .select(*KEY, "ply", fenf.normalize_fen("fen_before").alias("pos")))
    to_move_white = F.get(F.split(F.col("pos"), " "), 1) == "w"
    score = F.when(to_move_white, res.white_score("result")).otherwise(1 - res.white_score("result"))
    # Only the edges need what came before; without it, a task holds much less.
    nodes = (attach_games(placed, games, keep_orphans=False, game_columns=["result"], spread=["pos"])
             .groupBy(*SLICED_KEY, "pos", score.alias("_s")).agg(F.min("ply").alias("_ply"))
             .groupBy("corpus_id", "pos")
             .agg(F.count(F.lit(1)).alias("reach_count"), F.avg("_s").alias("empirical_score"),
                  F.min("_ply").alias("first_ply"))
             .where(F.col("reach_count") >= min_reach))
    rows = with_history(placed, games, keep_orphans=False, latest={"_before": F.struct("ply", "pos")})
    edges = (rows.where(F.col("_before.ply") == F.col("ply") - 1)
             .select("corpus_id", F.col("_before.pos").alias("pos"), F.col("pos").alias("child")).distinct())
    spark = plies.sparkSession
    from kibitz.session import use_checkpoint_dir
    use_checkpoint_dir(spark)
    nodes = nodes.checkpoint()
    ends = nodes.select("corpus_id", F.col("pos").alias("child"), F.col("first_ply").alias("_child_ply"),
                        F.col("empirical_score").alias("_child_start"))
    edges = (edges.join(nodes.select("corpus_id", "pos", "first_ply"), ["corpus_id", "pos"])
             .join(ends, ["corpus_id", "child"])
             .select("corpus_id", "pos", "child",
                     F.when(F.col("_child_ply") <= F.col("first_ply"), F.col("_child_start")).alias("_fixed"))
             .checkpoint())
    current = nodes.select("corpus_id", "pos", F.col("empirical_score").alias("score"))
    settled = False
    while not settled:
        child = current.select("corpus_id", F.col("pos").alias("child"), F.col("score").alias("_child"))
        best = (edges.join(child, ["corpus_id", "child"])
                .groupBy("corpus_id", "pos").agg(F.max(1 - F.coalesce("_fixed", "_child")).alias("_best")))
        new_score = F.coalesce("_best", "score")
        current = (current.join(best, ["corpus_id", "pos"], "left")
                   .select("corpus_id", "pos", new_score.alias("score"),
                           (new_score != F.col("score")).alias("_changed"))
                   .checkpoint())
        settled = current.where("_changed").isEmpty()
    return (nodes.join(current, ["corpus_id", "pos"])
            .select("corpus_id", F.col("pos").alias("normalized_fen"), "reach_count",
                    "empirical_score", F.col("score").alias("backed_up_score")))
