"""Game-level trends: activity by month, opening popularity, rating gaps and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kibitz.functions import results as res
from kibitz.operators.filters import sample_games


def monthly_activity(games: DataFrame) -> DataFrame:
    """Per corpus, month and speed class: games, draw rate, mean length and mean rating
    (of all known White and Black ratings together)."""
    g = games.distinct()
    elo_sum = F.coalesce(F.col("white_elo").cast("long"), F.lit(0)) + \
        F.coalesce(F.col("black_elo").cast("long"), F.lit(0))
    elo_n = F.col("white_elo").isNotNull().cast("int") + F.col("black_elo").isNotNull().cast("int")
    return g.groupBy("corpus_id", "year_month", "time_control").agg(
        F.count(F.lit(1)).alias("games"),
        (F.count_if(res.is_draw("result")) / F.count(F.lit(1))).alias("draw_rate"),
        F.avg("ply_count").cast("double").alias("avg_ply_count"),
        F.try_divide(F.sum(elo_sum), F.sum(elo_n).cast("double")).alias("avg_elo"))


def opening_popularity_trend(games: DataFrame) -> DataFrame:
    """Per corpus and month, each opening family's (first ECO letter) share of games.

    The share's denominator is a window over a handful of families per
    (corpus, month) after aggregation, so it never sees raw games."""
    g = (games.distinct()
         .where((F.col("eco") != "") & (F.col("year_month") != "unknown"))
         .groupBy("corpus_id", "year_month", F.substring("eco", 1, 1).alias("eco_family"))
         .agg(F.count(F.lit(1)).alias("games")))
    total = F.sum("games").over(Window.partitionBy("corpus_id", "year_month"))
    return g.withColumn("share", F.col("games") / total)


def rating_gap_outcomes(games: DataFrame) -> DataFrame:
    """White's score by rating difference, in buckets of 100 points."""
    g = (games.distinct()
         .where(F.col("white_elo").isNotNull() & F.col("black_elo").isNotNull()
                & F.col("result").isin(*res.RESULTS)))
    gap = F.col("white_elo") - F.col("black_elo")
    bucket = (F.floor(gap / 100) * 100).cast("int")
    return g.groupBy("corpus_id", bucket.alias("gap_bucket")).agg(
        F.count(F.lit(1)).alias("games"), F.avg(res.white_score("result")).alias("white_score"))


def result_sample_estimates(games: DataFrame, rate: float = 0.1) -> DataFrame:
    """Result rates per corpus estimated from the reproducible sample.

    Exact over the sampled rows; each rate lies within a few binomial standard
    errors (about 1 / (2 sqrt(n))) of the whole corpus rate."""
    s = sample_games(games, rate).select("corpus_id", "game_id").distinct()
    g = games.distinct().join(s, ["corpus_id", "game_id"], "left_semi")
    return g.groupBy("corpus_id").agg(*res.result_rates(count_name="sampled"))
