"""Learned models over the stored tables.

The data-heavy part of each fit is a Spark aggregation or an MLlib estimator;
where a model has two parameters, the games are first reduced to sufficient
statistics whose size does not grow with the data (one row per rating
difference), and only that small table is fitted per group.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kibitz.functions import results as res

MIN_GAMES = 50
_LN10 = math.log(10.0)

ELO_FIT_SCHEMA = "time_control string, games long, a double, s double, log_loss double"


def _fit_logistic(pdf: pd.DataFrame) -> pd.DataFrame:
    """Fit p = 1 / (1 + 10^(-(d + a) / s)) to (d, n, score sum) rows by Newton's method.

    With u = ln10 / s and v = a * ln10 / s the model is a logistic regression
    in (u, v) with fractional labels, whose cross-entropy is convex.
    """
    tc = pdf["time_control"].iloc[0]
    d = pdf["d"].to_numpy(dtype=float)
    n = pdf["n"].to_numpy(dtype=float)
    y = pdf["score"].to_numpy(dtype=float)
    games = int(n.sum())
    if games < MIN_GAMES:
        return pd.DataFrame(columns=["time_control", "games", "a", "s", "log_loss"])
    x = np.stack([d, np.ones_like(d)], axis=1)
    theta = np.array([_LN10 / 400.0, 0.0])
    for _ in range(200):
        z = x @ theta
        p = 1.0 / (1.0 + np.exp(-z))
        grad = x.T @ (n * p - y)
        hess = (x * (n * p * (1 - p))[:, None]).T @ x
        try:
            step = np.linalg.solve(hess + 1e-12 * np.eye(2), grad)
        except np.linalg.LinAlgError:
            break
        theta = theta - step
        if np.max(np.abs(step)) < 1e-13:
            break
    u, v = theta
    z = x @ theta
    log_p = -np.logaddexp(0.0, -z)
    log_q = -np.logaddexp(0.0, z)
    loss = float(-(y * log_p + (n - y) * log_q).sum() / n.sum())
    s = _LN10 / u if u != 0 else float("inf")
    a = v / u if u != 0 else float("nan")
    return pd.DataFrame([{"time_control": tc, "games": games, "a": float(a), "s": float(s),
                          "log_loss": loss}])


def elo_curve_fit(games: DataFrame) -> DataFrame:
    """White's expected-score curve against rating difference, per speed class.

    Games (exact repeats once) with both ratings and a decisive or drawn
    result are reduced to (speed class, rating difference) -> (games, score
    sum), which is bounded by the rating range, and each speed class with at
    least 50 games is fitted by maximum likelihood.
    """
    g = (games.distinct()
         .where(F.col("white_elo").isNotNull() & F.col("black_elo").isNotNull()
                & F.col("result").isin(*res.RESULTS)))
    stats = g.groupBy("time_control", (F.col("white_elo") - F.col("black_elo")).alias("d")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(res.white_score("result")).alias("score"))
    return stats.groupBy("time_control").applyInPandas(_fit_logistic, ELO_FIT_SCHEMA)


RISK_FEATURES = ["clock_s_log", "has_clock", "mover_elo_100", "elo_diff_100", "has_elo",
                 "phase", "pieces", "material_edge"]


def blunder_features(plies: DataFrame, games: DataFrame) -> DataFrame:
    """One row per move with a centipawn loss: the blunder label and the mover's
    situation (clock before the move, ratings, game phase, material on board
    and material edge from the mover's side)."""
    from kibitz.functions import fen as fenf
    from kibitz.operators.reports import loss_rows
    rows = loss_rows(plies, games, keep_orphans=False,
                     game_columns=["white_elo", "black_elo", "time_control"])
    white = F.col("side") == "white"
    mover = F.when(white, F.col("white_elo")).otherwise(F.col("black_elo"))
    other = F.when(white, F.col("black_elo")).otherwise(F.col("white_elo"))
    board = fenf.placement("fen_before")

    def weight(upper: bool):
        total = F.lit(0)
        for piece, w in fenf.PIECE_WEIGHTS:
            letter = piece if upper else piece.lower()
            total = total + (F.length(board) - F.length(F.regexp_replace(board, letter, ""))) * w
        return total

    edge = F.when(white, weight(True) - weight(False)).otherwise(weight(False) - weight(True))
    return rows.select(
        "corpus_id", "game_id", "ply", "time_control",
        F.col("is_blunder").cast("double").alias("label"),
        F.log1p(F.coalesce(F.col("prev_clock"), F.lit(0)) / 1000.0).alias("clock_s_log"),
        F.col("prev_clock").isNotNull().cast("double").alias("has_clock"),
        (F.coalesce(mover, F.lit(1500)) / 100.0).alias("mover_elo_100"),
        (F.coalesce(mover - other, F.lit(0)) / 100.0).alias("elo_diff_100"),
        (mover.isNotNull() & other.isNotNull()).cast("double").alias("has_elo"),
        (F.col("ply") / 100.0).alias("phase"),
        fenf.piece_count("fen_before").cast("double").alias("pieces"),
        edge.cast("double").alias("material_edge"))


def blunder_risk_model(plies: DataFrame, games: DataFrame, holdout_share: float = 0.2,
                       reg: float = 0.001):
    """Logistic model of the blunder probability of a move, trained with MLlib on
    all moves of games outside a held-out share (chosen by a hash of the game
    id, so a game is wholly in one side).  Returns the fitted pipeline model and
    a small table of coefficients with the held-out AUC and row counts."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    from kibitz.session import use_checkpoint_dir
    use_checkpoint_dir(plies.sparkSession)
    # Training passes over the features many times; cut the lineage once.
    data = blunder_features(plies, games).checkpoint()
    test_flag = F.pmod(F.xxhash64("corpus_id", "game_id"), F.lit(1000)) < int(holdout_share * 1000)
    data = data.withColumn("_test", test_flag)
    train, test = data.where(~F.col("_test")), data.where(F.col("_test"))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=RISK_FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg,
                           maxIter=100)])
    model = pipeline.fit(train)
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(test))
    lr = model.stages[-1]
    counts = data.groupBy("_test").count().collect()
    n_train = sum(r["count"] for r in counts if not r["_test"])
    n_test = sum(r["count"] for r in counts if r["_test"])
    terms = [("intercept", float(lr.intercept))] + [
        (name, float(c)) for name, c in zip(RISK_FEATURES, lr.coefficients.toArray())]
    spark = plies.sparkSession
    table = spark.createDataFrame(
        [(t, c, float(auc), int(n_train), int(n_test)) for t, c in terms],
        "term string, coefficient double, holdout_auc double, train_rows long, test_rows long")
    return model, table
