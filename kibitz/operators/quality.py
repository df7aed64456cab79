"""Data-quality checks over the stored tables: repeats, orphans, key conflicts,
ply sequences and annotation coverage.  All are keyed aggregations that
combine map-side, so a hot corpus or id does not land whole in one task."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kibitz.functions import results as res
from kibitz.operators.keys import attach_games, join_lookup, key_status
from kibitz.schemas import KEY
from kibitz.session import stored


def repeated_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and corpus: extra copies of exactly repeated rows and the number of
    repeated groups (rows grouped by all columns, nulls equal)."""
    parts = []
    for name, df in tables.items():
        g = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
        parts.append(g.groupBy("corpus_id").agg(
            F.sum(F.col("_n") - 1).cast("long").alias("extra_rows"),
            F.count(F.lit(1)).alias("groups")).select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, parts)


def orphan_plies(plies: DataFrame, games: DataFrame) -> DataFrame:
    """Per (corpus_id, game_id) of plies without any games row: ply rows and highest ply."""
    keys = games.select(*KEY).distinct()
    orphans = plies.select(*KEY, "ply").join(keys, KEY, "left_anti")
    return orphans.groupBy(*KEY).agg(F.count(F.lit(1)).alias("plies"), F.max("ply").alias("max_ply"))


def game_key_conflicts(games: DataFrame, plies: DataFrame) -> DataFrame:
    """Game ids shared by different games of one corpus, with their row and ply counts.

    Such ids are few, so they are found and stored first: their plies are then picked
    where they lie, instead of moving all plies to their games.
    """
    def counted(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies"))

    shared = stored(counted(games.dropna(subset=KEY)).groupBy(*KEY)
                    .agg(F.count(F.lit(1)).alias("games"), F.sum("_copies").alias("rows")).where("games > 1"))
    per_ply = (counted(join_lookup(plies, shared.select(*KEY), KEY, "left_semi")).groupBy(*KEY, "ply")
               .agg(F.count(F.lit(1)).alias("_games"), F.sum("_copies").alias("_rows")))
    per_key = per_ply.groupBy(*KEY).agg(F.sum("_rows").alias("plies"),
                                        F.count_if(F.col("_games") > 1).alias("repeated_ply_numbers"))
    return shared.join(per_key, KEY, "left").select(
        *KEY, "games", "rows", *(F.coalesce(c, F.lit(0).cast("long")).alias(c)
                                 for c in ("plies", "repeated_ply_numbers")))


def ply_count_mismatches(games: DataFrame, plies: DataFrame) -> DataFrame:
    """Unambiguous games whose stored ply count differs from their distinct ply numbers."""
    status = key_status(games).where("unique_key").select(*KEY, "ply_count")
    found = plies.select(*KEY, "ply").groupBy(*KEY).agg(F.count_distinct("ply").alias("found"))
    j = status.join(found, KEY, "left")
    return (j.select(*KEY, F.col("ply_count").alias("stored"),
                     F.coalesce("found", F.lit(0).cast("long")).alias("found"))
            .where(F.col("stored").isNull() | (F.col("stored") != F.col("found"))))


def ply_sequence_violations(plies: DataFrame) -> DataFrame:
    """Per game with a problem: rows whose side disagrees with ply parity, rows with
    ply < 1, missing ply numbers, and ply numbers held by several distinct rows."""
    p = plies.distinct()
    expected = F.when(F.pmod(F.col("ply"), F.lit(2)) == 1, "white").otherwise("black")
    per_ply = p.groupBy(*KEY, "ply").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.coalesce(F.col("side") != expected, F.lit(True))).alias("_bad_side"))
    per_game = per_ply.groupBy(*KEY).agg(
        F.sum("_bad_side").cast("long").alias("bad_side"),
        F.sum(F.when(F.col("ply") < 1, F.col("_rows")).otherwise(0)).cast("long").alias("bad_ply"),
        F.greatest(F.lit(0).cast("long"), F.max("ply").cast("long") - F.count(F.lit(1)))
        .alias("gaps"),
        F.count_if(F.col("_rows") > 1).alias("repeated"))
    return per_game.where((F.col("bad_side") > 0) | (F.col("bad_ply") > 0) | (F.col("gaps") > 0)
                          | (F.col("repeated") > 0))


def replay_coverage(plies: DataFrame, specs: DataFrame) -> DataFrame:
    """Per corpus: plies, and how many carry a position, an evaluation and a clock;
    ``positions_empty`` flags corpora whose position reports come out empty."""
    p = plies.distinct().groupBy("corpus_id").agg(
        F.count(F.lit(1)).alias("plies"),
        F.count("fen_before").alias("with_fen"),
        F.count("eval_cp").alias("with_eval"),
        F.count("clock_ms").alias("with_clock"))
    s = specs.select("corpus_id", "replay")
    return (p.join(s, "corpus_id", "left")
            .select("corpus_id", "plies", "with_fen", "with_eval", "with_clock", "replay",
                    (F.col("with_fen") == 0).alias("positions_empty")))


def annotation_coverage(plies: DataFrame, games: DataFrame) -> DataFrame:
    """Per corpus and speed class: games with plies, games with any evaluation,
    plies, evaluation and clock shares, and mate scores."""
    rows = attach_games(plies, games, keep_orphans=False, game_columns=["time_control"],
                        spread=["ply"]).distinct()
    per_game = rows.groupBy(*KEY, "time_control").agg(
        F.count(F.lit(1)).alias("_plies"),
        F.count("eval_cp").alias("_evals"),
        F.count("clock_ms").alias("_clocks"),
        F.count_if(res.is_mate_score("eval_cp")).alias("_mates"))
    return per_game.groupBy("corpus_id", "time_control").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("_evals") > 0).alias("games_with_eval"),
        F.sum("_plies").cast("long").alias("plies"),
        (F.sum("_evals") / F.sum("_plies")).alias("eval_share"),
        (F.sum("_clocks") / F.sum("_plies")).alias("clock_share"),
        F.sum("_mates").cast("long").alias("mate_scores"))
