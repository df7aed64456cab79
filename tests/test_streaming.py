"""Streaming results equal the batch reports, across several micro-batches and a restart."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from compare import rows_of_spark
from kibitz.operators import reports as R
from kibitz.plans import reports, streams
from kibitz.schemas import CORPUS_SPECS, PGN_LINES
from kibitz.sources import tables as T
from kibitz.streaming import jobs


def _land_in_parts(df, path, parts, order):
    """Write ``df`` as ``parts`` files, in ``order``, to simulate arrival over time."""
    df = df.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    for i in range(parts):
        df.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(path)


def test_opening_stats_stream_with_restart(spark, data_dir, scratch_dir):
    root = os.path.join(data_dir, "odd")
    games = T.games(spark, root)
    src = f"{scratch_dir}/games"
    _land_in_parts(games, src, 3, ["game_id"])
    out, ck = f"{scratch_dir}/out", f"{scratch_dir}/ck"
    jobs.run_game_aggregate(spark, src, out, ck, jobs.streaming_opening_stats,
                            max_files_per_trigger=1)
    # More copies of the same rows arrive after a restart: nothing is counted twice.
    games.limit(50).coalesce(1).write.mode("append").parquet(src)
    jobs.run_game_aggregate(spark, src, out, ck, jobs.streaming_opening_stats,
                            max_files_per_trigger=1)
    assert rows_of_spark(spark.read.parquet(out)) == rows_of_spark(R.opening_stats(games))


def test_tricky_stream_out_of_order(spark, data_dir, scratch_dir):
    root = os.path.join(data_dir, "odd")
    plies, games = T.plies(spark, root), T.games(spark, root)
    src = f"{scratch_dir}/plies"
    # Later plies of a game land before earlier ones.
    _land_in_parts(plies.withColumn("_late", F.col("ply") % 4), src, 4, ["_late"])
    jobs.run_tricky_stream(spark, src, games, f"{scratch_dir}/store", f"{scratch_dir}/ck",
                           max_files_per_trigger=1)
    got = jobs.tricky_result(spark, f"{scratch_dir}/store")
    assert rows_of_spark(got) == rows_of_spark(R.tricky_positions(plies, games))
    # The number of folders does not grow with the corpora.
    assert not any("corpus_id=" in folder for folder, _, _ in os.walk(f"{scratch_dir}/store/sums"))


def test_late_line_excludes_the_only_game(spark, scratch_dir):
    specs = spark.createDataFrame([("c", "upload", "", None, "blitz", None, None, -1.0, False, None)], CORPUS_SPECS)
    src, store, ck = (f"{scratch_dir}/{n}" for n in ("lines", "store", "ck"))

    def left_after(*lines):
        rows = [("f.pgn", n, "c", None, line) for n, line in lines]
        spark.createDataFrame(rows, PGN_LINES).coalesce(1).write.mode("append").parquet(src)
        jobs.run_ingest_stream(spark, src, specs, store, ck)
        return jobs.ingested_games(spark, store).count()

    # A game made up for this test; the tag that comes late makes it bullet.
    assert left_after((1, '[Event "x"]'), (2, '[Site "https://example.com/abcd1234"]'),
                      (3, '[TimeControl "300+0"]'), (5, ""), (6, "1. e4 e5 1-0")) == 1
    assert left_after((4, '[TimeControl "60+0"]')) == 0


@pytest.mark.parametrize("stream, batch", [
    (streams.stream_corpus_totals, reports.corpus_totals),
    (streams.stream_opening_stats, reports.opening_stats),
    (streams.stream_tricky_positions, reports.tricky_positions),
    ])
def test_stream_of_tables_that_are_folders(spark, data_dir, scratch_dir, stream, batch):
    for name in ("parsed_games", "parsed_plies", "pgn_lines", "corpus_specs"):
        T.read_table(spark, os.path.join(data_dir, "sf0.001"), name).repartition(2).write.parquet(
            T.table_path(scratch_dir, name))
    want = batch(spark, scratch_dir)
    if "total_games" in want.columns:
        want = want.where("total_games > 0")
    got = stream(spark, scratch_dir)
    assert rows_of_spark(got) == rows_of_spark(want.select(*got.columns))
