"""Plan shape: reports stay in the JVM, filters reach the Parquet scan, and
top-k limits each group before the shuffle."""

from __future__ import annotations

import os
import re
from contextlib import contextmanager

import pytest

from kibitz.operators import openings
from kibitz.plans import analyses, operations, reports
from kibitz.sources import archives, tables

PYTHON_NODES = ("MapInPandas", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas",
                "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", [reports.opening_stats, reports.endgame_stats,
                                reports.position_frequency, reports.tricky_positions,
                                reports.corpus_summary, analyses.transpositions,
                                analyses.opening_move_tree, operations.annotation_coverage])
def test_reports_have_no_python_stage(spark, data_dir, fn):
    plan = _plan(fn(spark, os.path.join(data_dir, "sf0.01")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_filters_reach_the_scan(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    plan = _plan(reports.first_moves(spark, root))
    assert "PushedFilters: [IsNotNull(ply), EqualTo(ply,1)" in plan
    plan = _plan(analyses.opening_move_tree(spark, root))
    assert "GreaterThanOrEqual(ply,1)" in plan and "LessThanOrEqual(ply,6)" in plan


def test_scans_read_only_needed_columns(spark, data_dir):
    # Positions need only the key, the ply and the position of each ply row.
    plan = _plan(reports.position_frequency(spark, os.path.join(data_dir, "sf0.01")))
    scan = [line for line in plan.split("\n")
            if "FileScan parquet" in line and "parsed_plies" in line][0]
    assert "ReadSchema: struct<corpus_id:string,game_id:string,ply:int,fen_before:string>" in scan


def test_top_k_limits_before_the_shuffle(spark, data_dir):
    plan = _plan(analyses.largest_eval_swings(spark, os.path.join(data_dir, "sf0.01")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


@contextmanager
def _settings(spark, **settings):
    names = {name.replace("_", "."): value for name, value in settings.items()}
    earlier = {name: spark.conf.get(name, None) for name in names}
    try:
        for name, value in names.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in earlier.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_plies_stay_in_place_when_few_ids_are_shared(spark, data_dir):
    # Room for the shared ids, but not for all games.
    with _settings(spark, spark_sql_autoBroadcastJoinThreshold="8k"):
        plan = _plan(operations.game_key_conflicts(spark, os.path.join(data_dir, "sf0.1")))
    assert re.search("BroadcastHashJoin .*LeftSemi", plan) and not re.search("SortMergeJoin .*LeftSemi", plan)


def test_history_shuffles_plies_once(spark, data_dir):
    with _settings(spark, spark_sql_adaptive_enabled="false"):
        plan = _plan(reports.tricky_positions(spark, os.path.join(data_dir, "sf0.01")))
    assert "ReusedExchange" in plan


def test_lines_of_archives_stay_where_they_are_read(spark, scratch_dir):
    with open(f"{scratch_dir}/a.pgn", "w") as out:
        out.write("1. e4 *\n")
    sources = spark.createDataFrame([("c", f"{scratch_dir}/a.pgn")], "corpus_id string, source_uri string")
    with _settings(spark, spark_sql_autoBroadcastJoinThreshold="-1"):
        assert "SortMergeJoin" not in _plan(archives.lines_from_sources(spark, sources))


def test_games_are_replayed_once_for_their_openings(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    # The positions are stored before they are read from both sides.
    assert "MapInPandas" not in _plan(openings.found_openings(tables.games(spark, root), tables.plies(spark, root)))
