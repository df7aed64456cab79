"""A game id that holds most plies: same results, over several tasks."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from kibitz import schemas
from kibitz.operators import reports


@pytest.fixture(scope="module")
def hot(spark):
    """Made up for the test: orphan plies of many games that share the id '?', and one long stored game."""
    chance = random.Random(5)

    def ply(game, n, tag):
        return ("c", game, n, "white" if n % 2 else "black", f"m{tag}", "", f"{tag} w - - 0 1",
                chance.choice([None, 10, -300, 250]), chance.choice([None, 1000, 5000]))

    rows = [ply("?", n, f"{n}x{copy}") for n in range(1, 81) for copy in range(20)]
    rows += [ply("long", n, n) for n in range(1, 300)]
    plies = spark.createDataFrame(rows, schemas.PLIES)
    games = spark.createDataFrame([("c", "long", "1-0", "A00", "x", None, None, "blitz", "", 299, "2024-07", "<1200",
                                    None, 0)], schemas.GAMES)
    return rows, plies, games


def test_previous_readings_cross_spans(hot):
    rows, plies, games = hot
    expected = set()
    for game in ("?", "long"):
        kept = sorted((r for r in rows if r[1] == game and r[7] is not None),
                      key=lambda r: tuple((x is not None, x) for x in (r[2], *r[4:])))
        clocks = {}
        for before, row in zip([None, *kept], kept):
            if before:
                expected.add((game, row[2], row[4], before[7], clocks.get(row[3])))
            clocks[row[3]] = row[8]
    found = reports.loss_rows(plies, games).select("game_id", "ply", "san", "prev_eval", "prev_clock")
    assert {tuple(r) for r in found.collect()} == expected


def test_hot_id_is_spread_over_tasks(spark, hot):
    _, plies, games = hot
    # Such small partitions would be merged, and such small tables copied to every task.
    plain = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    for name, value in plain.items():
        spark.conf.set(name, value)
    for frame, least in ((reports.loss_rows(plies, games), 4), (reports.positions_reached(plies, games, 0), 4)):
        tasks = (frame.where("game_id = '?'").groupBy(F.spark_partition_id().alias("task")).count().collect())
        assert len(tasks) >= least and max(r["count"] for r in tasks) < 0.6 * sum(r["count"] for r in tasks)
    for name in plain:
        spark.conf.unset(name)
