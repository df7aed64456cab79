"""Joins of plies with their games."""

from __future__ import annotations

import pytest

from kibitz.operators.keys import attach_games
from kibitz.schemas import GAMES, KEY, PLIES


@pytest.mark.parametrize("keep_orphans", [True, False])
def test_games_are_not_broadcast(spark, capsys, keep_orphans):
    # Stored games are small on disk, but a broadcast holds every one of them in memory, once per slice.
    games, plies = spark.createDataFrame([], GAMES), spark.createDataFrame([], PLIES)
    attach_games(plies.select(*KEY, "ply"), games.limit(3), keep_orphans, spread=["ply"]).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
