"""Scores backed up through a small move graph, worked out by hand."""

from __future__ import annotations

from kibitz.operators.graph import position_score_backup
from kibitz.schemas import GAMES, PLIES


def _tables(spark, games):
    """Games given as (result, position names); the side to move follows the ply."""
    rows, plies = [], []
    for number, (result, path) in enumerate(games):
        key = ("c", f"g{number}")
        rows.append((*key, result, "", "", None, None, "blitz", "", len(path), "2024-12", "unknown", None, 0))
        for ply, name in enumerate(path, 1):
            side = "white" if ply % 2 else "black"
            plies.append((*key, ply, side, "e4", "", f"{name} {side[0]} - - 0 1", None, None))
    return spark.createDataFrame(plies, PLIES), spark.createDataFrame(rows, GAMES)


def _scores(spark, games):
    out = position_score_backup(*_tables(spark, games), min_reach=1).collect()
    return {r.normalized_fen.split()[0]: (r.reach_count, r.empirical_score, r.backed_up_score) for r in out}


def test_results_travel_along_long_lines(spark):
    line = [f"p{i}" for i in range(1, 13)]
    scores = _scores(spark, [("0-1", [*line, "lost"]), ("1-0", [*line, "won"]), ("1-0", [*line, "won"])])
    # White is to move after ply 12; Black, to move before it, picks the game White lost.
    assert scores["won"] == (2, 1.0, 1.0) and scores["lost"] == (1, 0.0, 0.0)
    assert scores["p12"] == (3, 1 / 3, 1.0)
    assert scores["p1"] == (3, 2 / 3, 0.0)


def test_repetitions_settle(spark):
    scores = _scores(spark, [("1/2-1/2", ["a", "b", "c", "d", "a", "b"]), ("1-0", ["a", "b", "won"])])
    # d leads back to a, which counts with its empirical score of 0.75 for White.
    assert scores["d"] == (1, 0.5, 0.25)
    assert scores["c"][2] == 0.75 and scores["won"][2] == 1.0
    assert scores["b"][2] == 0.25 and scores["a"][2] == 0.75
