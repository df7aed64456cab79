"""Player strengths against a plain solver over all players at once."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest

from kibitz.operators.strengths import player_strengths
from kibitz.sources import tables as T

SCORES = {"1-0": 1.0, "0-1": 0.0, "1/2-1/2": 0.5}


def best_strengths(games, players) -> dict[str, tuple[int, float]]:
    """Newton's method with one row of the matrix per player and one for White's advantage."""
    results, names = defaultdict(set), defaultdict(set)
    for r in set(games):
        results[r.corpus_id, r.game_id].add(r)
    for r in set(players):
        names[r.corpus_id, r.game_id].add((r.white, r.black))
    played = []
    for key, rows in results.items():
        if len(rows) == len(names[key]) == 1:
            (row,), ((white, black),) = rows, names[key]
            if row.result in SCORES and white != black and not {white, black} & {"", "?"}:
                played.append((white, black, SCORES[row.result]))
    ids = {name: i for i, name in enumerate(sorted({p for w, b, _ in played for p in (w, b)}))}
    design = np.zeros((len(played), len(ids) + 1))
    for row, (white, black, _) in zip(design, played):
        row[ids[white]], row[ids[black]], row[-1] = 1, -1, 1
    scores, unit = np.array([s for _, _, s in played]), np.log(10) / 400
    r = np.zeros(len(ids) + 1)
    for _ in range(50 if played else 0):
        p = 1 / (1 + 10 ** (-(design @ r) / 400))
        slope = unit * design.T @ (p - scores) + r / 350**2
        bend = unit**2 * (design * (p * (1 - p))[:, None]).T @ design + np.eye(len(r)) / 350**2
        r -= np.linalg.solve(bend, slope)
    counts = np.abs(design).sum(axis=0)
    return {name: (int(counts[i]), 1500 + r[i]) for name, i in ids.items()}


def check(games, players):
    found = {r.player: (r.games, r.strength) for r in player_strengths(games, players).collect()}
    expected = best_strengths(games.collect(), players.collect())
    assert {p: n for p, (n, _) in found.items()} == {p: n for p, (n, _) in expected.items()}
    for player, (_, strength) in expected.items():
        assert found[player][1] == pytest.approx(strength, abs=0.5)
    return found


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stored_games(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    assert check(T.games(spark, root), T.game_players(spark, root))


def test_small_cases(spark):
    """Players made up for the test: one who always wins, two groups that never meet, unusable games."""
    games = [("a", f"g{i}", r) for i, r in enumerate(
        ["1-0"] * 40 + ["0-1", "1/2-1/2", "*", "1-0", "1-0", "1-0", "1-0"])]
    games += [("a", "g0", "1-0"), ("a", "g45", "0-1")]
    names = [("a", f"g{i}", "Ada", f"Foe {i % 3}") for i in range(40)]
    names += [("a", "g40", "Cleo", "Dan"), ("a", "g41", "Dan", "Cleo"), ("a", "g42", "Cleo", "Ada"),
              ("a", "g43", "Ada", "Ada"), ("a", "g44", "?", "Ada"), ("a", "g45", "Ada", "Eve"), ("a", "g47", "Eve", "Ada")]
    game_rows = spark.createDataFrame(games, "corpus_id string, game_id string, result string")
    name_rows = spark.createDataFrame(names, "corpus_id string, game_id string, white string, black string")
    found = check(game_rows, name_rows)
    assert set(found) == {"Ada", "Foe 0", "Foe 1", "Foe 2", "Cleo", "Dan"}
    assert found["Ada"][0] == 40 and found["Ada"][1] > 1700
    assert player_strengths(game_rows.where("false"), name_rows).count() == 0
