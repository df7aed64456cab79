"""Exported PGN files: their texts against SQL, whole games in files, and moves that parse back."""

from __future__ import annotations

import glob
import os

import pytest

from compare import diff
from kibitz.operators import export
from kibitz.plans.exports_sql import EXPORT_CORPUS_PGN_SQL
from kibitz.schemas import GAME_PLAYERS, GAMES, PLIES
from kibitz.sources import tables as T


def test_reasons_and_odd_values(spark):
    def game(game_id, plies, result="1-0"):
        return ("c", game_id, result, "", "", None, 1500, "blitz", "", plies, "unknown", "unknown", None, 0)

    games = spark.createDataFrame([game("a", 2), game("a", 2), game("b", 1), game("b", 1, "0-1"), game("d", 1),
                                   game("e", 1), game("f", 0), game("g", 1)], GAMES)
    plies = spark.createDataFrame(
        [("c", "a", 1, "white", "e4", "", None, -5, 3_600_050), ("c", "a", 2, "black", "e5", "", None, -99_997, -1),
         ("c", "a", 2, "black", "e5", "", None, -99_997, -1), ("c", "d", 1, "white", "e4", "", None, None, None),
         ("c", "e", 1, "white", "e4", "", None, None, None), ("c", "e", 1, "white", "d4", "", None, None, None),
         ("c", "g", 1, "white", "e4", "", None, 100_001, None), ("c", "?", 1, "white", "e4", "", None, None, None)],
        PLIES)
    players = spark.createDataFrame([("c", "a", "Ann", ""), ("c", "d", "Ann", "Bo"), ("c", "d", "Bo", "Ann")],
                                    GAME_PLAYERS)
    rows = {r.game_id: r for r in export.pgn_texts(games, plies, players).collect()}
    assert {k: r.reason for k, r in rows.items()} == {
        "a": None, "b": "ambiguous", "d": "ambiguous_players", "e": "incomplete", "f": None, "g": None}
    header, moves = rows["a"].pgn.split("\n\n")
    assert moves == "1. e4 { [%eval -0.05] [%clk 1:00:00.050] } 1... e5 { [%eval #-3] } 1-0"
    assert '[White "Ann"]\n[Black "?"]' in header and header.endswith('[BlackElo "1500"]')
    assert rows["f"].pgn.endswith("\n\n1-0") and rows["g"].pgn.endswith("\n\n1. e4 1-0")
