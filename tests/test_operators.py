"""Operator options on small tables built in the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kibitz.operators import reports as R
from kibitz.schemas import GAMES, PLIES

START = "rnbqkbnr/pppppppp/8/8/8/8/PPPPPPPP/RNBQKBNR w KQkq - 0 1"
AFTER_D4 = "rnbqkbnr/pppppppp/8/8/3P4/8/PPP1PPPP/RNBQKBNR b KQkq - 0 1"
AFTER_D5 = "rnbqkbnr/ppp1pppp/8/3p4/3P4/8/PPP1PPPP/RNBQKBNR w KQkq - 0 2"
AFTER_BF4 = "rnbqkbnr/ppp1pppp/8/3p4/3P1B2/8/PPP1PPPP/RN1QKBNR b KQkq - 1 2"


def _game(gid, result, inc=0):
    return ("club", gid, result, "D00", "London System", 1480, 1515, "blitz", "Normal", 4,
            "2021-03", "1200-1599", None, inc)


def _plies(gid, reply, reply_eval, reply_clock, second_clock):
    """Made-up moves of one game: 1.d4 d5 2.Bf4 and Black's reply."""
    return [("club", gid, 1, "white", "d4", "", START, 15, 180000),
            ("club", gid, 2, "black", "d5", "", AFTER_D4, 25, second_clock),
            ("club", gid, 3, "white", "Bf4", "", AFTER_D5, 5, 177000),
            ("club", gid, 4, "black", reply, "", AFTER_BF4, reply_eval, reply_clock)]


@pytest.fixture()
def tables(spark):
    games = spark.createDataFrame([_game("quick", "1-0", inc=3000), _game("calm", "0-1"),
                                   _game("sharp", "*")], GAMES)
    plies = spark.createDataFrame(_plies("quick", "g5", 355, 170000, 179000)
                                  + _plies("calm", "Nf6", 15, 177000, 180000)
                                  + _plies("sharp", "c5", 35, 174000, 180000), PLIES)
    return games, plies


def _row(df, fen):
    return df.where(F.col("normalized_fen") == " ".join(fen.split()[:4])).first()


def test_tricky_matches_hand_worked_values(tables):
    games, plies = tables
    t = R.tricky_positions(plies, games)
    # Black gives away 350, 10 and 30 centipawns, after 9, 3 and 6 seconds.
    r = _row(t, AFTER_BF4)
    assert (r.support, r.avg_centipawn_loss, r.avg_think_time_ms) == (3, 130.0, 6000.0)
    assert r.blunder_probability == pytest.approx(1 / 3)
    assert _row(t, AFTER_D5).avg_centipawn_loss == 20.0
    assert _row(t, START) is None
    assert R.tricky_positions(plies.where("game_id = 'calm'"), games, min_support=2).count() == 0


def test_tricky_options(tables):
    games, plies = tables
    capped = _row(R.tricky_positions(plies, games, eval_cap=100), AFTER_BF4)
    assert capped.avg_centipawn_loss == 45.0
    inc = _row(R.tricky_positions(plies, games, with_increment=True), AFTER_BF4)
    assert inc.avg_think_time_ms == 7000.0
    # Without its third ply a game's fourth has no adjacent previous evaluation.
    gap = plies.where(~((F.col("game_id") == "sharp") & (F.col("ply") == 3)))
    assert _row(R.tricky_positions(gap, games, adjacent_only=True), AFTER_BF4).support == 2
    assert _row(R.tricky_positions(gap, games), AFTER_BF4).support == 3


def test_analyze_validates_names(tables):
    games, plies = tables
    out = R.analyze(games, plies, " Openings, tricky ,openings")
    assert list(out) == ["openings", "tricky"]
    assert list(R.analyze(games, plies, "")) == R.REPORT_NAMES
    with pytest.raises(ValueError, match="unknown report: foo"):
        R.analyze(games, plies, "openings,foo,bar")
