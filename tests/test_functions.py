"""Column expressions against hand-checked values (including odd input)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from kibitz.functions import fen as fenf
from kibitz.functions import results as res


def one(spark, expr, value, kind="string"):
    df = spark.createDataFrame([(value,)], f"v {kind}")
    return df.select(expr(F.col("v")).alias("r")).first().r


@pytest.mark.parametrize("fen,sig,pieces,white", [
    ("8/5k2/8/3q4/8/8/1R4K1/8 w - - 0 1", "KQvKR", 4, False),
    ("8/1b6/5k2/8/2P1P3/4K3/8/8 b - - 3 60", "KBvKPP", 5, False),
    ("7k/8/8/8/1NN5/8/8/K7 w - - 0 1", "KNNvK", 4, True),
    ("6k1/6p1/8/8/8/8/6P1/6K1 w - - 0 1", "KPvKP", 4, True),
    ("2k5/8/8/1r6/8/3BP1P1/8/2K5 w - - 0 1", "KBPPvKR", 6, True),
    ("4r1k1/8/8/8/8/8/8/2B3K1 b - - 0 1", "KRvKB", 4, False)])
def test_material(spark, fen, sig, pieces, white):
    df = spark.createDataFrame([(fen,)], "f string")
    r = df.select(fenf.material_signature("f").alias("s"), fenf.piece_count("f").alias("n"),
                  fenf.stronger_is_white("f").alias("w"), fenf.is_endgame("f").alias("e")).first()
    assert (r.s, r.n, r.w, r.e) == (sig, pieces, white, True)


def test_not_endgame(spark):
    start = "rnbqkbnr/pppppppp/8/8/8/8/PPPPPPPP/RNBQKBNR w KQkq - 0 1"
    assert one(spark, fenf.piece_count, start) == 32
    assert one(spark, fenf.endgame_signature, start) is None
    assert one(spark, fenf.is_endgame, "8/8/8/8/8/8/8/8 w - - 0 1") is False


def test_normalize_fen(spark):
    assert one(spark, fenf.normalize_fen, "  7k/8/8/8/1NN5/8/8/K7  b - -  31 77 ") == \
        "7k/8/8/8/1NN5/8/8/K7 b - -"


@pytest.mark.parametrize("term,last,kind", [("Normal", "Qh7#", "mate"), ("Time forfeit", "Ke2", "timeout"),
                                            ("Normal", "Ke2", "resign"), ("Normal", None, "resign"),
                                            ("Abandoned", "e4", "other"), ("", None, "other")])
def test_termination_kind(spark, term, last, kind):
    df = spark.createDataFrame([(term, last)], "t string, s string")
    assert df.select(res.termination_kind("t", "s").alias("k")).first().k == kind


@pytest.mark.parametrize("prev,cur,side,loss", [(20, 30, "white", 0), (50, -350, "white", 400),
                                                (20, 400, "black", 380), (20, -50, "black", 0)])
def test_cp_loss(spark, prev, cur, side, loss):
    df = spark.createDataFrame([(prev, cur, side)], "p int, e int, s string")
    assert df.select(res.cp_loss("p", "e", "s").alias("l")).first().l == loss
