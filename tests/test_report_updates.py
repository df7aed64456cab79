"""Stored reports follow their tables, also after a stop midway and when asked twice."""

from __future__ import annotations

import json
import os

import pytest

from kibitz.operators import reports as R
from kibitz.operators.increments import REPORTS
from kibitz.plans.report_updates import create_reports, read_report, update_reports
from kibitz.schemas import GAMES, PLIES


def _game(corpus, game_id, result):
    return (corpus, game_id, result, "C20", "King's Pawn", 1500, 1500, "blitz", "", 2, "2024-06", "1200-1599", None, 0)


def _moves(corpus, game_id, second_eval):
    start = "rnbqkbnr/pppppppp/8/8/8/8/PPPPPPPP/RNBQKBNR w KQkq - 0 1"
    after = "rnbqkbnr/pppppppp/8/8/4P3/8/PPPP1PPP/RNBQKBNR b KQkq e3 0 1"
    return [(corpus, game_id, 1, "white", "e4", "e2e4", start, 20, 60_000),
            (corpus, game_id, 2, "black", "e5", "e7e5", after, second_eval, None)]


def test_updates(spark, scratch_dir):
    store = f"{scratch_dir}/store"

    def tables(games, plies):
        return spark.createDataFrame(games, GAMES), spark.createDataFrame(sum(plies, []), PLIES)

    before = tables([_game("a", "1", "1-0"), _game("a", "2", "0-1"), _game("b", "1", "*")],
                    [_moves("a", "1", 20), _moves("a", "2", 400), _moves("b", "1", 30)])
    # Game 1 loses an evaluation, game 2 goes, and its orphaned plies stay; game 3 is new.
    after = tables([_game("a", "1", "1-0"), _game("a", "3", "1-0"), _game("b", "1", "*")],
                   [_moves("a", "1", None), _moves("a", "2", 400), _moves("a", "3", 20), _moves("b", "1", 30)])

    def check(games, plies):
        anew = {"openings": R.opening_stats(games), "positions": R.position_frequency(games, plies),
                "endgames": R.endgame_stats(games, plies), "tricky": R.tricky_positions(plies, games)}
        for name, report in anew.items():
            assert sorted(read_report(spark, store, name).collect()) == sorted(report.collect()), name

    assert {r.change for r in create_reports(spark, store, *before).collect()} == {"added"}
    assert not os.path.exists(f"{store}/changes"), "all new documents are stored twice"
    check(*before)
    # A stopped update: its sums are there, but not noted.
    spark.createDataFrame([("a", "C20", "King's Pawn", 9, 9, 0, 0)],
                          REPORTS["openings"].schema).write.parquet(f"{store}/openings/v9")
    check(*before)

    changes = update_reports(spark, store, before, *after).collect()
    check(*after)
    assert {r.corpus_id for r in changes} == {"a"}
    opening = next(r for r in changes if r.report == "openings")
    assert (opening.change, opening.old_amount, opening.new_amount) == ("changed", 2, 2)
    assert json.loads(opening.document)["white_win_rate"] == 1.0

    assert update_reports(spark, store, before, *after).count() == 0
    check(*after)
    with pytest.raises(ValueError):
        update_reports(spark, store, before, *before)
