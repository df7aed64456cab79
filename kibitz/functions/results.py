"""Column expressions over game results, terminations and per-move metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_WIN, BLACK_WIN, DRAW = "1-0", "0-1", "1/2-1/2"
RESULTS = [WHITE_WIN, BLACK_WIN, DRAW]
BLUNDER_CP = 300
MATE_SCORE_FLOOR = 90000


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_white_win(result) -> Column:
    return _c(result) == WHITE_WIN


def is_black_win(result) -> Column:
    return _c(result) == BLACK_WIN


def is_draw(result) -> Column:
    return _c(result) == DRAW


def result_rates(result="result", count_name="game_count"):
    """Aggregates: count, then White, Black and draw shares.  Other results
    ('*') count only in the denominator, so the shares may sum below 1."""
    r = _c(result)
    n = F.count(F.lit(1))
    return [
        n.alias(count_name),
        (F.count_if(is_white_win(r)) / n).alias("white_win_rate"),
        (F.count_if(is_black_win(r)) / n).alias("black_win_rate"),
        (F.count_if(is_draw(r)) / n).alias("draw_rate"),
    ]


def stronger_outcome(result, stronger_white) -> Column:
    """'win' or 'loss' for the materially stronger side; every other result is 'draw'."""
    r, s = _c(result), _c(stronger_white)
    return (F.when(is_white_win(r), F.when(s, "win").otherwise("loss"))
            .when(is_black_win(r), F.when(s, "loss").otherwise("win"))
            .otherwise(F.lit("draw")))


def stronger_score(result, stronger_white) -> Column:
    """1.0, 0.5 or 0.0 for the stronger side; unfinished games score 0.5."""
    o = stronger_outcome(result, stronger_white)
    return F.when(o == "win", 1.0).when(o == "loss", 0.0).otherwise(0.5)


def white_score(result) -> Column:
    r = _c(result)
    return F.when(is_white_win(r), 1.0).when(is_black_win(r), 0.0).when(is_draw(r), 0.5)


def termination_kind(termination, last_san) -> Column:
    """How a game ended: 'mate' when the last move ends in '#', 'timeout' when the
    tag mentions time, 'resign' for a 'Normal' tag, else 'other'."""
    t = F.lower(F.coalesce(_c(termination), F.lit("")))
    return (F.when(F.coalesce(_c(last_san).endswith("#"), F.lit(False)), "mate")
            .when(t.contains("time"), "timeout")
            .when(t == "normal", "resign")
            .otherwise(F.lit("other")))


def cp_loss(prev_eval, eval_cp, side) -> Column:
    """Centipawns the mover gave away, from White's-view evaluations."""
    p, e = _c(prev_eval), _c(eval_cp)
    return F.greatest(F.lit(0), F.when(_c(side) == "white", p - e).otherwise(e - p))


def is_blunder(loss, threshold: int = BLUNDER_CP) -> Column:
    return _c(loss) >= threshold


def think_time_ms(prev_clock, clock, increment=None) -> Column:
    """Clock spent on a move: previous reading minus this one (plus the increment),
    floored at 0; null without a previous reading."""
    p, c = _c(prev_clock), _c(clock)
    spent = p - c if increment is None else p - c + _c(increment)
    return F.when(p.isNotNull(), F.greatest(F.lit(0), spent))


def is_mate_score(eval_cp) -> Column:
    return F.abs(_c(eval_cp)) >= MATE_SCORE_FLOOR


def is_in_book(ply, book_plies: int = 12) -> Column:
    """Whether a ply lies within the opening book depth."""
    return _c(ply) <= book_plies
