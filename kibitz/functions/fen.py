"""Column expressions over FEN positions: identity, material and endgame signatures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An endgame has at most this many pieces on the board, kings included.
ENDGAME_PIECE_LIMIT = 7
# Non-king pieces in signature order, with their material weights.
PIECE_WEIGHTS = [("Q", 9), ("R", 5), ("B", 3), ("N", 3), ("P", 1)]


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_fen(fen) -> Column:
    """A position's identity: its first four FEN fields (placement, side, castling,
    en passant) joined by single spaces, without the two move counters."""
    head = F.regexp_extract(_c(fen), r"^\s*(\S+(?:\s+\S+){0,3})", 1)
    return F.regexp_replace(head, r"\s+", " ")


def placement(fen) -> Column:
    """The piece-placement field (first whitespace-separated field)."""
    return F.regexp_extract(_c(fen), r"^\s*(\S*)", 1)


def _count(board: Column, letter: str) -> Column:
    # translate() drops the letter with a plain character scan, much cheaper than a regex.
    return F.length(board) - F.length(F.translate(board, letter, ""))


_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def piece_count(fen) -> Column:
    """Letters (A-Z, a-z) in the placement field, kings included."""
    board = placement(fen)
    return F.length(board) - F.length(F.translate(board, _LETTERS, ""))


def is_endgame(fen) -> Column:
    return piece_count(fen).between(1, ENDGAME_PIECE_LIMIT)


def _side(board: Column, white: bool):
    letters = [(p if white else p.lower(), p, w) for p, w in PIECE_WEIGHTS]
    counts = [(_count(board, l), p, w) for l, p, w in letters]
    text = F.concat(F.lit("K"), *[F.repeat(F.lit(p), n) for n, p, _ in counts])
    weight = sum((n * w for n, _, w in counts), F.lit(0))
    return text, weight


def stronger_is_white(fen) -> Column:
    """White's material weight is at least Black's (ties count as White)."""
    board = placement(fen)
    _, ww = _side(board, True)
    _, bw = _side(board, False)
    return ww >= bw


def material_lead(fen) -> Column:
    """Material weight by which the heavier side leads (0 when even)."""
    board = placement(fen)
    return F.abs(_side(board, True)[1] - _side(board, False)[1])


def material_signature(fen) -> Column:
    """'<stronger>v<weaker>', each side 'K' plus its pieces in QRBNP order
    (e.g. KRPvKR); on equal weight the smaller side string comes first.

    Both sides are put in an array of (minus weight, text) and sorted, so each
    side's text and weight is computed once per row."""
    board = placement(fen)
    ws, ww = _side(board, True)
    bs, bw = _side(board, False)
    pair = F.sort_array(F.array(F.struct((-ww).alias("w"), ws.alias("s")),
                                F.struct((-bw).alias("w"), bs.alias("s"))))
    return F.concat(pair[0]["s"], F.lit("v"), pair[1]["s"])


def endgame_signature(fen) -> Column:
    """Material signature of an endgame position, null for other positions."""
    return F.when(is_endgame(fen), material_signature(fen))
