"""Line splitting does not depend on how files are cut into chunks, and parsing
handles the odd cases of PGN text."""

from __future__ import annotations

import os

import pytest
from kibitz.sources import tables as T


def _lines(spark, text, name="f.pgn"):
    rows = [(name, i + 1, "c1", None, line) for i, line in enumerate(text.split("\n"))]
    return spark.createDataFrame(rows, T.schemas.PGN_LINES)


# A made-up two-game file for the test: CRLF endings, a byte-order mark, junk
# before the first game, a game without an Event tag and a repeated tag.
FILE = "﻿<html>junk</html>\r\n\r\n[Event \"A\"]\r\n[Site \"https://x/abc\"]\r\n[Result \"1-0\"]\r\n\r\n" \
       "1. e4 e5 2. Nf3 1-0\r\n\r\n[Site \"?\"]\r\n[GameId \"g42\"]\r\n[GameId \"g43\"]\r\n\r\n" \
       "1.d4 $1 d5 (1... Nf6 2. c4 (2. Nf3)) 2. c4!? ; a comment (with paren\r\n" \
       "2... e6?? { [%eval -0.3] [%clk 0:01:00] } 3. 0-0 *\r\n"


def test_plain_file_read_in_blocks_keeps_line_numbers(spark, scratch_dir):
    from kibitz.sources.archives import read_pgn_files
    # Made-up numbered lines for the test, some ending in CR.
    lines = [f"line {i}" + ("\r" if i % 7 == 0 else "") for i in range(1, 3001)]
    path = os.path.join(scratch_dir, "a.pgn")
    with open(path, "w", newline="") as fh:
        fh.write("\n".join(lines) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        got = sorted((r.line_no, r.line) for r in read_pgn_files(spark, [path]).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == list(enumerate(lines, 1))
