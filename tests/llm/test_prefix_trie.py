"""The prefix trie against plain Python, on stored conversations and on odd ones made up for the test."""

import hashlib
import os
import zlib

import pytest
from pyspark.sql import functions as F

from kibitz.llm import prefix_trie


def plain_trie(rows, head=lambda c: zlib.crc32(str(c).encode()) % 9, base=lambda c: c - c % 5):
    turns = {}
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        turns.setdefault(conv, []).append((role or "", text or ""))
    members = {}
    for conv, own in turns.items():
        whole = turns.get(base(conv), [])[:head(conv)] + own[head(conv):]
        for depth in range(len(whole) + 1):
            members.setdefault(tuple(whole[:depth]), []).append((conv, len(whole)))
    children, leaves, saved = ({path: 0 for path in members} for _ in range(3))
    for path in members:
        if path:
            children[path[:-1]] += 1
    for path, held in members.items():
        worth = (len(held) - 1) * len(path[-1][1].encode()) if path else 0
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += not children[path]
            saved[path[:depth]] += worth
    return sorted((
        min(held)[0], len(path), min(members[path[:-1]])[0] if path else None, len(held), children[path], leaves[path],
        saved[path], hashlib.sha256(",".join(str(c) for c, n in sorted(held) if n == len(path)).encode()).hexdigest())
        for path, held in members.items())


def sorted_rows(frame):
    return sorted(tuple(r) for r in frame.collect())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stored_conversations(spark, scale):
    turns = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/{scale}/conversations.parquet")
    rows = [tuple(r) for r in turns.select("conv_id", "turn", "role", "text").collect()]
    plan = turns.selectExpr("conv_id", "conv_id - conv_id % 5 AS base_id",
                            "crc32(CAST(CAST(conv_id AS STRING) AS BINARY)) % 9 AS head")
    assert sorted_rows(prefix_trie.prefix_trie(turns, plan)) == plain_trie(rows)


def test_long_repeated_and_empty_conversations(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "SPAN", 4)
    # Made up for the test: one long conversation, its copies, cut ones, nulls and repeated rows.
    rows = [(c, t, "user" if t % 2 else "assistant", f"turn {t}") for c in (3, 7, 8) for t in range(30 if c < 8 else 11)]
    rows += [(9, None, None, None), (9, 5, "user", "é" * 5000), (9, 5, "user", "é" * 5000), (10, 0, "", ""), (None, 1, "user", "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    kept = [r for r in rows if r[0] is not None]
    assert sorted_rows(prefix_trie.prefix_trie(table)) == plain_trie(kept, lambda c: 0)
    plan = spark.createDataFrame([(c, 3, 6) for c in (3, 7, 8, 9, 10)], "conv_id long, base_id long, head int")
    assert sorted_rows(prefix_trie.prefix_trie(table.withColumn("last", table.turn), plan)) == plain_trie(
        kept, lambda c: 6, lambda c: 3)
    assert prefix_trie.prefix_trie(table.limit(0)).count() == 0


def test_fingerprints_are_made_anew_if_different_turns_share_one(spark, monkeypatch):
    made = prefix_trie.turn_prefixes

    def colliding(turns, salt=0):
        found = made(turns, salt)
        return found if salt else found.withColumn("run", F.lit(prefix_trie.NONE))

    monkeypatch.setattr(prefix_trie, "turn_prefixes", colliding)
    rows = [(1, 0, "user", "a b"), (2, 0, "user a", "b"), (3, 0, "user", "a"), (3, 1, "b", "")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert sorted_rows(prefix_trie.prefix_trie(table)) == plain_trie(rows, lambda c: 0)
