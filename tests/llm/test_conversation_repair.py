"""Conversation repair against plain Python, on conversations made up for the test."""

import hashlib
import random
import re
from functools import lru_cache

import pytest

from kibitz.llm import conversation_repair as repair

FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
FITS = {"": "u", "s": "u", "u": "a", "a": "u"}


def cheapest(turns):
    """Smallest (cost, edits) over all ways to edit ``turns`` of (role's initial, must go, truncated)."""
    @lru_cache(None)
    def rest(at, last, inserted):
        ways = []
        if inserted < 3:
            cost, edits = rest(at, FITS[last], inserted + 1)
            ways.append((cost + 2, "I" + edits))
        if at == len(turns):
            return min([*ways, (0, "")] if last in ("", "a") else ways or [(10 ** 9, "")])
        initial, must_go, cut = turns[at]
        ways.append((rest(at + 1, last, 0)[0] + 3, "D" + rest(at + 1, last, 0)[1]))
        if not must_go:
            if initial and initial in FOLLOWS[last]:
                ways.append((rest(at + 1, initial, 0)[0] + cut, "K" + rest(at + 1, initial, 0)[1]))
            ways.append((rest(at + 1, FITS[last], 0)[0] + 2 + cut, "R" + rest(at + 1, FITS[last], 0)[1]))
        return min(ways)
    return rest(0, "", 0)


def plain_repair(rows):
    """(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, digest) of each conversation."""
    found, conversations = set(), {}
    for conv, turn, role, text in rows:
        conversations.setdefault(conv, []).append((turn, " " if role is None else role, " " if text is None else text))
    for conv, turns in conversations.items():
        turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, *t[1:]))
        seen, faults = set(), []
        for _, role, text in turns:
            solid = re.findall(r"[^\x20\x09-\x0D]", text)
            faults.append("blank" if not solid else "duplicate" if (role, text) in seen
                          else "truncated" if solid[-1] not in ".!?" else "")
            seen.add((role, text))
        cost, audit = cheapest(tuple((role[:1], fault in ("blank", "duplicate"), fault == "truncated")
                                     for (_, role, _), fault in zip(turns, faults)))
        numbers = {t for t, _, _ in turns if t is not None}
        pairs = [a[1][:1] + b[1][:1] for a, b in zip(turns, turns[1:])]
        lines, left, last = [], iter(turns), ""
        for edit in audit:
            role, text = ("", "") if edit == "I" else next(left)[1:]
            if edit != "D":
                role = role if edit == "K" else {"u": "user", "a": "assistant"}[FITS[last]]
                last = role[:1]
                lines.append(f"{role}:{text}")
        found.add((conv, max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
                   *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
                   sum(p not in ("su", "ua", "au") for p in pairs), cost, audit,
                   hashlib.sha256("\n".join(lines).encode()).hexdigest()))
    return found


def conversations(seed, count, longest):
    chance = random.Random(seed)
    texts = ["", " \t", "Yes.", "Yes. ", "No", "Why?", "é!", None] + [f"Answer {n}." for n in range(longest)]
    return [(conv, chance.choice([None, turn, turn, turn, turn + 2]),
             chance.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None]), chance.choice(texts))
            for conv in range(count) for turn in range(chance.randrange(1, longest))]


@pytest.mark.parametrize("kept_nodes", [1 << 14, 20])
def test_trails_against_all_edits(monkeypatch, kept_nodes):
    monkeypatch.setattr(repair, "KEPT_NODES", kept_nodes)
    chance = random.Random(kept_nodes)
    for _ in range(400):
        turns = tuple((chance.choice("uuaast"), chance.random() < 0.2, chance.random() < 0.2)
                      for _ in range(chance.randrange(0, 40)))
        state = repair.Repair()
        for turn in turns:
            state.turn(*turn)
        assert state.finish() == cheapest(turns)


def test_first_difference_despite_equal_hashes(monkeypatch):
    monkeypatch.setattr(repair, "PRIME", 3)
    test_trails_against_all_edits(monkeypatch, 1 << 14)


def test_conversations_of_all_kinds(spark):
    rows = conversations(1, 300, 12) + [(-5, t, "user", f"Line {t}") for t in range(120)]
    table = spark.createDataFrame([(*r, "x") for r in rows] + [(None, 1, "user", "Hello.", "x")],
                                  "conv_id long, turn long, role string, text string, audit string")
    found = repair.audits(table)
    digests = {r.conv_id: r.sha256 for r in repair.repaired_digests(table, found).collect()}
    nothing = hashlib.sha256(b"").hexdigest()
    assert {(*r, digests.get(r.conv_id, nothing)) for r in found.collect()} == plain_repair(rows)
    texts = {}
    for r in repair.repaired_turns(table, found).orderBy("conv_id", "turn").collect():
        texts.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert {c: hashlib.sha256("\n".join(t).encode()).hexdigest() for c, t in texts.items()} == digests


def test_empty_table(spark):
    table = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair.audits(table).count() == repair.repaired_turns(table, repair.audits(table)).count() == 0
