"""Repair of conversations by the cheapest edits, with an audit trail.

A sound conversation has an optional system turn, then user and assistant in turns,
ending with the assistant.  Edits go turn by turn: K keeps a turn, R gives it the role
that fits, D deletes it, I inserts an empty turn of the role that fits.

A table over the conversation's turns holds the cheapest edits for each role that may
have spoken last.  Edits share their beginnings as linked nodes.  A node knows its
ancestors 1, 2, 4, ... steps up and a hash of all edits up to it, so that of two
equally cheap trails the first difference is found in a logarithmic number of steps.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kibitz.llm.texts import column, join_grouped, slices

PRIME, BASE = 2 ** 61 - 1, 0x1E3779B97F4A7C15
COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}
OPEN_END = 1
#: The last role's initial, and what may follow; "" is the start.  A conversation may end where "END" says so.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
FITS = {"": "u", "s": "u", "u": "a", "a": "u"}
END = ("", "a")
ROLES = {"u": "user", "a": "assistant"}
#: Nodes after which edits that all trails share are written out and forgotten.
KEPT_NODES = 1 << 14


class Trails:
    """Edit trails that share their beginnings; a trail is the number of its last node, 0 being empty."""

    def __init__(self):
        self.settled: list[str] = []
        self._clear()

    def _clear(self) -> None:
        self.edit, self.hash, self.depth, self.above = [""], [0], [0], [[]]

    def add(self, trail: int, edit: str) -> int:
        """The trail that goes on with one more edit."""
        above, step = [trail], 0
        while step < len(self.above[above[-1]]):
            above.append(self.above[above[-1]][step])
            step += 1
        self.edit.append(edit)
        self.hash.append((self.hash[trail] * BASE + ord(edit)) % PRIME)
        self.depth.append(self.depth[trail] + 1)
        self.above.append(above)
        return len(self.edit) - 1

    def up(self, trail: int) -> int:
        return self.above[trail][0]

    def _cut(self, trail: int, depth: int) -> int:
        while self.depth[trail] > depth:
            step = (self.depth[trail] - depth).bit_length() - 1
            trail = self.above[trail][step]
        return trail

    def first(self, a: int, b: int) -> int:
        """Of two trails, neither of which begins the other, that which comes first in ASCII order."""
        depth = min(self.depth[a], self.depth[b])
        x, y = self._cut(a, depth), self._cut(b, depth)
        for step in reversed(range(len(self.above[x]))):
            if step < len(self.above[x]) and self.hash[self.above[x][step]] != self.hash[self.above[y][step]]:
                x, y = self.above[x][step], self.above[y][step]
        # Equal hashes above may deceive: compare what is not the same node.
        p, q = self.up(x), self.up(y)
        while p != q:
            if self.edit[p] != self.edit[q]:
                x, y = p, q
            p, q = self.up(p), self.up(q)
        return a if self.edit[x] < self.edit[y] else b

    def _common(self, a: int, b: int) -> int:
        depth = min(self.depth[a], self.depth[b])
        a, b = self._cut(a, depth), self._cut(b, depth)
        while a != b:
            a, b = self.up(a), self.up(b)
        return a

    def _edits(self, trail: int, until: int = 0) -> str:
        edits = []
        while trail != until:
            edits.append(self.edit[trail])
            trail = self.up(trail)
        return "".join(reversed(edits))

    def settle(self, trails: list[int]) -> list[int]:
        """Write out what all ``trails`` have in common; returns them as new numbers."""
        common = reduce(self._common, trails)
        rests = [self._edits(t, common) for t in trails]
        self.settled.append(self._edits(common))
        self._clear()
        known, renewed = {"": 0}, []
        for rest in rests:
            for size in range(1, len(rest) + 1):
                if rest[:size] not in known:
                    known[rest[:size]] = self.add(known[rest[:size - 1]], rest[size - 1])
            renewed.append(known[rest])
        return renewed

    def text(self, trail: int) -> str:
        return "".join(self.settled) + self._edits(trail)


class Repair:
    """Cheapest edits of one conversation, turn by turn."""

    def __init__(self):
        self.trails = Trails()
        self.best = {"": (0, 0)}  # last role's initial -> cost, trail

    def _offer(self, best: dict, last: str, cost: int, trail: int, edit: str) -> None:
        known = best.get(last)
        if known and known[0] < cost:
            return
        new = self.trails.add(trail, edit)
        if known and known[0] == cost:
            new = self.trails.first(new, known[1])
        best[last] = (cost, new)

    def _insert(self) -> None:
        for _ in range(2):  # a third insertion in a row never helps
            for last, (cost, trail) in list(self.best.items()):
                self._offer(self.best, FITS[last], cost + COSTS["I"], trail, "I")

    def turn(self, initial: str, must_go: bool, open_end: bool) -> None:
        self._insert()
        best: dict = {}
        for last, (cost, trail) in self.best.items():
            self._offer(best, last, cost + COSTS["D"], trail, "D")
            if not must_go:
                if initial and initial in FOLLOWS[last]:
                    self._offer(best, initial, cost + COSTS["K"] + OPEN_END * open_end, trail, "K")
                self._offer(best, FITS[last], cost + COSTS["R"] + OPEN_END * open_end, trail, "R")
        if len(self.trails.edit) > KEPT_NODES:
            trails = self.trails.settle([trail for _, trail in best.values()])
            best = {last: (cost, trail) for (last, (cost, _)), trail in zip(best.items(), trails)}
        self.best = best

    def finish(self) -> tuple[int, str]:
        self._insert()
        ends = [self.best[last] for last in END if last in self.best]
        least = min(cost for cost, _ in ends)
        trails = [trail for cost, trail in ends if cost == least]
        return least, self.trails.text(reduce(self.trails.first, trails))


AUDIT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


class _Conversation:
    """Running counts and repair of the conversation whose turns are being read."""

    def __init__(self):
        self.repair, self.previous, self.initial = Repair(), None, None
        self.lowest = self.highest = None
        self.numbers = self.blank = self.duplicate = self.truncated = self.illegal = 0

    def add(self, turn, role: str, key: bytes, blank: bool, open_end: bool, repeated: bool) -> None:
        repeated = repeated or self.previous == (turn, key)
        self.previous = (turn, key)
        if turn is not None and turn != self.highest:
            self.lowest = turn if self.lowest is None else self.lowest
            self.highest, self.numbers = turn, self.numbers + 1
        initial = role[:1]
        if self.initial is not None and self.initial + initial not in ("su", "ua", "au"):
            self.illegal += 1
        self.initial = initial
        self.blank += blank
        self.duplicate += repeated and not blank
        self.truncated += open_end and not blank and not repeated
        self.repair.turn(initial, blank or repeated, open_end)

    def result(self) -> tuple:
        gaps = self.highest - self.lowest + 1 - self.numbers if self.numbers else 0
        return (gaps, self.blank, self.duplicate, self.truncated, self.illegal, *self.repair.finish())


def _ordered(turns: DataFrame) -> DataFrame:
    """Turns with a defined order: turn (null first), role, beginning of the text, digest of role and text."""
    role, text = (F.coalesce(column(c), F.lit(" ")) for c in ("role", "text"))
    return turns.where(column("conv_id").isNotNull()).select(
        "conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"),
        F.left(text, F.lit(40)).alias("start"),
        F.unhex(F.left(F.sha2(F.concat_ws(" ", F.octet_length(role), role, text), 256), F.lit(32))).alias("key"))


def _sorted(rows: DataFrame, *first: str) -> DataFrame:
    return rows.repartition("conv_id").sortWithinPartitions(
        "conv_id", *first, F.asc_nulls_first("turn"), "role", "start", "key")


def audits(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of each conversation: conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit.

    ``turns`` holds conv_id, turn, role and text; other columns are ignored.  Turns are in order of
    turn, null first; equal numbers go by role and text.  Null roles and texts count as one
    space.  A turn's first fault counts: blank text, role and text seen earlier, or
    a last character that ends no sentence.  The first two must be deleted, and keeping a truncated
    turn costs 1.  ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose
    roles don't follow each other, and ``audit`` lists the edits; of equally cheap ones
    the first in ASCII order.  Rows with a null conv_id take no part.

    Only flags and digests travel here, not texts.  A conversation's turns pass through one task
    in order, which keeps one byte a turn and what the possible repairs differ in.
    """
    ended = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    rows = _ordered(turns).select("conv_id", "turn", "role", "start", "key", (ended == "").alias("blank"),
                                  (~ended.isin("", ".", "!", "?")).alias("open_end"))
    place = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn")
    again = (rows.groupBy("conv_id", "key").agg(F.min(place).alias("first"), F.max(place).alias("last"))
             .where("first < last").select("conv_id", "key", "first"))
    marked = join_grouped(rows, again, ["conv_id", "key"], "left").select(
        *rows.columns, F.coalesce(place > F.col("first"), F.lit(False)).alias("repeated"))
    kind = rows.schema["conv_id"].dataType
    names = ["turn", "role", "key", "blank", "open_end", "repeated"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done = []
            for conv, *turn in zip(*(batch.column(c).to_pylist() for c in ("conv_id", *names))):
                if conv != current:
                    if state:
                        done.append((current, *state.result()))
                    current, state = conv, _Conversation()
                state.add(*turn)
            yield from _batch(done, batch.schema.field("conv_id").type)
        if state:
            yield from _batch([(current, *state.result())], batch.schema.field("conv_id").type)

    return _sorted(marked).mapInArrow(run, f"conv_id {kind.simpleString()}, {AUDIT}")


def _batch(rows: list[tuple], kind: pa.DataType) -> Iterator[pa.RecordBatch]:
    if rows:
        types = [kind, *[pa.int64()] * 6, pa.string()]
        names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """(conv_id, place, role, text) of the repaired turns in order, in lists of bounded size.

    A conversation's audit comes before its turns.
    """
    conv, audit, at, place, last = None, "", 0, 0, ""
    for batch in batches:
        for part in slices(batch, "text"):
            rows = []

            def insert() -> None:
                nonlocal at, place, last
                while at < len(audit) and audit[at] == "I":
                    last, at, place = FITS[last], at + 1, place + 1
                    rows.append((conv, place, ROLES[last], ""))

            for row in zip(*(part.column(c).to_pylist() for c in ("conv_id", "role", "text", "audit"))):
                if row[3] is not None:
                    insert()
                    conv, audit, at, place, last = row[0], row[3], 0, 0, ""
                    continue
                insert()
                edit, at = audit[at], at + 1
                if edit != "D":
                    last, place = row[1][:1] if edit == "K" else FITS[last], place + 1
                    rows.append((conv, place, row[1] if edit == "K" else ROLES[last], row[2]))
            yield rows
    rows = []
    while at < len(audit):
        last, at, place = FITS[last], at + 1, place + 1
        rows.append((conv, place, ROLES[last], ""))
    yield rows


def _with_audits(turns: DataFrame, found: DataFrame) -> DataFrame:
    nothing = F.lit(None).cast("string")
    rows = _ordered(turns).withColumn("audit", nothing)
    first = found.select("conv_id", F.lit(None).cast("long").alias("turn"), nothing.alias("role"), nothing.alias("text"),
                         nothing.alias("start"), F.lit(None).cast("binary").alias("key"), "audit")
    return _sorted(rows.unionByName(first).withColumn("told", F.col("audit").isNull()), "told")


def repaired_turns(turns: DataFrame, found: DataFrame) -> DataFrame:
    """The turns after the edits that ``found`` (see :func:`audits`) lists: conv_id, turn (from 1), role, text."""
    kind = turns.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _repaired(batches):
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["conv_id", "turn", "role", "text"])

    return _with_audits(turns, found).mapInArrow(run, f"conv_id {kind}, turn long, role string, text string")


def repaired_digests(turns: DataFrame, found: DataFrame) -> DataFrame:
    """(conv_id, sha256) of each repaired conversation's ``role:text`` lines; empty ones have no row.

    Such a digest can't be combined from parts: turns stream through it in order.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest, done = None, None, []
        for rows in _repaired(batches):
            for conv, place, role, text in rows:
                if place == 1:
                    if digest:
                        done.append((current, digest.hexdigest()))
                    current, digest = conv, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
            if len(done) > 1000:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["conv_id", "sha256"])
                done = []
        if digest:
            done.append((current, digest.hexdigest()))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["conv_id", "sha256"])

    return _with_audits(turns, found).mapInArrow(run, f"conv_id {kind}, sha256 string")
