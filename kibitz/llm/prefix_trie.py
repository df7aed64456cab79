"""Trie of conversation prefixes, also of conversations rebuilt from parts of others.

A run of turns has a fingerprint that combines: for runs ``a`` and ``b`` of ``n`` and ``m``
turns, the pair ``(n + m, hash(a) + BASE ** n * hash(b))`` stands for ``a`` followed by
``b``.  So the prefixes of a rebuilt conversation follow from the fingerprints of its base's
head and of its own turns, and no rebuilt text is ever made.  Equal fingerprints at
equal depth form a node.

Every prefix keeps a reference to its last turn, a digest of role and text.  All
members of a node must agree in it; as the fingerprint without the last turn is that
of the parent, this proves whole prefixes equal from the root on.  If any node
disagrees, all fingerprints are made anew with other digests.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import count

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kibitz.llm.storage import stored
from kibitz.llm.texts import column, join_grouped

PRIME, BASE, WIDTH = 2 ** 107 - 1, 0x9E3779B97F4A7C15F39CC0605C, 14
#: A conversation's turns are dealt to tasks by spans of turn numbers, so a long one is not one task.
SPAN = 1024
NONE = bytes(WIDTH)


def _number(value: bytes) -> int:
    return int.from_bytes(value, "big") % PRIME


def joined(turns: int, head: bytes, tail: bytes) -> bytes:
    """Fingerprint of a run of ``turns`` turns followed by another run."""
    return ((_number(head) + pow(BASE, turns, PRIME) * _number(tail)) % PRIME).to_bytes(WIDTH, "big")


def without_head(turns: int, head: bytes, whole: bytes) -> bytes:
    """Fingerprint of what follows the first ``turns`` turns of a run."""
    return ((_number(whole) - _number(head)) * pow(BASE, -turns, PRIME) % PRIME).to_bytes(WIDTH, "big")


def without_last(turns: int, whole: bytes, last: bytes) -> bytes:
    """Fingerprint of a run of ``turns`` turns without its last turn."""
    return ((_number(whole) - pow(BASE, turns - 1, PRIME) * _number(last)) % PRIME).to_bytes(WIDTH, "big")


def _each(compute: Callable) -> Callable[..., Column]:
    @F.pandas_udf("binary")
    def run(*columns: pd.Series) -> pd.Series:
        return pd.Series([compute(*row) for row in zip(*columns)], dtype=object)
    return run


def _running(rows: DataFrame, group: list[str], order: list, turns: str, hashes: str) -> DataFrame:
    """Add ``n`` and ``run``: turns and fingerprint from the group's start to each row, in order.

    A task passes over its sorted rows once and holds only the current batch.
    """
    names, size = rows.columns, len(group)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, n, value, power = None, 0, 0, 1
        for batch in batches:
            ns, runs = [], []
            keys = zip(*(batch.column(c).to_pylist() for c in group))
            for key, more, part in zip(keys, batch.column(turns).to_pylist(), batch.column(hashes).to_pylist()):
                if key != current:
                    current, n, value, power = key, 0, 0, 1
                value = (value + power * _number(part)) % PRIME
                n, power = n + more, power * (BASE if more == 1 else pow(BASE, more, PRIME)) % PRIME
                ns.append(n)
                runs.append(value.to_bytes(WIDTH, "big"))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ns, pa.int64()), pa.array(runs, pa.binary())],
                                             [*names, "n", "run"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return (rows.repartition(*group).sortWithinPartitions(*group, *order)
            .mapInArrow(run, f"{fields}, n long, run binary"))


def turn_prefixes(turns: DataFrame, salt: int = 0) -> DataFrame:
    """Prefixes of stored conversations: conv_id, depth (from 1), run, last, bytes.

    ``run`` is the fingerprint of the first ``depth`` turns, ``last`` the digest of the
    last one's role and text and ``bytes`` its text's size in UTF-8.
    """
    role, text = (F.coalesce(column(c), F.lit("")) for c in ("role", "text"))
    marked = F.concat_ws(" ", F.lit(salt), F.octet_length(role), role, text)
    rows = turns.where(column("conv_id").isNotNull()).select(
        "conv_id", "turn", F.floor(column("turn") / SPAN).alias("span"), role.alias("role"),
        F.left(text, F.lit(40)).alias("start"), F.unhex(F.left(F.sha2(marked, 256), F.lit(32))).alias("last"),
        F.octet_length(text).cast("long").alias("bytes"), F.lit(1).alias("one"))
    local = stored(_running(rows, ["conv_id", "span"], [F.asc_nulls_first("turn"), "role", "start", "last"], "one", "last")
                   .select("conv_id", "span", "n", "run", "last", "bytes"))
    spans = local.groupBy("conv_id", "span").agg(F.max("n").alias("turns"), F.max_by("run", "n").alias("hash"))
    earlier = _running(spans, ["conv_id"], [F.asc_nulls_first("span")], "turns", "hash").select(
        "conv_id", F.col("span").alias("_span"), (F.col("n") - F.col("turns")).alias("_turns"),
        _each(lambda n, whole, more, part: without_last_run(n - more, whole, part))("n", "run", "turns", "hash")
        .alias("_run"))
    both = local.withColumnRenamed("conv_id", "_id").join(
        earlier, (F.col("_id") == F.col("conv_id")) & F.col("span").eqNullSafe(F.col("_span")))
    return both.select("conv_id", (F.col("_turns") + F.col("n")).alias("depth"),
                       _each(joined)("_turns", "_run", "run").alias("run"), "last", "bytes")


def without_last_run(turns: int, whole: bytes, tail: bytes) -> bytes:
    """Fingerprint of the first ``turns`` turns of a run that ends with ``tail``."""
    return ((_number(whole) - pow(BASE, turns, PRIME) * _number(tail)) % PRIME).to_bytes(WIDTH, "big")


def rebuilt_prefixes(prefixes: DataFrame, plan: DataFrame) -> DataFrame:
    """Prefixes of rebuilt conversations, that of no turn (depth 0) included; columns as ``prefixes``.

    ``plan`` (conv_id, base_id, head) has one row per conversation: its first ``head`` turns
    are replaced by the first ``head`` turns of conversation ``base_id``, or by as many as that has.
    """
    plan = plan.select("conv_id", "base_id", "head")
    heads = (plan.join(prefixes.withColumnRenamed("conv_id", "base_id"), "base_id").where("depth <= head")
             .select("conv_id", "depth", "run", "last", "bytes"))
    tops = heads.groupBy("conv_id").agg(F.max("depth").alias("kept"), F.max_by("run", "depth").alias("top"))
    cuts = join_grouped(prefixes, plan, ["conv_id"]).where("depth = head").select("conv_id", F.col("run").alias("cut"))
    seams = (plan.join(tops, "conv_id", "left").join(cuts, "conv_id", "left").select(
        "conv_id", "head", F.coalesce("kept", F.lit(0).cast("long")).alias("kept"),
        F.coalesce("top", F.lit(NONE)).alias("top"), F.coalesce("cut", F.lit(NONE)).alias("cut")))
    own = join_grouped(prefixes, seams, ["conv_id"]).where("depth > head")
    rebuilt = _each(lambda kept, top, head, cut, run: joined(kept, top, without_head(head, cut, run)))
    own = own.select("conv_id", (F.col("depth") - F.col("head") + F.col("kept")).alias("depth"),
                     rebuilt("kept", "top", "head", "cut", "run").alias("run"), "last", "bytes")
    roots = plan.select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(NONE).alias("run"),
                        F.lit(b"").alias("last"), F.lit(0).cast("long").alias("bytes"))
    return roots.unionByName(heads).unionByName(own)


def _end_digests(paths: DataFrame) -> DataFrame:
    """(depth, run, ends): SHA-256 of the ids of conversations that end in a node, ascending, comma-joined.

    Such a digest can't be combined from parts, so a node's ids stream through one task in order.
    """
    ends = paths.groupBy("conv_id").agg(F.max(F.struct("depth", "run")).alias("end")).select("end.*", "conv_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            rows = []
            for depth, key, conv in zip(*(batch.column(c).to_pylist() for c in ("depth", "run", "conv_id"))):
                if (depth, key) != node:
                    if node:
                        rows.append((*node, digest.hexdigest()))
                    node, digest = (depth, key), hashlib.sha256()
                else:
                    digest.update(b",")
                digest.update(str(conv).encode())
            yield _end_rows(rows)
        if node:
            yield _end_rows([(*node, digest.hexdigest())])

    return (ends.repartition("depth", "run").sortWithinPartitions("depth", "run", "conv_id")
            .mapInArrow(run, "depth long, run binary, ends string"))


def _end_rows(rows: list[tuple]) -> pa.RecordBatch:
    depth, run, ends = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(depth, pa.int64()), pa.array(run, pa.binary()),
                                       pa.array(ends, pa.string())], ["depth", "run", "ends"])


def _below(rows: DataFrame, values: list[str]) -> DataFrame:
    """Replace each value by its sum over this and all deeper rows of the conversation, span by span."""
    rows = rows.withColumn("span", F.floor(F.col("depth") / SPAN))
    deeper = Window.partitionBy("conv_id").orderBy(F.desc("span")).rowsBetween(Window.unboundedPreceding, -1)
    here = Window.partitionBy("conv_id", "span").orderBy(F.desc("depth"))
    spans = rows.groupBy("conv_id", "span").agg(*(F.sum(v).alias(v) for v in values)).select(
        "conv_id", "span", *(F.coalesce(F.sum(v).over(deeper), F.lit(0)).alias(f"_{v}") for v in values))
    sums = rows.select("conv_id", "span", "depth", "run", *(F.sum(v).over(here).alias(v) for v in values))
    return sums.join(spans, ["conv_id", "span"]).select(
        "conv_id", "depth", "run", *((F.col(v) + F.col(f"_{v}")).alias(v) for v in values))


def prefix_trie(turns: DataFrame, plan: DataFrame | None = None) -> DataFrame:
    """One row per distinct conversation prefix, the empty one (the root) included.

    ``turns`` holds conv_id, turn, role and text; ``plan`` (see :func:`rebuilt_prefixes`) rebuilds
    the conversations first.  Columns: conv_id, the smallest id with the prefix; depth, its turns;
    parent_conv_id, that id of the prefix one turn shorter (null for the root); n_convs with the prefix;
    n_children one turn longer; n_leaves, prefixes below it, or itself, that nothing continues;
    saved_bytes, text bytes that sharing saves below and in it; ends_sha256, the ids that end there.

    Turns are in order of turn, null first; equal turn numbers go by role and text.  Null roles
    and texts are empty; repeated rows are turns of their own.  Rows with a null conv_id take
    no part.  An empty table has no rows.
    """
    if plan is None:
        plan = turns.select("conv_id", F.col("conv_id").alias("base_id"), F.lit(0).alias("head"))
    plan = plan.where("conv_id IS NOT NULL").distinct()
    node = ["depth", "run"]
    for salt in count():
        paths = stored(rebuilt_prefixes(stored(turn_prefixes(turns, salt)), plan))
        nodes = stored(paths.groupBy(*node).agg(
            F.min("conv_id").alias("first_id"), F.count("*").alias("n_convs"), F.max("bytes").alias("bytes"),
            F.min("last").alias("last"), F.max("last").alias("other")))
        if nodes.where("last != other").isEmpty():
            break

    nodes = nodes.drop("other")
    up = nodes.where("depth > 0").withColumn("up", _each(without_last)("depth", "run", "last"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("run").alias("up"),
                           F.col("first_id").alias("parent_conv_id"))
    linked = join_grouped(up, parents, ["depth", "up"]).select(*node, "parent_conv_id")
    children = up.groupBy((F.col("depth") - 1).alias("depth"), F.col("up").alias("run")).agg(
        F.count("*").alias("n_children"))
    nodes = stored(nodes.drop("last").join(linked, node, "left").join(children, node, "left")
                   .withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long"))))

    # Each node counts in the paths of its first conversation only, so once in every node above it.
    owned = nodes.select(F.col("first_id").alias("conv_id"), "depth", (F.col("n_children") == 0).cast("long").alias("leaves"),
                         ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"))
    sums = _below(paths.select("conv_id", *node).join(owned, ["conv_id", "depth"], "left").fillna(0, ["leaves", "saved"]),
                  ["leaves", "saved"]).groupBy(*node).agg(F.sum("leaves").alias("n_leaves"),
                                                          F.sum("saved").alias("saved_bytes"))
    ends = F.coalesce("ends", F.lit(hashlib.sha256(b"").hexdigest()))
    return nodes.join(sums, node).join(_end_digests(paths), node, "left").select(
        F.col("first_id").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        "saved_bytes", ends.alias("ends_sha256"))
