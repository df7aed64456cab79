"""Near-duplicate documents by SuperMinHash signatures and exact confirmation.

1. Every document becomes its set of word shingles.  Documents with equal sets
   are one text from here on.
2. SuperMinHash signs each set: an element gives every slot of the signature one
   value, whole part from a permutation of the slots, so values are spread more
   evenly than independent hashes.  Slots are filled turn by turn, and a set is
   done as soon as all its slots are (later turns give larger values).
3. Texts that agree in a band of the signature are compared by signature, and
   those that may be similar enough are joined into families by union-find.
4. Within a family full shingle sets are compared; confirmed links give the groups.

Steps 3 and 4 search a component outwards from one text, comparing only with
texts not yet reached, and emit one link per reached text, never all pairs.
Large buckets and families are cut into blocks, and every two blocks meet in a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kibitz.llm.components import components
from kibitz.llm.storage import stored
from kibitz.llm.texts import (BASES, BLANK, column, join_grouped, joined_bytes, mix, ranges, sequence_hashes, slices,
                              word_hashes)

SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 80
SLOTS, BAND_SLOTS = 128, 4
#: Standard errors of a signature's estimate that a true link may lie below the threshold.
MARGIN = 6.0
BUCKET_BLOCK = 4096
FAMILY_BLOCK_SHINGLES = 2_000_000
FILTER_BITS = 1 << 26


def shingle_sets(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, one after another, and their bounds.

    A text of fewer words than ``length`` has one shingle of all its words.
    """
    words, firsts = word_hashes(texts, ~BLANK)
    counts = np.diff(firsts)
    shingles = np.where(counts > 0, np.maximum(counts - length + 1, 1), 0)
    owner = np.repeat(np.arange(len(counts)), shingles)
    starts = np.arange(len(owner)) + np.repeat(firsts[:-1] - (np.cumsum(shingles) - shingles), shingles)
    hashes = sequence_hashes(words, starts, np.minimum(starts + length, firsts[owner + 1]))
    # Text number and 48 bits of the hash in one integer: one plain sort finds the distinct shingles.
    keys = np.sort((owner.astype(np.uint64) << np.uint64(48)) | (hashes >> np.uint64(16)))
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)]]
    bounds = np.searchsorted(keys, np.arange(len(counts) + 1, dtype=np.uint64) << np.uint64(48))
    return mix(keys & np.uint64((1 << 48) - 1)), bounds


def super_min_hash(hashes: np.ndarray, bounds: np.ndarray, slots: int = SLOTS) -> np.ndarray:
    """Signature (texts x slots) of each set; empty sets keep the largest value everywhere.

    In turn j an element puts ``j + r`` (r random in [0, 1)) into the slot that its
    own permutation has at j; each slot keeps its smallest value.
    """
    count = len(bounds) - 1
    signature = np.full(count * slots, np.iinfo(np.uint64).max, np.uint64)
    owner = np.repeat(np.arange(count), np.diff(bounds))
    step, offset = (hashes >> np.uint64(8)) | np.uint64(1), hashes >> np.uint64(32)
    bits = np.uint64(64 - int(slots).bit_length())
    for turn in range(slots):
        slot = ((offset + step * np.uint64(turn)) & np.uint64(slots - 1)).astype(np.int64)
        # The hashes are mixed already: another odd factor per turn gives new fractions.
        fraction = hashes * np.uint64((2 * turn + 1) * BASES[0] % 2 ** 64 | 1)
        np.minimum.at(signature, owner * slots + slot, (np.uint64(turn) << bits) | (fraction >> (np.uint64(64) - bits)))
        if turn & (turn + 1) and turn % 8 != 7:
            continue  # a turn too many changes nothing
        keep = (signature.reshape(count, slots) == np.iinfo(np.uint64).max).any(axis=1)[owner]
        if not keep.any():
            break
        if not keep.all():
            owner, hashes, step, offset = owner[keep], hashes[keep], step[keep], offset[keep]
    return signature.reshape(count, slots)


def _sign(doc_id: str, text: str, length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                hashes, bounds = shingle_sets(part.column(text), length)
                sums = []
                for lane in (1, 2):
                    total = np.zeros(len(hashes) + 1, np.uint64)
                    np.cumsum(mix(hashes + np.uint64(lane)), out=total[1:])
                    sums.append((total[bounds[1:]] - total[bounds[:-1]]).view(np.int64))
                signature = super_min_hash(hashes, bounds)
                short = (mix(signature) >> np.uint64(48)).astype(np.uint16)
                yield pa.RecordBatch.from_arrays([
                    part.column(doc_id), pa.array(np.diff(bounds).astype(np.int64)), pa.array(sums[0]),
                    pa.array(sums[1]), pa.array([row.tobytes() for row in short], pa.binary())],
                    ["doc_id", "n_shingles", "set_1", "set_2", "signature"])
    return run


def reached(size: int, similar) -> Iterator[tuple[int, int]]:
    """Links of a spanning forest; ``similar(i, others)`` tells which others are linked with i."""
    left = np.arange(size)
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            node = queue.pop()
            linked = similar(node, left)
            for other in left[linked]:
                yield node, other
            queue.extend(left[linked])
            left = left[~linked]


def _linked(ids: pa.ChunkedArray, pairs: Iterator[tuple[int, int]]) -> pa.Table:
    ends = np.array(list(pairs), np.int64).reshape(-1, 2)
    return pa.table({"a": ids.take(pa.array(ends[:, 0])), "b": ids.take(pa.array(ends[:, 1]))})


def _column_bytes(rows: pa.Table, name: str) -> np.ndarray:
    return joined_bytes(rows[name].cast(pa.large_binary()).combine_chunks())[0]


def _bucket_links(least_agreement: int):
    def link(rows: pa.Table) -> pa.Table:
        signatures = _column_bytes(rows, "signature").view(np.uint16).reshape(-1, SLOTS)
        return _linked(rows["doc_id"], reached(len(rows), lambda i, others: (
            signatures[others] == signatures[i]).sum(axis=1) >= least_agreement))
    return link


def _confirmed_links(percent: int):
    def link(rows: pa.Table) -> pa.Table:
        sizes = rows["n_shingles"].to_numpy()
        _, codes = np.unique(_column_bytes(rows, "shingles").view(np.int64), return_inverse=True)
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        order = np.argsort(codes, kind="stable")
        owner = np.repeat(np.arange(len(rows)), sizes)[order]
        counts = np.bincount(codes)
        heads = np.cumsum(counts) - counts

        def similar(i: int, others: np.ndarray) -> np.ndarray:
            own = codes[bounds[i]:bounds[i + 1]]
            postings, _ = ranges(heads[own], counts[own])
            common = np.bincount(owner[postings], minlength=len(rows))[others]
            return 100 * common >= percent * (sizes[i] + sizes[others] - common)

        return _linked(rows["doc_id"], reached(len(rows), similar))
    return link


def in_blocks(rows: DataFrame, blocks: Column) -> DataFrame:
    """Copy rows so that every two documents of a group of ``blocks`` blocks meet in one (block_1, block_2)."""
    own, other = F.col("_own"), F.col("_other")
    return (rows.withColumn("_own", F.pmod(F.xxhash64("doc_id"), blocks))
            .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
            # Where two different blocks meet, the documents of each are compared among themselves too.
            .where((blocks == 1) | (other != own))
            .select(*(F.col(c) for c in rows.columns), F.least(own, other).alias("block_1"),
                    F.greatest(own, other).alias("block_2")))


def rows_with_ids(rows: DataFrame, row_id: str, wanted: DataFrame) -> DataFrame:
    """Rows whose id is probably in ``wanted`` (doc_id), so that a join need not move the others.

    A bitmap of hashed ids decides.  Its size is fixed (``FILTER_BITS``, 8 MB), so
    it can be broadcast whatever the size of ``wanted``; a fuller bitmap only lets
    more rows through, and never loses one.
    """
    def place(value: Column) -> Column:
        return F.pmod(F.xxhash64(value), F.lit(FILTER_BITS)) + 1

    bitmaps = (wanted.groupBy(F.bitmap_bucket_number(place(F.col("doc_id"))).alias("_bucket"))
               .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place(F.col("doc_id")))).alias("_bits")))
    bit = F.bitmap_bit_position(place(column(row_id)))
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return (rows.join(F.broadcast(bitmaps), F.bitmap_bucket_number(place(column(row_id))) == F.col("_bucket"))
            .where(F.getbit(byte, (bit % 8).cast("int")) == 1).drop("_bucket", "_bits"))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    shingle_words: int = SHINGLE_WORDS, percent: int = THRESHOLD_PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document.

    Documents are linked if the intersection of their shingle sets is at least
    ``percent`` hundredths of the union.  ``component_id`` is the smallest id
    reachable over links, the document's own included.  Words are runs of
    characters other than blanks, A-Z lower-cased.  Null texts and texts without
    words have no shingles and no links.  Rows with equal ids are linked through
    their id; rows with a null id are left out.

    Two texts at the threshold share no band with a probability below 1 in 10
    million, and fall below the signature filter with one no larger than that;
    what passes both without being similar enough is rejected by the full sets.
    """
    kind = docs.schema[doc_id].dataType.simpleString()
    source = docs.select(column(doc_id), column(text)).where(column(doc_id).isNotNull())
    signed = stored(source.mapInArrow(
        _sign(doc_id, text, shingle_words),
        f"doc_id {kind}, n_shingles long, set_1 long, set_2 long, signature binary"))
    sets = ["n_shingles", "set_1", "set_2"]
    texts = (signed.where("n_shingles > 0").groupBy(*sets)
             .agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")))
    equal = (join_grouped(signed, texts.where("first_id < last_id"), sets)
             .where("doc_id > first_id").select(F.col("doc_id").alias("a"), F.col("first_id").alias("b")))

    one_each = stored(join_grouped(signed, texts, sets).where("doc_id = first_id").select("doc_id", "n_shingles", "signature"))
    bands = F.explode(F.sequence(F.lit(0), F.lit(SLOTS // BAND_SLOTS - 1)))
    members = (one_each.select("doc_id", "signature", bands.alias("band")).select(
        "doc_id", "band", F.substring("signature", F.col("band") * 2 * BAND_SLOTS + 1, F.lit(2 * BAND_SLOTS)).alias("key")))
    # Similar texts meet in many bands; of the buckets that hold the same texts one is enough.
    buckets = (members.groupBy("band", "key")
               .agg(F.count("*").alias("size"), *(F.bit_xor(F.xxhash64(F.lit(lane), "doc_id")).alias(f"held_{lane}")
                                                  for lane in (1, 2))).where("size > 1")
               .groupBy("size", "held_1", "held_2").agg(F.min(F.struct("band", "key")).alias("one"))
               .select("one.*", "size"))
    close = (join_grouped(members, buckets, ["band", "key"])
             .join(one_each.select("doc_id", "signature"), "doc_id"))
    share = percent / 100
    least = int(SLOTS * (share - MARGIN * (share * (1 - share) / SLOTS) ** 0.5))
    blocks = F.ceil(F.col("size") / BUCKET_BLOCK)
    candidates = (in_blocks(close, blocks).groupBy("band", "key", "block_1", "block_2")
                  .applyInArrow(_bucket_links(least), f"a {kind}, b {kind}"))
    families = stored(components(candidates).select(F.col("node").alias("doc_id"), F.col("component").alias("family")))

    def add_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                hashes, bounds = shingle_sets(part.column(text), shingle_words)
                yield pa.RecordBatch.from_arrays([
                    part.column("family"), part.column("total"), part.column(doc_id), pa.array(np.diff(bounds).astype(np.int64)),
                    pa.array([hashes[s:e].tobytes() for s, e in zip(bounds, bounds[1:])], pa.binary())],
                    ["family", "total", "doc_id", "n_shingles", "shingles"])

    totals = (families.join(one_each.select("doc_id", "n_shingles"), "doc_id")
              .groupBy("family").agg(F.sum("n_shingles").alias("total")))
    known = families.join(totals, "family").withColumnRenamed("doc_id", "_id")
    members = (rows_with_ids(source, doc_id, families).join(known, column(doc_id) == F.col("_id"))
               .select("family", "total", column(doc_id), column(text))
               .mapInArrow(add_sets, f"family {kind}, total long, doc_id {kind}, n_shingles long, shingles binary"))
    links = (in_blocks(members, F.ceil(F.col("total") / FAMILY_BLOCK_SHINGLES))
             .groupBy("family", "block_1", "block_2")
             .applyInArrow(_confirmed_links(percent), f"a {kind}, b {kind}"))
    groups = components(links.unionByName(equal)).select(F.col("node").alias("doc_id"), "component")
    return (signed.select("doc_id", "n_shingles").join(groups, "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """One document of each group of near-duplicates, that with the smallest id; same columns.

    Rows with a null id stay; of rows that share an id all stay or go together.
    """
    dropped = (near_duplicates(docs, doc_id, text, **options).where("doc_id > component_id")
               .select(F.col("doc_id").alias("_id")).distinct())
    return docs.join(dropped, column(doc_id) == F.col("_id"), "left_anti")
