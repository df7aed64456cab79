"""Benchmark decontamination with a positional inverted index.

Every part of the corpus is indexed as postings: for each word of the test
items, the positions where it occurs.  A test window starts from the postings of
its rarest word; the lists of its other words, shifted by their offset, are
intersected with it.  The corpus is neither shuffled nor joined: each task
indexes its own documents and looks up the whole test set, which comes in blocks
of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kibitz.llm.texts import LETTER_OR_DIGIT, column, ranges, with_text_column, word_hashes

WINDOW = 10
BLOCK_CHARS = 32 << 20
MATCHES = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("spans", T.ArrayType(T.StructType([
        T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))),
    T.StructField("items", T.ArrayType(T.StringType())),
    T.StructField("near_items", T.ArrayType(T.StringType())),
])


class Phrases:
    """Windows of one block of test items, as codes into the block's sorted vocabulary."""

    def __init__(self, ids: list[str], texts: list[str | None], window: int):
        hashes, firsts = word_hashes(pa.array(texts, pa.string()), LETTER_OR_DIGIT)
        self.ids = np.array(ids, object)
        self.vocabulary, codes = np.unique(hashes, return_inverse=True)
        by_length: dict[int, tuple[list, list]] = {}
        for item, (start, end) in enumerate(zip(firsts, firsts[1:])):
            length = min(window, end - start)
            if length:
                views = np.lib.stride_tricks.sliding_window_view(codes[start:end], length)
                found = by_length.setdefault(length, ([], []))
                found[0].append(views)
                found[1].append(np.full(len(views), item))
        self.windows = [(np.concatenate(w), np.concatenate(i)) for w, i in by_length.values()]

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """Vocabulary code of each word, -1 for words that no test item has."""
        if not len(self.vocabulary):
            return np.full(len(hashes), -1)
        codes = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[codes] == hashes, codes, -1)


def phrase_matches(phrases: Phrases, codes: np.ndarray, firsts: np.ndarray, near: int):
    """Yield (exact, item, text, start, length) arrays of the matches in an indexed part."""
    order = np.argsort(codes, kind="stable")
    heads = np.searchsorted(codes[order], np.arange(len(phrases.vocabulary) + 1))
    counts = np.diff(heads)
    for windows, items in phrases.windows:
        length = windows.shape[1]
        present = np.flatnonzero((counts[windows] > 0).all(axis=1))
        for some in np.array_split(present, max(1, len(present) // 4096)):
            terms = windows[some]
            rarest = np.argsort(counts[terms], axis=1, kind="stable")
            first = terms[np.arange(len(some)), rarest[:, 0]] if len(some) else np.zeros(0, int)
            where, window = ranges(heads[first], counts[first])
            anchor = order[where]
            text = np.searchsorted(firsts, anchor, side="right") - 1
            start = anchor - rarest[window, 0]
            whole = (start >= firsts[text]) & (start + length <= firsts[text + 1])
            at, of, inside = start[whole], window[whole], text[whole]
            for rank in range(1, length):
                offset = rarest[of, rank]
                same = codes[at + offset] == terms[of, offset]
                at, of, inside = at[same], of[same], inside[same]
            yield True, items[some][of], inside, at, length
            if near > length:
                hit = [_all_near(codes[max(firsts[t], a - near + 1):min(firsts[t + 1], a + near)], terms[w], near)
                       for a, w, t in zip(anchor, window, text)]
                yield False, items[some][window[hit]], text[hit], anchor[hit], length


def _all_near(codes: np.ndarray, terms: np.ndarray, near: int) -> bool:
    """Whether some ``near`` consecutive words hold all terms, in any order, as often as the window does."""
    wanted, needed = np.unique(terms, return_counts=True)
    sums = np.zeros((len(codes) + 1, len(wanted)), int)
    np.cumsum(codes[:, None] == wanted, axis=0, out=sums[1:])
    return bool((sums[min(near, len(codes)):] - sums[:max(1, len(codes) + 1 - near)] >= needed).all(axis=1).any())


def _matcher(block, near: int) -> Callable[[pa.Array], pa.Array]:
    def match(texts: pa.Array) -> pa.Array:
        phrases = block.value
        hashes, firsts = word_hashes(texts, LETTER_OR_DIGIT)
        found = [{"n_words": int(n), "spans": [], "items": [], "near_items": []} for n in np.diff(firsts)]
        covered = np.zeros(len(hashes) + 1, np.int64)
        pairs: dict[bool, set] = {True: set(), False: set()}
        for exact, items, inside, at, length in phrase_matches(phrases, phrases.lookup(hashes), firsts, near):
            pairs[exact].update(np.unique(inside * len(phrases.ids) + items).tolist())
            if exact:
                np.add.at(covered, at, 1)
                np.add.at(covered, at + length, -1)
        hit = (np.cumsum(covered[:-1]) > 0).astype(int)
        for text in np.unique(np.array([p // len(phrases.ids) for p in pairs[True]], int)):
            start, end = firsts[text], firsts[text + 1]
            marks = np.diff(np.concatenate([[0], hit[start:end], [0]]))
            found[text]["spans"] = [{"start": int(s), "end": int(e)} for s, e in zip(
                np.flatnonzero(marks > 0), np.flatnonzero(marks < 0))]
        for exact, name in ((True, "items"), (False, "near_items")):
            for pair in pairs[exact]:
                text, item = divmod(pair, len(phrases.ids))
                found[text][name].append(phrases.ids[item])
        return pa.array(found, MATCH_ARROW)
    return match


MATCH_ARROW = pa.struct([
    ("n_words", pa.int64()), ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
    ("items", pa.list_(pa.string())), ("near_items", pa.list_(pa.string()))])


def find_test_items(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
                    item_text: str = "text", window: int = WINDOW, near: int = 0,
                    block_chars: int = BLOCK_CHARS, keep_text: bool = True) -> DataFrame:
    """Add struct ``matches``: n_words, spans, items and near_items of every document.

    A window is ``window`` consecutive words of an item, or all of a shorter
    item.  ``items`` are the ids (as text) of the items with a window that occurs
    word for word; ``spans`` are the word ranges [start, end) inside such
    occurrences, merged.  With ``near`` above the window's length, ``near_items``
    also lists items with a window whose words all lie within ``near``
    consecutive words, in any order.

    Words are runs of letters, digits and characters outside ASCII, A-Z
    lower-cased.  Null or empty texts have no words and no matches, and so have
    items without words.  Items with equal ids count as one; items with a null
    id are left out.  All rows and other columns stay; a column ``matches`` is replaced.

    The test set is shipped in blocks of about ``block_chars`` characters (one
    longer item makes a block of its own size), each matched in one more pass.
    """
    spark = docs.sparkSession
    tests = items.select(column(item_id).cast("string").alias("id"), column(item_text).alias("text")).where(
        "id is not null and text is not null")
    chars = tests.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, -(-chars // block_chars))
    result = docs.drop("matches")
    for number in range(blocks):
        rows = tests.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == number).collect()
        block = spark.sparkContext.broadcast(Phrases([r.id for r in rows], [r.text for r in rows], window))
        last = number == blocks - 1
        result = with_text_column(result, text, f"_matches_{number}", MATCHES, _matcher(block, near),
                                  keep_text=keep_text or not last)
    parts = [f"_matches_{number}" for number in range(blocks)]
    merged = {name: F.array_distinct(F.flatten(F.array(*(F.col(f"{p}.{name}") for p in parts))))
              for name in ("spans", "items", "near_items")}
    return result.withColumn("matches", F.struct(
        F.col(f"{parts[0]}.n_words").alias("n_words"),
        (merged["spans"] if blocks == 1 else merged_spans(merged["spans"])).alias("spans"),
        merged["items"].alias("items"), merged["near_items"].alias("near_items"))).drop(*parts)


def merged_spans(spans):
    """Union of word ranges: sorted, with touching and overlapping ones joined."""
    return F.aggregate(
        F.array_sort(spans), F.array().cast("array<struct<start:int,end:int>>"),
        lambda done, span: F.when(
            (F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end"] >= span["start"]),
            F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(F.struct(
                F.try_element_at(done, F.lit(-1))["start"].alias("start"),
                F.greatest(F.try_element_at(done, F.lit(-1))["end"], span["end"]).alias("end")))))
        .otherwise(F.concat(done, F.array(span))))


def hit_words(spans):
    """Number of words inside the spans."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])


def without_test_items(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """The documents in which no window of a test item occurs."""
    return find_test_items(docs, items, **options).where(F.size("matches.items") == 0).drop("matches")
