"""Passage deduplication: word runs that occur earlier are found exactly and cut out.

A passage is repeated if every ``min_words`` consecutive words of it (a window)
occur earlier.  Hashing each window would make more rows than there are words, so
windows are first taken together in stretches: neighbouring windows that share
their smallest hash of a shorter phrase, the anchor.  Equal windows have equal
anchors.  A stretch that occurs earlier as a whole is settled by one hash; only
stretches whose anchor also stands in different surroundings are compared window
by window.  Words are separated by blanks, with A-Z lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kibitz.llm.storage import stored
from kibitz.llm.texts import (BLANK, LOWER, column, join_grouped, ranges, runs, sequence_hashes, slices, span_hashes,
                              text_bytes)

MIN_WORDS = 50


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Index of the first smallest value among each ``width`` consecutive ones."""
    def better(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.where(values[right] < values[left], right, left)

    best, size = np.arange(len(values)), 1
    while 2 * size <= width:
        best, size = better(best[:-size], best[size:]), 2 * size
    rest = width - size
    return better(best[:-rest], best[rest:]) if rest else best


def _words(texts: pa.Array):
    """Hashes of all words in two lanes, their character offsets in their text, and the words' bounds per text."""
    data, bounds = text_bytes(texts)
    starts, ends, firsts = runs(~BLANK[data], bounds)
    lowered = LOWER[data]
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    base = np.repeat(characters[bounds[:-1]], np.diff(firsts))
    hashes = [span_hashes(lowered, starts, ends, lane) for lane in (0, 1)]
    return hashes, (characters[starts] - base).astype(np.int32), (characters[ends] - base).astype(np.int32), firsts


def _stretches(min_words: int):
    phrase = (min_words + 1) // 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, starts, ends, firsts = _words(part.column("text"))
                window, owner = ranges(firsts[:-1], np.maximum(np.diff(firsts) - min_words + 1, 0))
                if not len(window):
                    continue
                begin = np.arange(len(starts) - phrase + 1)
                phrases = sequence_hashes(hashes[0], begin, begin + phrase)
                anchor = _smallest(phrases, min_words - phrase + 1)[window]
                opens = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
                first, count = window[opens], np.diff(np.append(opens, len(window)))
                final, owner = first + count + min_words - 1, owner[opens]
                yield pa.RecordBatch.from_arrays([
                    *(part.column(c).take(pa.array(owner)) for c in ("doc_id", "body")),
                    pa.array((first - firsts[owner]).astype(np.int32)), pa.array(count.astype(np.int32)),
                    pa.array(starts[first]), pa.array(ends[final - 1]),
                    pa.array(phrases[anchor[opens]].view(np.int64)),
                    pa.array(sequence_hashes(hashes[1], first, final, 1).view(np.int64))],
                    ["doc_id", "body", "at", "windows", "start", "end", "key_1", "key_2"])
    return run


def _windows(min_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, starts, ends, firsts = _words(part.column("text"))
                open_ = part.column("open")
                owner = np.repeat(np.arange(part.num_rows), open_.value_lengths().to_numpy())
                at, windows = (open_.flatten().field(n).to_numpy() for n in (0, 1))
                first, stretch = ranges(firsts[owner] + at, windows)
                owner = owner[stretch]
                yield pa.RecordBatch.from_arrays([
                    *(part.column(c).take(pa.array(owner)) for c in ("doc_id", "body")),
                    pa.array((first - firsts[owner]).astype(np.int32)), pa.array(np.ones(len(first), np.int32)),
                    pa.array(starts[first]), pa.array(ends[first + min_words - 1]),
                    *(pa.array(sequence_hashes(hashes[lane], first, first + min_words, lane).view(np.int64))
                      for lane in (0, 1))],
                    ["doc_id", "body", "at", "windows", "start", "end", "key_1", "key_2"])
    return run


def _body(text: str) -> Column:
    """Tells rows with equal ids but different texts apart."""
    return F.xxhash64(column(text))


def repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                      min_words: int = MIN_WORDS) -> DataFrame:
    """Passages that occur earlier too: doc_id, body, start, end, n_words, kept_in.

    Any ``min_words`` consecutive words count as repeated if they also stand in a
    document with a smaller id, or before them in the same text without sharing
    words with them; where sentences or lines begin and end does not matter.
    Overlapping and adjacent repeats form one passage.  ``start`` and ``end`` are
    character offsets in the original text, ``kept_in`` lists the ids of the first
    occurrences, and ``body`` is a hash of the text.  Null ids and null or empty
    texts take no part; rows with equal ids and equal texts count as one document.
    """
    kind = docs.schema[doc_id].dataType.simpleString()
    rows = f"doc_id {kind}, body long, at int, windows int, start int, end int, key_1 long, key_2 long"
    keys = ["key_1", "key_2"]
    source = docs.select(column(doc_id).alias("doc_id"), _body(text).alias("body"), column(text).alias("text")).where(
        "doc_id IS NOT NULL AND text IS NOT NULL")
    place = F.struct("doc_id", "body", "at")
    same = (F.col("doc_id") == F.col("first.doc_id")) & (F.col("body") == F.col("first.body"))
    later = ~same | (F.col("at") >= F.col("first.at") + min_words)

    stretches = source.mapInArrow(_stretches(min_words), rows)
    firsts = stretches.groupBy(*keys).agg(F.min(place).alias("first"), F.count("*").alias("n"))
    varied = (firsts.groupBy("key_1").agg(F.min("key_2").alias("low"), F.max("key_2").alias("high"))
              .where("low < high").select("key_1", F.lit(True).alias("varied")))
    firsts = join_grouped(firsts, varied, ["key_1"], "left").where("n > 1 OR varied")
    found = stored(join_grouped(stretches, firsts, keys).withColumn("later", later).where("later OR varied")
                   .select("doc_id", "body", "at", "windows", "start", "end", F.col("first.doc_id").alias("keeper"),
                           "later"))

    open_ = found.where("NOT later").groupBy("doc_id", "body").agg(
        F.collect_set(F.struct("at", "windows")).alias("open"))
    windows = stored(source.join(open_, ["doc_id", "body"]).mapInArrow(_windows(min_words), rows))
    firsts = windows.groupBy(*keys).agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    single = join_grouped(windows, firsts, keys).where(later)

    columns = ["doc_id", "body", "at", "windows", "start", "end", "keeper"]
    repeated = found.where("later").select(*columns).unionByName(
        single.withColumn("keeper", F.col("first.doc_id")).select(*columns))
    repeated = repeated.withColumn("until", F.col("at") + F.col("windows") + (min_words - 1))
    ordered = Window.partitionBy("doc_id", "body").orderBy("at")
    before = F.max("until").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    return (repeated.withColumn("opens", F.coalesce(F.col("at") > before, F.lit(True)).cast("int"))
            .withColumn("passage", F.sum("opens").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("doc_id", "body", "passage")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"),
                 (F.max("until") - F.min("at")).cast("long").alias("n_words"),
                 F.array_sort(F.collect_set("keeper")).alias("kept_in"))
            .drop("passage"))


def drop_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                           min_words: int = MIN_WORDS) -> DataFrame:
    """Documents with repeated passages cut out of ``text``, and ``removed``: their original offsets.

    Documents without such passages keep their text and have no ``removed``
    ranges (an empty array).  Other columns stay; a column ``removed`` is replaced.
    """
    cuts = (repeated_passages(docs, doc_id, text, min_words)
            .groupBy(F.col("doc_id").alias("_id"), F.col("body").alias("_body"))
            .agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("_cuts")))
    body = column(text)
    keeps = F.transform(F.sequence(F.lit(0), F.size("_cuts")), lambda n: F.substring(
        body,
        F.when(n == 0, 0).otherwise(F.get(F.col("_cuts"), n - 1)["end"]) + 1,
        F.coalesce(F.get(F.col("_cuts"), n)["start"], F.length(body))
        - F.when(n == 0, 0).otherwise(F.get(F.col("_cuts"), n - 1)["end"])))
    empty = F.array().cast("array<struct<start:int,end:int>>")
    others = [c for c in docs.columns if c != "removed"]
    same = (column(doc_id) == F.col("_id")) & (_body(text) == F.col("_body"))
    return docs.join(cuts, same, "left").select(
        *(F.when(F.col("_cuts").isNull(), body).otherwise(F.array_join(keeps, "")).alias(c) if c == text else column(c)
          for c in others),
        F.coalesce("_cuts", empty).alias("removed"))
