"""Whole texts as bytes: word boundaries, 64-bit span hashes and Arrow mapping.

Words are found and hashed on the UTF-8 bytes of many texts at once.  Word and
separator classes are byte classes; bytes of multi-byte characters are never
separators, so characters outside ASCII always belong to words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SLICE_BYTES, SLICE_TEXTS = 1 << 20, 1 << 15
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
#: Spans from this many bytes on are hashed by a digest.
LONG_SPAN = 512

BYTES = np.arange(256)
LOWER = np.where((BYTES >= 65) & (BYTES <= 90), BYTES + 32, BYTES).astype(np.uint8)
BLANK = (BYTES == 0x20) | ((BYTES >= 0x09) & (BYTES <= 0x0D))
LETTER_OR_DIGIT = ((BYTES >= 0x80) | ((BYTES >= 0x30) & (BYTES <= 0x39))
                   | ((BYTES >= 0x41) & (BYTES <= 0x5A)) | ((BYTES >= 0x61) & (BYTES <= 0x7A)))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (a bijection), so that all bits of the result are usable."""
    values = values.astype(np.uint64, copy=True)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def joined_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All values of a large binary or string array as one byte array, and the bounds of each."""
    _, offsets, data = values.buffers()
    if data is None or not len(values):
        return np.zeros(0, np.uint8), np.zeros(len(values) + 1, np.int64)
    bounds = np.frombuffer(offsets, np.int64)[values.offset:values.offset + len(values) + 1]
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array, and the bounds of each; null counts as empty."""
    return joined_bytes(pc.fill_null(texts.cast(pa.large_string()), ""))


def runs(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each run of true bytes, and the runs' bounds per text."""
    size = len(inside)
    before, after = np.zeros(size, bool), np.zeros(size, bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    before[bounds[:-1][bounds[:-1] < size]] = False
    after[bounds[1:][bounds[1:] > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, bounds)


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    factors = np.full(size, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


def sequence_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, lane: int = 0) -> np.ndarray:
    """64-bit hash of each subsequence [start, end) of 64-bit values, wherever it stands."""
    base = BASES[lane]
    size = 1 << max(20, int(len(values)).bit_length())
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(base, size)[:len(values)], out=sums[1:])
    shift_back = _powers(pow(base, -1, 1 << 64), size)
    return mix((sums[ends] - sums[starts]) * shift_back[starts])


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lane: int = 0) -> np.ndarray:
    """64-bit hash of each byte span; two lanes together give 128 bits."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASES[lane]))
    hashes = sequence_hashes(values[data], starts, ends, lane)
    # Sums modulo 2^64 can't tell some regular spans of 1,024 bytes apart, whatever the base.
    for span in np.flatnonzero(ends - starts >= LONG_SPAN):
        digest = blake2b(data[starts[span]:ends[span]], digest_size=8, salt=bytes([lane]))
        hashes[span] = int.from_bytes(digest.digest(), "little")
    return hashes


def word_hashes(texts: pa.Array, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of the texts, A-Z lower-cased, and the words' bounds per text."""
    data, bounds = text_bytes(texts)
    data = LOWER[data]
    starts, ends, firsts = runs(word[data], bounds)
    return span_hashes(data, starts, ends), firsts


def ranges(starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The integers of all ranges [start, start + length), and which range each is of."""
    owner = np.repeat(np.arange(len(starts)), lengths)
    return np.arange(len(owner)) + np.repeat(starts - (np.cumsum(lengths) - lengths), lengths), owner


def slices(batch: pa.RecordBatch, text: str) -> Iterator[pa.RecordBatch]:
    """Cut a batch into parts of about ``SLICE_BYTES`` of text, or one longer text, and few enough texts."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(sizes.astype(np.int64)) // SLICE_BYTES
    row = np.arange(1, len(sizes))
    cuts = [0, *(np.flatnonzero((np.diff(group) > 0) | (row % SLICE_TEXTS == 0)) + 1), len(sizes)]
    for start, end in zip(cuts, cuts[1:]):
        yield batch.slice(start, end - start)


def column(name: str):
    """Column by its literal name, dots included."""
    return F.col("`" + name.replace("`", "``") + "`")


def join_grouped(rows: DataFrame, groups: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join with a table grouped by ``keys`` that can split a key with very many rows.

    A grouped table is already dealt by its keys, and then adaptive execution
    can't split the join.  One more key, a hash of the others, has it dealt anew.
    """
    mark = F.xxhash64(*keys)
    return rows.withColumn("_mark", mark).join(groups.withColumn("_mark", mark), [*keys, "_mark"], how).drop("_mark")


def with_text_column(docs: DataFrame, text: str, name: str, kind: T.DataType,
                     compute: Callable[[pa.Array], pa.Array], keep_text: bool = True) -> DataFrame:
    """Add column ``name``, computed from whole texts in parts of bounded size.

    A column that already has this name is replaced.  Rows keep their partition
    and all other columns.
    """
    kept = [c for c in docs.columns if c != name and (keep_text or c != text)]
    read = kept if text in kept else [*kept, text]
    schema = T.StructType([*(docs.schema[c] for c in kept), T.StructField(name, kind)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in kept), compute(part.column(text))], [*kept, name])

    return docs.select(*(column(c) for c in read)).mapInArrow(run, schema)
