"""Toxicity by a string-kernel support vector machine over words.

The kernel counts common subsequences of three characters, which may have gaps;
longer gaps weigh less.  So an insult is still recognised with characters put
between its letters, with other endings, or spelt letter by letter.  A Nyström
map on landmark words turns the kernel into features for a linear support vector
machine.  As the kernel is a sum over subsequences, the fitted machine folds into
one table of weights per subsequence, and scoring needs no landmarks.

Labels are per document: in each training turn the worst word of each document
stands for it (the one that made a toxic document toxic, or the clean word that
is hardest to tell from those).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kibitz.llm.texts import BLANK, column, ranges, runs, sequence_hashes, mix, text_bytes, with_text_column

CODES, START, PIECE, STRIDE, SPAN, DECAY = 64, 63, 16, 10, 5, 0.7
MAX_DOCUMENTS, MAX_CHARS, LANDMARKS, TURNS, CLEAN_WORDS = 4000, 20_000, 200, 6, 5000


def _codes() -> np.ndarray:
    """Character class of each byte: letters 1-26, digits and signs that stand for letters likewise.

    Trailing bytes of longer characters get the classes 27-62; 0 marks what is skipped.
    """
    table = np.zeros(256, np.uint8)
    for letter in range(26):
        table[65 + letter] = table[97 + letter] = letter + 1
    for sign, letter in zip("0134578@$", "oieastbas"):
        table[ord(sign)] = ord(letter) - 96
    table[0x80:0xC0] = np.arange(64) % 36 + 27
    return table


BYTE_CODES = _codes()


def pieces(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words as rows of character codes, the row of each word, and the words' bounds per text.

    Single letters in a row form one word.  Longer words are cut into overlapping pieces.
    """
    data, bounds = text_bytes(texts)
    kept = (BYTE_CODES[data] > 0) | BLANK[data]
    places = np.concatenate([[0], np.cumsum(kept)])
    codes, bounds = BYTE_CODES[data[kept]], places[bounds]
    starts, ends, firsts = runs(codes > 0, bounds)
    if not len(starts):
        return np.zeros((0, PIECE + SPAN), np.uint8), np.zeros(0, np.int64), np.zeros(len(bounds), np.int64)
    single = ends - starts == 1
    joined = np.zeros(len(starts), bool)
    joined[1:] = single[1:] & single[:-1]
    joined[firsts[:-1][firsts[:-1] < len(starts)]] = False
    if joined.any():  # close the gap before each joined letter
        keep = np.ones(len(codes), bool)
        gap, _ = ranges(ends[:-1][joined[1:]], (starts[1:] - ends[:-1])[joined[1:]])
        keep[gap] = False
        places = np.concatenate([[0], np.cumsum(keep)])
        codes, bounds = codes[keep], places[bounds]
        starts, ends, firsts = runs(codes > 0, bounds)
    count = np.maximum(1, -(-(ends - starts - PIECE) // STRIDE) + 1)
    offset, word = ranges(np.zeros(len(starts), np.int64), count)
    begin = starts[word] + offset * STRIDE
    length = np.minimum(ends[word] - begin, PIECE)
    keys = sequence_hashes(mix(codes.astype(np.uint64)), begin, begin + length) ^ (offset == 0).astype(np.uint64)
    _, chosen, inverse = np.unique(keys, return_index=True, return_inverse=True)
    begin, length, offset = begin[chosen], length[chosen], offset[chosen]
    padded = np.concatenate([codes, np.zeros(PIECE, np.uint8)])
    rows = np.zeros((len(chosen), PIECE + 1 + SPAN), np.uint8)
    rows[:, 1:PIECE + 1] = padded[begin[:, None] + np.arange(PIECE)] * (np.arange(PIECE) < length[:, None])
    rows[:, 0] = np.where(offset == 0, START, 0)
    return rows, inverse, np.concatenate([[0], np.cumsum(count)])[firsts]


def subsequences(rows: np.ndarray):
    """(code of the three characters, weight) of every subsequence within a span, for all rows.

    A code with an absent character has no weight in any table.
    """
    wide, width = rows.astype(np.int32), rows.shape[1] - SPAN
    for i in range(1, SPAN):
        pair = (wide[:, :width] * CODES + wide[:, i:i + width]) * CODES
        for j in range(i + 1, SPAN + 1):
            yield pair + wide[:, j:j + width], DECAY ** (j - 1)


def norms(rows: np.ndarray) -> np.ndarray:
    """Length of each row's feature vector if all its subsequences differ; it depends on the word's length."""
    lengths = np.arange(PIECE + 2)
    squares = sum((j - 1) * DECAY ** (2 * j - 2) * np.maximum(0, lengths - j) for j in range(2, SPAN + 1))
    return np.sqrt(squares + 1e-2)[(rows > 0).sum(axis=1)].astype(np.float32)


def weigh(rows: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Sum of the table's weights over each row's subsequences, divided by the row's norm."""
    total = np.zeros(len(rows), np.float32)
    used = PIECE + 1 - (rows[:, PIECE::-1] > 0).argmax(axis=1)
    for low, high in ((0, 6), (6, 9), (9, 12), (12, PIECE + 1)):
        some = np.flatnonzero((used > low) & (used <= high))
        part = rows[some, :high + SPAN]
        for found, weight in subsequences(part):
            total[some] += table[found].sum(axis=1) * np.float32(weight)
    return total / norms(rows)


def fold(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Table of the weighted sum of the rows' normalised feature vectors."""
    table = np.zeros(CODES ** 3)
    share = weights / norms(rows)
    for found, weight in subsequences(rows):
        table += np.bincount(found.ravel(), np.repeat(share * weight, found.shape[1]), CODES ** 3)
    cube = table.reshape(CODES, CODES, CODES)
    cube[0], cube[:, 0], cube[:, :, 0] = 0, 0, 0
    return table.astype(np.float32)


def kernel(rows: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """Kernel values (rows x landmarks): the product of their normalised feature vectors."""
    spots = np.zeros(CODES ** 3, np.int32)
    known = np.unique(np.concatenate([found.ravel() for found, _ in subsequences(landmarks)]))
    known = known[(known // CODES ** 2 > 0) & (known // CODES % CODES > 0) & (known % CODES > 0)]
    spots[known] = np.arange(1, len(known) + 1)

    def vectors(some: np.ndarray) -> np.ndarray:
        flat = np.zeros(len(some) * (len(known) + 1), np.float32)
        for found, weight in subsequences(some):
            places = spots[found] + (np.arange(len(some)) * (len(known) + 1))[:, None]
            np.add.at(flat, places.ravel(), np.float32(weight))
        return flat.reshape(len(some), -1)[:, 1:] / norms(some)[:, None]

    marks = vectors(landmarks).T
    return np.concatenate([vectors(rows[at:at + 500]) @ marks for at in range(0, len(rows), 500)]).astype(float)


def fit_svm(features: np.ndarray, labels: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights, bias last, of a linear machine with squared hinge loss, by Newton steps."""
    x = np.hstack([features, np.ones((len(features), 1))])
    sign = np.where(labels, 1.0, -1.0)
    cost = np.where(labels, 0.5 / max(1, labels.sum()), 0.5 / max(1, (~labels).sum())) * len(labels) * penalty
    weights, ridge = np.zeros(x.shape[1]), np.eye(x.shape[1])
    ridge[-1, -1] = 1e-6
    for _ in range(30):
        inside = sign * (x @ weights) < 1
        near = x[inside] * cost[inside, None]
        new = np.linalg.solve(ridge + near.T @ x[inside], near.T @ sign[inside])
        if np.allclose(new, weights, atol=1e-6):
            break
        weights = new
    return weights


@dataclass
class ToxicityModel:
    """Subsequence weights with a bias, and a logistic curve over a document's two worst words."""

    table: np.ndarray
    bias: float
    curve: np.ndarray

    def worst_words(self, texts: pa.Array) -> np.ndarray:
        """The two largest word margins of each text; -2 stands for a missing word."""
        rows, words, firsts = pieces(texts)
        margins = np.full((len(texts), 2), -2.0)
        values = (weigh(rows, self.table) + self.bias)[words] if len(words) else np.zeros(0)
        filled = np.flatnonzero(np.diff(firsts))
        if len(filled):
            best = np.maximum.reduceat(values, firsts[filled])
            owner = np.repeat(np.arange(len(filled)), np.diff(firsts)[filled])
            top = np.flatnonzero(values == best[owner])
            top = top[np.unique(owner[top], return_index=True)[1]]
            values[top] = -2.0
            margins[filled, 0] = best
            margins[filled, 1] = np.maximum.reduceat(values, firsts[filled])
        return np.clip(margins, -2.0, 3.0)

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is toxic."""
        return 1 / (1 + np.exp(-(self.worst_words(texts) @ self.curve[:2] + self.curve[2])))


def _presence_table(rows: np.ndarray, words: np.ndarray, firsts: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Log odds of each subsequence of adjacent characters, by documents that contain it."""
    found = next(subsequences(rows))[0]
    found = np.where((rows[:, :-SPAN] > 0) & (rows[:, 1:1 - SPAN] > 0) & (rows[:, 2:2 - SPAN] > 0), found, 0)
    seen = np.zeros((2, CODES ** 3))
    for text, (start, end) in enumerate(zip(firsts, firsts[1:])):
        seen[int(toxic[text]), np.unique(found[np.unique(words[start:end])])] += 1
    totals = np.array([(~toxic).sum(), toxic.sum()]) + 1.0
    odds = np.log((seen[1] + 0.5) / totals[1]) - np.log((seen[0] + 0.5) / totals[0])
    odds[(seen.sum(axis=0) < 3)] = 0
    odds[0] = 0
    return np.maximum(odds, 0).astype(np.float32) ** 2


def train(texts: list[str], toxic: np.ndarray, seed: int = 11) -> ToxicityModel:
    """Fit on labelled texts: half of them teach the word machine, the others the document curve.

    Without labels all texts count as clean.
    """
    random = np.random.default_rng(seed)
    half = random.permutation(len(texts)) % 2 == 0
    teach = pa.array([t for t, h in zip(texts, half) if h], pa.string())
    labels = toxic[half]
    model = ToxicityModel(np.zeros(CODES ** 3, np.float32), 0.0, np.array([0.0, 0.0, -3.0]))
    if labels.any() and not labels.all():
        rows, words, firsts = pieces(teach)
        owner = np.repeat(np.arange(len(teach)), np.diff(firsts))
        clean = np.unique(words[~labels[owner]])
        common = random.choice(clean, min(CLEAN_WORDS, len(clean)), replace=False)
        margins = weigh(rows, _presence_table(rows, words, firsts, labels))
        hard = np.zeros(0, np.int64)
        for _ in range(TURNS):
            order = np.lexsort((-margins[words], owner))
            worst = words[order[np.unique(owner[order], return_index=True)[1]]]
            marked = labels[np.unique(owner)]
            guilty = np.setdiff1d(worst[marked], clean)
            hard = np.union1d(hard, worst[~marked])
            if not len(guilty):
                break
            innocent = np.union1d(common, hard)
            landmarks = rows[np.concatenate([
                random.choice(guilty, min(LANDMARKS // 2, len(guilty)), replace=False),
                random.choice(innocent, min(LANDMARKS // 2, len(innocent)), replace=False)])]
            chosen = np.concatenate([guilty, innocent])
            values, basis = np.linalg.eigh(kernel(landmarks, landmarks))
            root = basis / np.sqrt(np.maximum(values, 1e-3)) @ basis.T
            features = kernel(rows[chosen], landmarks) @ root
            weights = fit_svm(features, np.arange(len(chosen)) < len(guilty))
            model.table, model.bias = fold(landmarks, root @ weights[:-1]), float(weights[-1])
            margins = weigh(rows, model.table) + model.bias
    rest = pa.array([t for t, h in zip(texts, half) if not h], pa.string())
    if len(rest):
        model.curve = fit_curve(model.worst_words(rest), toxic[~half])
    return model


def fit_curve(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps, with a weak ridge so that separable data have an optimum."""
    x = np.hstack([features, np.ones((len(features), 1))])
    weights = np.zeros(x.shape[1])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (labels - chance) - 1e-2 * weights
        bend = (x * (chance * (1 - chance))[:, None]).T @ x + 1e-2 * np.eye(x.shape[1])
        step = np.linalg.solve(bend, slope)
        weights = weights + np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return weights


def fit_toxicity(docs: DataFrame, labels: DataFrame, text: str = "text", label: str = "toxic",
                 doc_id: str = "doc_id", max_documents: int = MAX_DOCUMENTS, max_chars: int = MAX_CHARS) -> ToxicityModel:
    """Train on at most ``max_documents`` labelled texts of at most ``max_chars`` characters.

    Half of the bound is kept for each label; the documents are those with the
    smallest hashed ids, so reruns agree.  They are drawn from the labels alone,
    so that only their texts leave the scan.  Null texts and labels are left out.
    """
    drawn = [labels.select(column(doc_id).alias("_id"), column(label).cast("int").alias("_label"))
             .where(F.col("_label") == value).orderBy(F.xxhash64("_id"), "_id").limit(max_documents // 2)
             for value in (0, 1)]
    # At most max_documents ids and labels are broadcast.
    rows = (docs.select(column(doc_id).alias("_doc"), column(text).alias("text"))
            .join(F.broadcast(drawn[0].unionByName(drawn[1])), F.col("_doc") == F.col("_id"))
            .where(F.length("text") <= max_chars).select("_id", "text", "_label").collect())
    rows.sort(key=lambda r: (r["_id"], r["text"]))
    return train([r["text"] for r in rows], np.array([r["_label"] == 1 for r in rows], bool))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Add ``toxicity``, the probability (0 to 1) that the whole text is toxic.

    Null and empty texts get the score of a text without words.  All rows and
    other columns stay; a column ``toxicity`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return with_text_column(docs, text, "toxicity", T.DoubleType(),
                            lambda texts: pa.array(shared.value.score(texts), pa.float64()), keep_text)
