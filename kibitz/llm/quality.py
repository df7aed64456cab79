"""Text quality by a sparse rule ensemble over text statistics.

Trees are grown on the statistics of labelled documents; every path from a root
becomes a conjunctive rule.  A lasso logistic regression weights the rules, most
of them with zero.  What is left is compiled into one Spark column expression.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kibitz.llm.texts import BLANK, BYTES, LOWER, column, runs, span_hashes, text_bytes, with_text_column

STATISTICS = ("characters", "words", "word_length", "long_words", "upper", "digits", "signs", "blanks", "line_length",
              "sentence_length", "distinct_words", "repeated_neighbours", "words_ending_in_signs", "lone_signs")
MAX_DOCUMENTS, TREES, DEPTH, LASSO = 20_000, 20, 3, 0.0005

UPPER = (BYTES >= 65) & (BYTES <= 90)
DIGIT = (BYTES >= 48) & (BYTES <= 57)
ASCII_LETTER = UPPER | ((BYTES >= 97) & (BYTES <= 122))
PLAIN_SIGNS = np.isin(BYTES, [ord(c) for c in ".,;:'\"-()?"])
SIGN = (BYTES < 0x80) & ~ASCII_LETTER & ~DIGIT & ~BLANK & ~PLAIN_SIGNS
CLOSE = np.isin(BYTES, [ord(c) for c in ".!?"])


def statistics(texts: pa.Array) -> pa.Array:
    """Statistics of each whole text, mostly shares and means; a text without words has zeros."""
    data, bounds = text_bytes(texts)
    starts, ends, firsts = runs(~BLANK[data], bounds)
    lowered = LOWER[data]
    words = np.diff(firsts).astype(float)
    owner = np.repeat(np.arange(len(words)), np.diff(firsts))

    def per_byte(kind: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(kind)])[bounds]).astype(float)

    def per_word(flag: np.ndarray) -> np.ndarray:
        return np.bincount(owner[flag], minlength=len(words)).astype(float)

    characters = per_byte((data & 0xC0) != 0x80)
    hashes = span_hashes(lowered, starts, ends)
    order = np.lexsort((hashes, owner))
    new = np.ones(len(order), bool)
    new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (owner[order][1:] != owner[order][:-1])
    again = np.zeros(len(order), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    marks = np.concatenate([[0], np.cumsum(SIGN[data])])
    only_signs = marks[ends] - marks[starts] == ends - starts
    text_words, text_characters = np.maximum(words, 1), np.maximum(characters, 1)
    values = (
        np.log1p(characters), np.log1p(words), (characters - per_byte(BLANK[data])) / text_words,
        per_word(ends - starts > 12) / text_words, per_byte(UPPER[data]) / text_characters,
        per_byte(DIGIT[data]) / text_characters, per_byte(SIGN[data]) / text_characters,
        per_byte(BLANK[data]) / text_characters, np.log1p(characters / (1 + per_byte(data == 0x0A))),
        np.log1p(words / (1 + per_word(CLOSE[data[ends - 1]]))),
        # Long texts repeat more words, so distinct words are set against a root of the length.
        per_word(order[new]) / text_words ** 0.85 if len(order) else words,
        per_word(again) / text_words, per_word(SIGN[data[ends - 1]]) / text_words, per_word(only_signs) / text_words)
    return pa.StructArray.from_arrays([pa.array(v, pa.float64()) for v in values], list(STATISTICS))


def with_statistics(docs: DataFrame, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Add struct ``statistics`` of the whole texts."""
    kind = T.StructType([T.StructField(name, T.DoubleType()) for name in STATISTICS])
    return with_text_column(docs, text, "statistics", kind, statistics, keep_text)


def tree_rules(tree: str) -> list[tuple[tuple[int, str, float], ...]]:
    """Every path of a printed tree, inner ones included, as conditions (feature, operator, value)."""
    rules, path = [], []
    for line in tree.splitlines():
        found = re.match(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) ([-\d.Ee]+)\)", line)
        if found:
            depth = len(found[1])
            path = [(d, c) for d, c in path if d < depth]
            path.append((depth, (int(found[2]), found[3], float(found[4]))))
            rules.append(tuple(c for _, c in path))
    return rules


@dataclass
class QualityModel:
    """Weighted rules; the score is the logistic function of the weights of all rules that hold."""

    rules: list[tuple[tuple[int, str, float], ...]]
    weights: list[float]
    bias: float

    def score(self, stats: Column) -> Column:
        total = reduce(lambda a, b: a + b, (
            F.when(rule_column(rule, stats), F.lit(weight)).otherwise(F.lit(0.0))
            for rule, weight in zip(self.rules, self.weights)), F.lit(self.bias))
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-total))


def rule_column(rule: tuple[tuple[int, str, float], ...], stats: Column) -> Column:
    """Conjunction of a rule's conditions on the statistics."""
    return reduce(lambda a, b: a & b, (
        stats[STATISTICS[feature]] <= value if sign == "<=" else stats[STATISTICS[feature]] > value
        for feature, sign, value in rule))


def fit_quality(docs: DataFrame, labels: DataFrame, text: str = "text", label: str = "quality", doc_id: str = "doc_id",
                max_documents: int = MAX_DOCUMENTS, trees: int = TREES, depth: int = DEPTH,
                lasso: float = LASSO) -> QualityModel:
    """Train on at most ``max_documents`` labelled documents, those with the smallest hashed ids.

    They are drawn from the labels alone, and only their statistics reach the driver.  Null labels are left out.  If only
    one label occurs, the model has no rules and scores its share (smoothed).
    """
    spark = docs.sparkSession
    drawn = (labels.select(column(doc_id).alias("_id"), column(label).cast("double").alias("label"))
             .where(F.col("label").isin(0.0, 1.0)).orderBy(F.xxhash64("_id"), "_id").limit(max_documents))
    # At most max_documents ids and labels are broadcast.
    chosen = (docs.select(column(doc_id).alias("_doc"), column(text).alias("text"))
              .join(F.broadcast(drawn), F.col("_doc") == F.col("_id")).select("_id", "label", "text"))
    rows = with_statistics(chosen, "text", keep_text=False).select("_id", "label", "statistics.*").toPandas()
    rows = rows.sort_values(["_id", "characters"]).drop(columns="_id")
    positive, count = int((rows["label"] == 1).sum()), len(rows)
    if positive in (0, count):
        return QualityModel([], [], float(np.log((positive + 1) / (count - positive + 1))))
    sample = spark.createDataFrame(rows).coalesce(1)
    features = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(sample).cache()
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, minInstancesPerNode=5, seed=5,
                                    featureSubsetStrategy="onethird").fit(features.select("label", "features"))
    features.unpersist()
    rules = sorted({rule for tree in forest.trees for rule in tree_rules(tree.toDebugString)})
    if not rules:
        return QualityModel([], [], float(np.log((positive + 1) / (count - positive + 1))))
    stats = F.struct(*STATISTICS)
    held = sample.select("label", *(rule_column(rule, stats).cast("double").alias(f"r{n}")
                                    for n, rule in enumerate(rules)))
    table = VectorAssembler(inputCols=[f"r{n}" for n in range(len(rules))], outputCol="features").transform(held)
    fitted = LogisticRegression(elasticNetParam=1.0, regParam=lasso, maxIter=60).fit(table.select("label", "features"))
    kept = [(rule, float(weight)) for rule, weight in zip(rules, fitted.coefficients.toArray()) if weight]
    return QualityModel([r for r, _ in kept], [w for _, w in kept], float(fitted.intercept))


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Add ``quality``, the probability (0 to 1) that the whole text is good.

    Null and empty texts are scored by the statistics of an empty text.  All
    rows and other columns stay; columns ``quality`` and ``statistics`` are replaced.
    """
    return (with_statistics(docs, text, keep_text).withColumn("quality", model.score(F.col("statistics")))
            .drop("statistics"))
