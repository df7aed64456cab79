"""Exact top-k search by inner product with Fagin's threshold algorithm.

Vectors are dealt into blocks; a task keeps, per dimension, the block's vectors
sorted by that component.  A query walks all lists at once from the end that
its sign favours.  Vectors seen on the way are scored in full.  What no list has
shown yet can score at most the sum of the components at the current depth, so
the search stops once that bound is below the k-th best score.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kibitz.llm.texts import column

ROWS_PER_BLOCK, QUERIES_PER_BLOCK, STEP = 8192, 4096, 16


def fixed_point(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of each component as integers, so that scores are exact.

    Null for a null vector and for one with null or non-finite components.  A
    finite component too large for a 64-bit result is an error.
    """
    doubles = F.transform(vector, lambda x: x.cast("double"))
    usable = F.forall(doubles, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(doubles, lambda x: F.when(
        F.abs(x * scale) < 2.0 ** 63, F.floor(x * scale).cast("long"))
        .otherwise(F.raise_error(F.lit("a vector's component does not fit into 64 bits")).cast("long"))))


def threshold_search(vectors: np.ndarray, ids: np.ndarray, lists: np.ndarray, query: np.ndarray, own_id,
                     k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and scores of the ``k`` best vectors for one query, ties to smaller ids.

    ``lists`` holds the rows sorted by each component, ascending.  The query's
    own id takes no part.
    """
    used, size = np.flatnonzero(query), len(vectors)
    rising, falling = np.flatnonzero(query < 0), np.flatnonzero(query > 0)
    seen = ids == own_id
    rows, scores = np.zeros(0, np.int64), np.zeros(0, vectors.dtype)
    depth, step = 0, STEP if len(used) else size
    while depth < size:
        end = min(size, depth + step)
        shown = np.concatenate([lists[depth:end, rising].ravel(), lists[size - end:size - depth, falling].ravel()])
        new = np.zeros(size, bool)
        new[shown if len(used) else slice(None)] = True
        found = np.flatnonzero(new & ~seen)
        seen |= new
        rows, scores = np.concatenate([rows, found]), np.concatenate([scores, vectors[found] @ query])
        best = np.lexsort((ids[rows], -scores))[:k]
        rows, scores = rows[best], scores[best]
        depth, step = end, step * 2
        edge = np.where(query[used] > 0, size - depth, depth - 1)
        bound = (vectors[lists[edge, used], used] * query[used]).sum()
        if len(scores) == k and bound < scores[-1]:
            break
    return rows, scores


def _one_per_id(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    if rows["id"].duplicated().any():
        rows = rows.assign(order=rows["vector"].map(tuple)).sort_values(["id", "order"]).drop_duplicates("id")
    return rows["id"].to_numpy(), np.stack(rows["vector"]).astype(np.int64)


def _search(k: int):
    def search(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        parts = []
        if len(rows) and len(queries):
            ids, vectors = _one_per_id(rows)
            query_ids, wanted = _one_per_id(queries)
            largest = np.abs(vectors.astype(float)).max(axis=0) @ np.abs(wanted.astype(float)).max(axis=0)
            if largest >= 2 ** 63:
                raise OverflowError("inner products of these vectors do not fit into 64 bits")
            # Floating-point products of integers are exact, and faster, up to 2**53.
            if largest < 2 ** 53:
                vectors, wanted = vectors.astype(float), wanted.astype(float)
            lists = np.argsort(vectors, axis=0, kind="stable")
            for query_id, query in zip(query_ids, wanted):
                found, scores = threshold_search(vectors, ids, lists, query, query_id, k)
                parts.append(pd.DataFrame({"query_id": query_id, "id": ids[found], "score": scores.astype(np.int64)}))
        return pd.concat(parts) if parts else pd.DataFrame({"query_id": [], "id": [], "score": []}).astype("int64")
    return search


def top_k(rows: DataFrame, queries: DataFrame, k: int = 5, row_id: str = "id", vector: str = "vector") -> DataFrame:
    """The ``k`` rows with the largest inner product for every query: query_id, rank, id, score.

    Both tables hold an id and a vector of integers.  A query's own id is no
    candidate; ties go to smaller ids; with fewer candidates all are returned.
    Null ids and vectors take no part, and vectors only meet those of their
    length.  Of rows with equal ids the one with the smallest vector counts.
    Vectors whose inner products may exceed 64 bits are an error, never a wrong score.
    """
    kind = rows.schema[row_id].dataType.simpleString()
    rows, queries = (t.select(column(row_id).alias("id"), column(vector).alias("vector"), F.size(column(vector)).alias("length"))
                     .where("id is not null and vector is not null and length > 0") for t in (rows, queries))
    row_blocks = max(1, -(-rows.count() // ROWS_PER_BLOCK))
    query_blocks = max(1, -(-queries.count() // QUERIES_PER_BLOCK))
    key = ["length", "row_block", "query_block"]

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    dealt_rows = (rows.withColumn("row_block", F.pmod(F.xxhash64("id"), F.lit(row_blocks)).cast("int"))
                  .withColumn("query_block", every(query_blocks)))
    dealt_queries = (queries.withColumn("query_block", F.pmod(F.xxhash64("id"), F.lit(query_blocks)).cast("int"))
                     .withColumn("row_block", every(row_blocks)))
    best = (dealt_rows.groupBy(*key).cogroup(dealt_queries.groupBy(*key))
            .applyInPandas(_search(k), f"query_id {kind}, id {kind}, score long"))
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "id", "score")
