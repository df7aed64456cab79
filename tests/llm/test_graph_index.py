"""Graph search against a brute-force search: recall on stored vectors, and odd vectors made up for the test."""

import math
import os

import numpy as np
import pytest

from kibitz.llm import graph_index, queries


def cosines(vectors, query):
    size = np.sqrt((vectors ** 2).sum(axis=1))
    return vectors @ query / size / math.sqrt(query @ query)


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_recall_on_stored_vectors(spark, scale):
    root = f"{os.environ['TEST_DATA_DIR']}/{scale}"
    rows = {}
    for r in spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding").distinct().collect():
        if r.embedding and all(x is not None and math.isfinite(x) for x in r.embedding) and any(r.embedding):
            rows[r.vec_id] = max(rows.get(r.vec_id, r.embedding), r.embedding)
    ids, vectors = np.array(list(rows)), np.array(list(rows.values()), float)
    found = {}
    for r in queries.similar_vectors(spark, root).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    assert set(found) == {i for i in rows if i % 50 == 0}
    hits = wanted = 0
    for query, best in found.items():
        scores = dict(zip(ids.tolist(), cosines(vectors, np.array(rows[query], float))))
        assert sorted(best) == [1, 2, 3, 4, 5]
        assert all(score == pytest.approx(scores[i], abs=1e-12) for i, score in best.values() if scale != "odd")
        assert query not in {i for i, _ in best.values()}
        del scores[query]
        nearest = sorted(scores, key=lambda i: (-scores[i], i))[:5]
        hits += len(set(nearest) & {i for i, _ in best.values()})
        wanted += 5
    assert hits / wanted >= 0.9


def test_copies_ties_and_unusable_vectors(spark, monkeypatch):
    rows = [(i, [1.0, 0.0]) for i in range(40)] + [
        (100, [1.0, 1.0]), (101, [0.0, 0.0]), (102, None), (103, [None, 1.0]), (104, [math.nan, 1.0]),
        (105, [math.inf, 1.0]), (106, [1.0]), (107, []), (None, [1.0, 0.0]), (108, [1e300, 1e300])]
    table = spark.createDataFrame(rows, "id long, vector array<double>")
    for shard_rows in (1 << 14, 10):
        monkeypatch.setattr(graph_index, "SHARD_ROWS", shard_rows)
        found = graph_index.nearest(graph_index.build_index(table), table, 3).collect()
        by_query = {}
        for r in sorted(found, key=lambda r: r["rank"]):
            by_query.setdefault(r.query_id, []).append(r.id)
        assert by_query[0] == [1, 2, 3] and by_query[2] == [0, 1, 3]
        assert by_query[100] == [108, 0, 1]
        assert set(by_query) == {*range(40), 100, 108}


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "id long, vector array<float>")
    some = spark.createDataFrame([(1, [1.0])], "id long, vector array<float>")
    assert graph_index.nearest(graph_index.build_index(empty), some).count() == 0
    assert graph_index.nearest(graph_index.build_index(some), empty).count() == 0
