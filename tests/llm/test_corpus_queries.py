"""Table-level queries against plain Python, on the stored samples and on odd rows."""

import os

import pytest

import corpus_brute as brute
from kibitz.llm import queries

SAMPLES = ["sf0.001", "odd"]


@pytest.fixture(params=SAMPLES)
def root(request):
    return f"{os.environ['TEST_DATA_DIR']}/{request.param}"


def rows(spark, root, table, *columns):
    return [tuple(r) for r in spark.read.parquet(f"{root}/{table}.parquet").select(*columns).collect()]


def by_key(frame):
    found = [tuple(r) for r in frame.collect()]
    assert len({r[0] for r in found}) == len(found)
    return {r[0]: r[1:] for r in found}


RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
         ("net", "/es/", "block"), ("net", "/fr/", "block")]


def test_judged_urls(spark, root):
    expected = {i: brute.judged_url(u, RULES) for i, u in rows(spark, root, "pages", "page_id", "url")}
    assert by_key(queries.judged_urls(spark, root)) == expected


def test_benchmark_overlap(spark, root):
    expected = brute.benchmark_overlap(rows(spark, root, "documents", "doc_id", "text"),
                                       rows(spark, root, "benchmark", "item_id", "text"))
    assert by_key(queries.benchmark_overlap(spark, root)) == expected


def test_nearest_vectors(spark, root):
    expected = brute.nearest(rows(spark, root, "embeddings", "vec_id", "embedding"))
    assert {tuple(r) for r in queries.nearest_vectors(spark, root).collect()} == expected


def test_archived_pages(spark, root):
    expected = brute.archived(rows(spark, root, "pages", "page_id", "html"))
    assert by_key(queries.archived_pages(spark, root)) == expected


def test_mixed_sources(spark, root):
    docs = rows(spark, root, "documents", "doc_id", "text", "source")
    words = {i: len(brute.BLANK_WORD.findall(t or "")) for i, t, _ in docs}
    sizes = {s: sum(words[i] for i, _, other in docs if other == s) for _, _, s in docs}
    expected = brute.targets(sizes)
    found = by_key(queries.mixed_sources(spark, root))
    assert found.keys() == words.keys()
    for i, _, source in docs:
        size, source_size, target, taken = found[i]
        assert (size, source_size) == (words[i], sizes[source])
        assert target == pytest.approx(expected[source])
        assert taken in {size * n for n in range(4)}
    assert found == by_key(queries.mixed_sources(spark, root))


def test_near_duplicate_groups(spark, root):
    expected = brute.near_groups(rows(spark, root, "documents", "doc_id", "text"))
    assert by_key(queries.near_duplicate_groups(spark, root)) == expected


def test_line_deduplicated(spark, root):
    expected = brute.line_deduplicated(rows(spark, root, "documents", "doc_id", "text"))
    assert by_key(queries.line_deduplicated(spark, root)) == expected


def test_passage_deduplicated(spark, root):
    expected = brute.passage_deduplicated(rows(spark, root, "documents", "doc_id", "text"))
    assert by_key(queries.passage_deduplicated(spark, root)) == expected


@pytest.mark.parametrize("query, label, folds, held", [
    (queries.quality_scores, "quality", 3, 1), (queries.toxicity_scores, "toxic", 5, 0)])
def test_scores_are_probabilities_of_every_document(spark, root, query, label, folds, held):
    import zlib
    found = by_key(query(spark, root))
    assert found.keys() == {i for i, in rows(spark, root, "documents", "doc_id")}
    for doc, (held_out, score, predicted) in found.items():
        assert held_out == (zlib.crc32(str(doc).encode()) % folds == held)
        assert 0 <= score <= 1 and predicted == (score >= 0.5)


@pytest.mark.parametrize("query, label, least", [
    (queries.quality_scores, "quality", 0.9), (queries.toxicity_scores, "toxic", 0.7)])
def test_scores_rank_held_out_labels(spark, query, label, least):
    root = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    labels = dict(rows(spark, root, "labels", "doc_id", label))
    held = [(score, labels[doc]) for doc, (held_out, score, _) in by_key(query(spark, root)).items()
            if held_out and labels.get(doc) is not None]
    good, bad = ([s for s, label in held if label == value] for value in (1, 0))
    wins = sum((g > b) + 0.5 * (g == b) for g in good for b in bad) / (len(good) * len(bad))
    assert wins >= least
