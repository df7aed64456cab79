"""URL filters, vector search and near-duplicates on rows made up for the test: nulls, ties, extremes, name clashes."""

import pytest

from kibitz.llm.near_dedup import near_duplicates
from kibitz.llm.top_k import fixed_point, top_k
from kibitz.llm.url_filter import judge_urls


def test_urls_with_clashing_columns_and_repeats(spark):
    pages = spark.createDataFrame(
        [(1, "http://A.example.com/en/x?q", "a", "old"), (1, "http://A.example.com/en/x?q", "a", "old"),
         (2, None, None, None), (3, "no scheme", "b", ""), (4, "http://example.com", "c", "")],
        "_page int, url string, `_url` string, verdict string").withColumnRenamed("_page", "page.id")
    rules = spark.createDataFrame([("com", "/", "allow"), ("example.com", "/en/", "block"), (None, "/", "block")],
                                  "host string, path string, verdict string")
    judged = judge_urls(pages, rules)
    assert judged.columns == ["page.id", "url", "_url", "host", "path", "rule", "verdict"]
    assert sorted((r[0], *r[2:]) for r in judged.na.fill("-").collect()) == [
        (1, "a", "a.example.com", "/en/x", "example.com/en/", "block"),
        (1, "a", "a.example.com", "/en/x", "example.com/en/", "block"),
        (2, "-", "", "", "-", "allow"), (3, "b", "", "", "-", "allow"), (4, "c", "example.com", "", "-", "allow")]
    assert judge_urls(pages.where("false"), rules).count() == 0
    assert judge_urls(pages, rules.where("false")).where("verdict = 'allow' AND rule IS NULL").count() == 5


def vectors(spark, rows):
    table = spark.createDataFrame(rows, "id long, raw array<double>")
    return table.select("id", fixed_point(table.raw).alias("vector"))


def test_large_finite_components_take_part(spark):
    rows = vectors(spark, [(1, [2.0 ** 45, 0.0]), (2, [1.0, 0.0]), (3, [1.0, 0.0]), (4, [float("inf"), 0.0]),
                           (5, [float("nan"), 1.0]), (6, [None, 1.0]), (7, None), (8, [0.0, -1.0])])
    found = top_k(rows, rows.where("id = 2"), k=3).orderBy("rank").collect()
    assert [(r.id, r.score) for r in found] == [(1, 2 ** 61), (3, 65536), (8, 0)]
    assert top_k(rows.where("false"), rows).count() == 0


def test_scores_beyond_64_bits_are_an_error(spark):
    for size in (2.0 ** 50, 1e30):
        rows = vectors(spark, [(1, [size]), (2, [size])])
        with pytest.raises(Exception, match="64 bits"):
            top_k(rows, rows).collect()


def test_near_duplicates_of_odd_texts(spark):
    words = [f"w{n}" for n in range(200)]
    close, far = [*words[:190], *"abcdefghij"], [*words[:150], *(f"v{n}" for n in range(50))]
    docs = spark.createDataFrame(
        [(1, " ".join(far)), (2, " ".join(words)), (3, " ".join(close)), (4, None), (5, ""), (6, " \n"),
         (7, "Two words"), (8, "two\tWORDS"), (9, "two word")], "doc_id long, text string").selectExpr("*", "text AS family")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()}
    assert found == {1: (196, 1), 2: (196, 2), 3: (196, 2), 4: (0, 4), 5: (0, 5), 6: (0, 6), 7: (1, 7), 8: (1, 7), 9: (1, 9)}
    assert near_duplicates(docs.where("false")).count() == 0
