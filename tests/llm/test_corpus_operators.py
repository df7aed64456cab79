"""Operators on small rows that the tests make up: ties, nulls, empty tables and name clashes."""

from kibitz.llm import decontaminate, line_dedup, mixing, passage_dedup, toxicity

PHRASE = "one two three four five six seven eight nine ten"


def test_phrases_found_alike_in_one_or_many_blocks(spark):
    docs = spark.createDataFrame(
        [(1, f"so {PHRASE} end", "a"), (2, "ten nine eight seven six five four three two one", "b"), (3, None, "c")],
        "doc_id long, text string, matches string")
    items = spark.createDataFrame([(7, PHRASE), (8, "end"), (9, ""), (9, None)], "item_id long, text string")
    for size in (1 << 20, 20):
        rows = {r.doc_id: r.matches for r in decontaminate.find_test_items(
            docs, items, near=12, block_chars=size).collect()}
        assert sorted(rows[1]["items"]) == ["7", "8"]
        assert [tuple(s) for s in rows[1]["spans"]] == [(1, 12)]
        assert rows[2]["items"] == [] and rows[2]["near_items"] == ["7"]
        assert (rows[3]["n_words"], rows[3]["items"]) == (0, [])


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert line_dedup.drop_repeated_lines(docs).count() == 0
    assert passage_dedup.repeated_passages(docs).count() == 0


def test_repeated_passage_is_cut_at_its_original_offsets(spark):
    passage = " ".join(f"w{n}" for n in range(60)) + "."
    docs = spark.createDataFrame([(1, f"É first. {passage}"), (2, f"Ça va. {passage} Last."), (3, None)],
                                 "doc_id long, text string")
    rows = {r.doc_id: r for r in passage_dedup.drop_repeated_passages(docs).collect()}
    assert rows[1].removed == [] and rows[3].text is None
    assert rows[2].text == "Ça va.  Last."
    assert [tuple(r) for r in rows[2].removed] == [(7, 7 + len(passage))]


def test_repeated_passage_is_found_without_whole_sentences(spark):
    passage = " ".join(f"w{n}" for n in range(60))
    docs = spark.createDataFrame([(1, f"One begins {passage} and ends."), (2, f"Another {passage} goes on."),
                                  (3, f"Short {passage[:-4 * 11]} differs.")], "doc_id long, text string")
    rows = {r.doc_id: r for r in passage_dedup.drop_repeated_passages(docs).collect()}
    assert [rows[n].text for n in (1, 2)] == [f"One begins {passage} and ends.", "Another  goes on."]
    assert rows[3].removed == []


def test_repeats_within_one_document_are_cut(spark):
    passage = " ".join(f"w{n}" for n in range(60))
    docs = spark.createDataFrame([(1, f"Once {passage} then {passage} end."), (2, " ".join(["la"] * 130)),
                                  (3, passage), (3, f"More {passage}")], "doc_id long, text string")
    texts = [r.text for r in passage_dedup.drop_repeated_passages(docs).orderBy("doc_id", "text").collect()]
    assert texts == [f"Once {passage} then  end.", " ".join(["la"] * 50) + " ", "", "More "]


def test_lines_that_only_look_alike_to_a_simple_hash_stay(spark):
    # The Thue-Morse sequence and its complement have equal polynomial hashes modulo powers of two.
    ones = [bin(n).count("1") % 2 for n in range(4096)]
    lines = ["".join("ab"[one] for one in ones), "".join("ba"[one] for one in ones)]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    assert [r.text for r in line_dedup.drop_repeated_lines(docs).orderBy("doc_id").collect()] == lines


def test_rows_with_one_id_lose_only_their_own_lines(spark):
    docs = spark.createDataFrame([(1, "A shared line.", 0), (2, " a SHARED line.\t\nunique below", 1), (2, "unique first line\nx", 2),
                                  (3, None, 3), (None, "a shared line.", 4), (4, "short\nshort", 5)], "doc_id long, text string, lines int")
    found = {(r.doc_id, r.text, *r.lines) for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert found == {(1, "A shared line.", 1, 0), (2, "unique below", 2, 1), (2, "unique first line\nx", 2, 0), (3, "", 1, 0),
                     (None, "a shared line.", 1, 0), (4, "short\nshort", 2, 0)}


def test_without_labels_all_texts_are_clean(spark):
    docs = spark.createDataFrame([(1, "Some words."), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels))
    assert all(r.toxicity < 0.5 for r in scored.collect())


def test_mixing_leaves_texts_where_they_are(spark, capsys):
    docs = spark.createDataFrame([(1, "one two", "a"), (2, "three", None)], "doc_id long, text string, source string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        mixing.mix_sources(docs).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "SortMergeJoin" not in capsys.readouterr().out
