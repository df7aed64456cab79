"""Stored tables hold exactly the last version of each corpus."""

from __future__ import annotations

import glob

from kibitz.operators.reports import numbered

ROWS = "corpus_id string, year_month string, n int"


def _ids(spark, *ids):
    return spark.createDataFrame([(i,) for i in ids], "corpus_id string")


def test_numbers_groups_that_span_tasks(spark):
    rows = spark.range(3000, numPartitions=6).selectExpr(
        "if(id % 10 = 0, 'small', 'large') AS name", "id")
    got = numbered(rows, ["name"], ["id"]).collect()
    for name in ("small", "large"):
        places = sorted((r.id, r.place) for r in got if r.name == name)
        assert [p for _, p in places] == list(range(1, len(places) + 1))
