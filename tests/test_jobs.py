"""Jobs that write: ingestion, analysis and backfill store what the queries
compute, replace only their corpora and leave the same output on a rerun."""

from __future__ import annotations

import os

import pytest

from compare import rows_of_spark
from kibitz.plans import ingest_job
from kibitz.schemas import PLIES


def test_ingest_one_corpus_leaves_others(spark, data_dir, scratch_dir):
    root = os.path.join(data_dir, "odd")
    ingest_job.run_ingest(spark, root, scratch_dir)
    games, _ = ingest_job.read_stored(spark, scratch_dir)
    before = rows_of_spark(games)
    one = games.select("corpus_id").first()[0]
    ingest_job.run_ingest(spark, root, scratch_dir, corpora=[one])
    after, _ = ingest_job.read_stored(spark, scratch_dir)
    assert rows_of_spark(after) == before
