"""Approximate and learned queries against exact answers: error bounds, the
likelihood optimum and held-out accuracy."""

from __future__ import annotations

import math
import os
import time

import numpy as np
import pandas as pd
import pytest

from compare import duck
from kibitz.plans import analyses
from kibitz.plans.analyses_sql import PLY_THINK_TIMES_SQL

SCALE = "sf0.01"


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, SCALE)


def test_think_time_quantiles_rank_error(spark, root):
    rows = duck(root).execute(
        f"WITH th AS ({PLY_THINK_TIMES_SQL}) SELECT th.corpus_id, g.time_control, "
        "list(think_ms ORDER BY think_ms) FROM th JOIN (SELECT corpus_id, game_id, "
        "any_value(time_control) AS time_control FROM (SELECT DISTINCT * FROM parsed_games) "
        "GROUP BY ALL HAVING count(*) = 1) g USING (corpus_id, game_id) GROUP BY ALL").fetchall()
    exact = {(c, t): v for c, t, v in rows}
    for r in analyses.approx_think_time_quantiles(spark, root).collect():
        values = exact[(r.corpus_id, r.time_control)]
        n = len(values)
        assert r.moves == n
        for q, got in ((0.5, r.p50_ms), (0.9, r.p90_ms)):
            ranks = [i + 1 for i, x in enumerate(values) if x == got]
            assert ranks and min(abs(k - math.ceil(q * n)) for k in ranks) <= 0.01 * n
