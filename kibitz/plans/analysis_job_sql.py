"""Expected-result SQL (DuckDB dialect) for the request-driven analysis views."""

from kibitz.plans.operations_sql import RESOLVE_REPORT_NAMES_SQL
from kibitz.plans.reports_sql import (_KEYS, ENDGAME_STATS_SQL, OPENING_STATS_SQL, TRICKY_POSITIONS_SQL,
                                      _nfen)

_RESOLVED = f"""
rn AS ({RESOLVE_REPORT_NAMES_SQL}),
c AS (SELECT DISTINCT corpus_id FROM parsed_games),
rq AS (SELECT a.request_id, a.corpus_id, coalesce(a.job_id, a.corpus_id) AS job_id, rn.reports,
         CASE WHEN len(rn.unknown) > 0 OR c.corpus_id IS NULL THEN 'failed' ELSE 'succeeded' END
           AS status,
         CASE WHEN len(rn.unknown) > 0 THEN 'unknown report: ' || rn.unknown[1]
              WHEN c.corpus_id IS NULL THEN 'no such corpus: ' || a.corpus_id ELSE '' END AS error,
         coalesce(a.book_plies, 0) AS book_plies, coalesce(a.min_reach, 1) AS min_reach,
         coalesce(a.min_support, 1) AS min_support, a.requested_at
       FROM analysis_requests a JOIN rn USING (request_id) LEFT JOIN c USING (corpus_id))
"""

ANALYZE_CORPUS_SQL = f"""
WITH {_RESOLVED}
SELECT request_id, corpus_id, job_id, reports, status, error FROM rq
"""

REQUESTED_POSITION_REPORTS_SQL = f"""
WITH {_RESOLVED}, {_KEYS},
d AS (SELECT DISTINCT corpus_id, game_id, ply, {_nfen('fen_before')} AS normalized_fen, result
      FROM p_game WHERE fen_before IS NOT NULL),
x AS (SELECT rq.request_id, d.corpus_id, d.normalized_fen, d.game_id, d.result, rq.min_reach
      FROM d JOIN rq ON d.corpus_id = rq.corpus_id AND d.ply > rq.book_plies
      WHERE rq.status = 'succeeded' AND list_contains(rq.reports, 'positions')),
y AS (SELECT DISTINCT * FROM x)
SELECT request_id, corpus_id, normalized_fen, count(*)::BIGINT AS reach_count,
  (count(*) FILTER (WHERE result = '1-0'))::DOUBLE / count(*) AS white_win_rate,
  (count(*) FILTER (WHERE result = '0-1'))::DOUBLE / count(*) AS black_win_rate,
  (count(*) FILTER (WHERE result = '1/2-1/2'))::DOUBLE / count(*) AS draw_rate
FROM y GROUP BY request_id, corpus_id, normalized_fen, min_reach
HAVING count(*) >= min_reach
"""

REFRESH_REPORT_STORE_SQL = f"""
WITH {_RESOLVED},
e AS (SELECT *, unnest(reports) AS report FROM rq WHERE status = 'succeeded'),
w AS (SELECT corpus_id, report, request_id, min_support FROM e
      QUALIFY row_number() OVER (PARTITION BY corpus_id, report
        ORDER BY requested_at DESC NULLS LAST, request_id DESC) = 1),
o AS ({OPENING_STATS_SQL}), eg AS ({ENDGAME_STATS_SQL}), t AS ({TRICKY_POSITIONS_SQL}),
ps AS ({REQUESTED_POSITION_REPORTS_SQL}),
s AS (SELECT corpus_id, count(*) AS n FROM (SELECT DISTINCT * FROM parsed_games) GROUP BY corpus_id),
d AS (
  SELECT corpus_id, report, request_id, eco AS item, opening_name, game_count AS amount,
    game_count::DOUBLE AS x, 0.0::DOUBLE AS y FROM o JOIN w USING (corpus_id) WHERE report = 'openings'
  UNION ALL SELECT corpus_id, report, request_id, material_signature, '', frequency, frequency, 0
  FROM eg JOIN w USING (corpus_id) WHERE report = 'endgames'
  UNION ALL SELECT w.corpus_id, report, request_id, normalized_fen, '', reach_count, reach_count, 0
  FROM ps JOIN w USING (request_id) WHERE report = 'positions'
  UNION ALL SELECT corpus_id, report, request_id, normalized_fen, '', support, avg_centipawn_loss,
    avg_think_time_ms FROM t JOIN w USING (corpus_id) WHERE report = 'tricky' AND support >= min_support
  UNION ALL SELECT corpus_id, report, request_id, '', '', n, n, 0
  FROM s JOIN w USING (corpus_id) WHERE report = 'summary')
SELECT corpus_id, report, request_id, row_number() OVER (PARTITION BY corpus_id, report
    ORDER BY x DESC, y DESC, item, opening_name) AS place, item, opening_name, amount
FROM d
"""
