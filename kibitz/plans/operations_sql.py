"""Expected-result SQL (DuckDB dialect) for the operational and data-quality views."""

from kibitz.plans.reports_sql import _KEYS

REPEATED_ROWS_SQL = """
WITH r AS (
  SELECT 'parsed_games' AS table_name, corpus_id, count(*) AS n FROM parsed_games
    GROUP BY corpus_id, game_id, result, eco, opening_name, white_elo, black_elo, time_control,
      termination, ply_count, year_month, rating_band, game_date, increment_ms
  UNION ALL
  SELECT 'parsed_plies', corpus_id, count(*) FROM parsed_plies
    GROUP BY corpus_id, game_id, ply, side, san, uci, fen_before, eval_cp, clock_ms
  UNION ALL
  SELECT 'pgn_lines', corpus_id, count(*) FROM pgn_lines
    GROUP BY file_name, line_no, corpus_id, landed_at, line)
SELECT table_name, corpus_id, sum(n - 1)::BIGINT AS extra_rows, count(*)::BIGINT AS groups
FROM r WHERE n > 1 GROUP BY table_name, corpus_id
"""

ORPHAN_PLIES_SQL = """
SELECT corpus_id, game_id, count(*)::BIGINT AS plies, max(ply)::INTEGER AS max_ply
FROM parsed_plies p ANTI JOIN (SELECT DISTINCT corpus_id, game_id FROM parsed_games) g
  USING (corpus_id, game_id)
GROUP BY corpus_id, game_id
"""

GAME_KEY_CONFLICTS_SQL = """
WITH d AS (SELECT corpus_id, game_id, count(*) AS games
           FROM (SELECT DISTINCT * FROM parsed_games) GROUP BY corpus_id, game_id HAVING count(*) > 1),
r AS (SELECT corpus_id, game_id, count(*) AS rows FROM parsed_games GROUP BY corpus_id, game_id),
pl AS (SELECT corpus_id, game_id, count(*) AS plies FROM parsed_plies GROUP BY corpus_id, game_id),
rp AS (SELECT corpus_id, game_id, count(*) FILTER (WHERE n > 1) AS rep FROM
        (SELECT corpus_id, game_id, ply, count(*) AS n FROM (SELECT DISTINCT * FROM parsed_plies)
         GROUP BY ALL) GROUP BY corpus_id, game_id)
SELECT d.corpus_id, d.game_id, d.games::BIGINT AS games, r.rows::BIGINT AS rows,
  coalesce(pl.plies, 0)::BIGINT AS plies, coalesce(rp.rep, 0)::BIGINT AS repeated_ply_numbers
FROM d JOIN r USING (corpus_id, game_id) LEFT JOIN pl USING (corpus_id, game_id)
  LEFT JOIN rp USING (corpus_id, game_id)
"""

PLY_COUNT_MISMATCHES_SQL = f"""
WITH {_KEYS},
f AS (SELECT corpus_id, game_id, count(DISTINCT ply) AS found FROM parsed_plies GROUP BY ALL)
SELECT ug.corpus_id, ug.game_id, ug.ply_count AS stored, coalesce(f.found, 0)::BIGINT AS found
FROM ug LEFT JOIN f USING (corpus_id, game_id)
WHERE ug.ply_count IS DISTINCT FROM coalesce(f.found, 0)
"""

PLY_SEQUENCE_VIOLATIONS_SQL = """
WITH p AS (SELECT DISTINCT * FROM parsed_plies),
pp AS (SELECT corpus_id, game_id, ply, count(*) AS n,
         count(*) FILTER (WHERE side IS DISTINCT FROM
           (CASE WHEN ((ply % 2) + 2) % 2 = 1 THEN 'white' ELSE 'black' END)) AS bad
       FROM p GROUP BY ALL),
g AS (SELECT corpus_id, game_id, sum(bad)::BIGINT AS bad_side,
        coalesce(sum(n) FILTER (WHERE ply < 1), 0)::BIGINT AS bad_ply,
        greatest(0, max(ply) - count(*))::BIGINT AS gaps,
        count(*) FILTER (WHERE n > 1)::BIGINT AS repeated
      FROM pp GROUP BY ALL)
SELECT * FROM g WHERE bad_side > 0 OR bad_ply > 0 OR gaps > 0 OR repeated > 0
"""

REPLAY_COVERAGE_SQL = """
SELECT p.corpus_id, count(*)::BIGINT AS plies, count(fen_before)::BIGINT AS with_fen,
  count(eval_cp)::BIGINT AS with_eval, count(clock_ms)::BIGINT AS with_clock,
  any_value(s.replay) AS replay, count(fen_before) = 0 AS positions_empty
FROM (SELECT DISTINCT * FROM parsed_plies) p LEFT JOIN corpus_specs s USING (corpus_id)
GROUP BY p.corpus_id
"""

ANNOTATION_COVERAGE_SQL = f"""
WITH {_KEYS},
pg AS (SELECT corpus_id, game_id, time_control, count(*) AS n, count(eval_cp) AS e,
         count(clock_ms) AS c, count(*) FILTER (WHERE abs(eval_cp) >= 90000) AS m
       FROM p_game GROUP BY ALL)
SELECT corpus_id, time_control, count(*)::BIGINT AS games,
  count(*) FILTER (WHERE e > 0)::BIGINT AS games_with_eval, sum(n)::BIGINT AS plies,
  sum(e)::DOUBLE / sum(n) AS eval_share, sum(c)::DOUBLE / sum(n) AS clock_share,
  sum(m)::BIGINT AS mate_scores
FROM pg GROUP BY ALL
"""

RUN_HISTORY_SQL = """
SELECT corpus_id, count(*)::BIGINT AS runs, count(*) FILTER (WHERE status = 'failed')::BIGINT AS failed,
  max(finished_at_ms) FILTER (WHERE status = 'succeeded') AS last_success_ms,
  avg(finished_at_ms - started_at_ms)::DOUBLE AS avg_duration_ms
FROM (SELECT DISTINCT * FROM job_runs) GROUP BY corpus_id
"""

_LATEST = """
lr AS (SELECT corpus_id, status, finished_at_ms, error,
         row_number() OVER (PARTITION BY corpus_id ORDER BY finished_at_ms DESC,
           (status = 'failed') DESC, status DESC, error DESC) AS rn
       FROM {runs})
"""

CORPORA_NEEDING_ANALYSIS_SQL = """
WITH r AS (SELECT DISTINCT * FROM job_runs WHERE job_type = 'analysis'),
""" + _LATEST.format(runs="r") + """,
c AS (SELECT DISTINCT corpus_id FROM parsed_games),
j AS (SELECT c.corpus_id, lr.status, lr.finished_at_ms, lr.error
      FROM c LEFT JOIN (SELECT * FROM lr WHERE rn = 1) lr USING (corpus_id))
SELECT corpus_id, CASE WHEN status IS NULL THEN 'never_ran' ELSE 'last_failed' END AS reason,
  status AS last_status, finished_at_ms AS last_finished_at_ms, error AS last_error
FROM j WHERE status IS NULL OR status = 'failed'
"""

RESOLVE_REPORT_NAMES_SQL = """
WITH i AS (SELECT request_id,
  list_distinct_ordered AS items FROM (
    SELECT request_id, list_filter(list_transform(string_split(coalesce(reports, ''), ','),
             lambda s: lower(trim(s, ' '))), lambda s: s <> '') AS raw FROM analysis_requests) x,
  LATERAL (SELECT list(v ORDER BY pos) AS list_distinct_ordered FROM (
    SELECT v, min(pos) AS pos FROM (SELECT unnest(raw) AS v, generate_subscripts(raw, 1) AS pos)
    GROUP BY v)) y)
SELECT request_id,
  CASE WHEN len(coalesce(items, [])) = 0 OR list_contains(items, 'all')
       THEN ['openings', 'endgames', 'positions', 'tricky', 'summary']
       ELSE list_filter(items, lambda s: list_contains(['openings', 'endgames', 'positions', 'tricky',
              'summary'], s)) END AS reports,
  coalesce(list_filter(items, lambda s: NOT list_contains(['openings', 'endgames', 'positions',
              'tricky', 'summary', 'all'], s)), []) AS unknown,
  len(coalesce(list_filter(items, lambda s: NOT list_contains(['openings', 'endgames', 'positions',
              'tricky', 'summary', 'all'], s)), [])) = 0 AS valid
FROM i
"""

CORPUS_CATALOG_SQL = """
WITH g AS (SELECT corpus_id, count(*) AS games FROM (SELECT DISTINCT * FROM parsed_games) GROUP BY ALL),
p AS (SELECT corpus_id, count(*) AS plies FROM (SELECT DISTINCT * FROM parsed_plies) GROUP BY ALL),
f AS (SELECT corpus_id, count(DISTINCT file_name) AS raw_files FROM pgn_lines GROUP BY ALL),
""" + _LATEST.format(runs="job_runs") + """
SELECT s.corpus_id, s.source_kind, s.replay, coalesce(g.games, 0)::BIGINT AS games,
  coalesce(p.plies, 0)::BIGINT AS plies, coalesce(f.raw_files, 0)::BIGINT AS raw_files,
  lr.status AS last_run_status
FROM corpus_specs s LEFT JOIN g USING (corpus_id) LEFT JOIN p USING (corpus_id)
  LEFT JOIN f USING (corpus_id) LEFT JOIN (SELECT * FROM lr WHERE rn = 1) lr USING (corpus_id)
"""
