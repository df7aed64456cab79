"""Expected-result SQL (DuckDB dialect) for the move- and game-level analyses."""

from kibitz.plans.reports_sql import _KEYS, _LOSS, _material, _nfen

_HASH = """(SELECT (CASE WHEN h >= 2147483648 THEN h - 4294967296 ELSE h END)
   FROM (SELECT list_reduce(list_prepend(0::BIGINT, list_transform(
           string_split({id}, ''), lambda c: unicode(c)::BIGINT)),
         lambda acc, c: (acc * 31 + c) % 4294967296) AS h))"""


def _bucket(col: str) -> str:
    h = _HASH.format(id=col)
    return f"((({h}) % 100000 + 100000) % 100000) / 100000.0"


SAMPLE_GAMES_SQL = f"""
SELECT corpus_id, game_id, {_bucket('game_id')} AS bucket
FROM (SELECT DISTINCT * FROM parsed_games) WHERE {_bucket('game_id')} < 0.1
"""

RESULT_SAMPLE_ESTIMATES_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM parsed_games WHERE {_bucket('game_id')} < 0.1)
SELECT corpus_id, count(*)::BIGINT AS sampled,
  (count(*) FILTER (WHERE result = '1-0'))::DOUBLE / count(*) AS white_win_rate,
  (count(*) FILTER (WHERE result = '0-1'))::DOUBLE / count(*) AS black_win_rate,
  (count(*) FILTER (WHERE result = '1/2-1/2'))::DOUBLE / count(*) AS draw_rate
FROM s GROUP BY corpus_id
"""

_SPEC_JOIN = """
g AS (SELECT DISTINCT * FROM parsed_games),
j AS (SELECT g.*, s.rating_band AS s_band, s.time_control AS s_speed, s.date_from AS s_from,
        s.date_to AS s_to, s.sample_rate AS s_rate
      FROM g JOIN corpus_specs s USING (corpus_id)),
c AS (SELECT *,
   (s_band IS NULL OR s_band = '' OR rating_band = s_band) AS ok_band,
   (s_speed IS NULL OR s_speed = '' OR time_control = s_speed) AS ok_speed,
   ((s_from IS NULL OR s_from = '' OR coalesce(game_date >= try_cast(s_from AS DATE), false)) AND
    (s_to IS NULL OR s_to = '' OR coalesce(game_date <= try_cast(s_to AS DATE), false))) AS ok_dates,
   (s_rate IS NULL OR s_rate <= 0 OR s_rate >= 1 OR {bucket} < s_rate) AS ok_sample
  FROM j)
""".replace("{bucket}", _bucket("game_id"))

SLICE_CORPUS_GAMES_SQL = f"""
WITH {_SPEC_JOIN}
SELECT corpus_id, game_id, result, eco, opening_name, white_elo, black_elo, time_control,
  termination, ply_count, year_month, rating_band, game_date, increment_ms
FROM c WHERE ok_band AND ok_speed AND ok_dates AND ok_sample
"""

SLICE_CORPUS_PLIES_SQL = f"""
WITH {_SPEC_JOIN},
kept AS (SELECT DISTINCT corpus_id, game_id FROM c
         WHERE ok_band AND ok_speed AND ok_dates AND ok_sample)
SELECT p.* FROM (SELECT DISTINCT * FROM parsed_plies) p SEMI JOIN kept USING (corpus_id, game_id)
"""

SPEC_CONFORMANCE_SQL = f"""
WITH {_SPEC_JOIN}
SELECT corpus_id, count(*)::BIGINT AS games,
  count(*) FILTER (WHERE NOT ok_band)::BIGINT AS off_band,
  count(*) FILTER (WHERE NOT ok_speed)::BIGINT AS off_speed,
  count(*) FILTER (WHERE NOT ok_dates)::BIGINT AS off_dates,
  count(*) FILTER (WHERE NOT ok_sample)::BIGINT AS off_sample,
  count(*) FILTER (WHERE ok_band AND ok_speed AND ok_dates AND ok_sample)::BIGINT AS conforming
FROM c GROUP BY corpus_id
"""

MONTHLY_ACTIVITY_SQL = """
SELECT corpus_id, year_month, time_control, count(*)::BIGINT AS games,
  (count(*) FILTER (WHERE result = '1/2-1/2'))::DOUBLE / count(*) AS draw_rate,
  avg(ply_count)::DOUBLE AS avg_ply_count,
  (sum(coalesce(white_elo, 0) + coalesce(black_elo, 0))::DOUBLE
    / nullif(sum((white_elo IS NOT NULL)::INT + (black_elo IS NOT NULL)::INT), 0)) AS avg_elo
FROM (SELECT DISTINCT * FROM parsed_games) GROUP BY ALL
"""

OPENING_POPULARITY_TREND_SQL = """
WITH f AS (SELECT corpus_id, year_month, left(eco, 1) AS eco_family, count(*)::BIGINT AS games
  FROM (SELECT DISTINCT * FROM parsed_games) WHERE eco <> '' AND year_month <> 'unknown'
  GROUP BY ALL)
SELECT *, games::DOUBLE / sum(games) OVER (PARTITION BY corpus_id, year_month) AS share FROM f
"""

RATING_GAP_OUTCOMES_SQL = """
SELECT corpus_id, (floor((white_elo - black_elo) / 100.0) * 100)::INTEGER AS gap_bucket,
  count(*)::BIGINT AS games,
  avg(CASE result WHEN '1-0' THEN 1.0 WHEN '0-1' THEN 0.0 ELSE 0.5 END)::DOUBLE AS white_score
FROM (SELECT DISTINCT * FROM parsed_games)
WHERE white_elo IS NOT NULL AND black_elo IS NOT NULL AND result IN ('1-0', '0-1', '1/2-1/2')
GROUP BY ALL
"""

_THINK = """
t AS (SELECT corpus_id, game_id, ply, side, clock_ms, increment_ms,
        lag(clock_ms) OVER (PARTITION BY corpus_id, game_id, side ORDER BY ply) AS prev_clock,
        time_control
      FROM p_game),
th AS (SELECT corpus_id, game_id, ply, side, time_control,
         greatest(0, prev_clock - clock_ms)::INTEGER AS think_ms,
         greatest(0, prev_clock - clock_ms + increment_ms)::INTEGER AS think_with_increment_ms
       FROM t WHERE prev_clock IS NOT NULL AND clock_ms IS NOT NULL)
"""

PLY_THINK_TIMES_SQL = f"""
WITH {_KEYS}, {_THINK}
SELECT corpus_id, game_id, ply, side, think_ms, think_with_increment_ms FROM th
"""

THINK_TIME_BY_PHASE_SQL = f"""
WITH {_KEYS}, {_THINK}
SELECT corpus_id, time_control,
  CASE WHEN ply <= 20 THEN 'opening' WHEN ply <= 60 THEN 'middlegame' ELSE 'endgame' END AS phase,
  count(*)::BIGINT AS moves, avg(think_ms)::DOUBLE AS avg_think_ms,
  max(think_ms)::INTEGER AS max_think_ms
FROM th GROUP BY ALL
"""

_LOSS_GAME = _LOSS + """,
lg AS (SELECT l.*, ug.rating_band AS band, ug.time_control AS speed
       FROM l JOIN ug USING (corpus_id, game_id))
"""

BLUNDER_RATE_BY_BAND_SQL = f"""
WITH {_KEYS}, {_LOSS_GAME}
SELECT corpus_id, band AS rating_band, speed AS time_control, count(*)::BIGINT AS moves,
  count(*) FILTER (WHERE loss >= 300)::BIGINT AS blunders,
  (count(*) FILTER (WHERE loss >= 300))::DOUBLE / count(*) AS blunder_rate,
  avg(loss)::DOUBLE AS avg_loss
FROM lg GROUP BY ALL
"""

TIME_TROUBLE_BLUNDERS_SQL = f"""
WITH {_KEYS}, {_LOSS}
SELECT corpus_id,
  CASE WHEN clock_ms < 10000 THEN '<10s' WHEN clock_ms < 30000 THEN '10-30s'
       WHEN clock_ms < 60000 THEN '30-60s' WHEN clock_ms < 180000 THEN '1-3m' ELSE '3m+' END
    AS clock_bucket,
  count(*)::BIGINT AS moves, count(*) FILTER (WHERE loss >= 300)::BIGINT AS blunders,
  (count(*) FILTER (WHERE loss >= 300))::DOUBLE / count(*) AS blunder_rate
FROM l WHERE clock_ms IS NOT NULL GROUP BY ALL
"""

LARGEST_EVAL_SWINGS_SQL = f"""
WITH {_KEYS}, {_LOSS},
rk AS (SELECT *, row_number() OVER (PARTITION BY corpus_id ORDER BY loss DESC,
        game_id COLLATE "C", ply) AS rank
      FROM l WHERE abs(prev_eval) < 90000 AND abs(eval_cp) < 90000)
SELECT corpus_id, rank::INTEGER AS rank, game_id, ply, side, loss::INTEGER AS loss
FROM rk WHERE rank <= 100
"""

OPENING_MOVE_TREE_SQL = f"""
WITH {_KEYS},
f AS (SELECT corpus_id, game_id, result, ply, san FROM p_game WHERE ply BETWEEN 1 AND 6),
n AS (SELECT corpus_id, game_id, result, ply, san,
        row_number() OVER (PARTITION BY corpus_id, game_id ORDER BY ply, san) AS rn,
        count(*) OVER (PARTITION BY corpus_id, game_id, ply) AS dup
      FROM f),
ok AS (SELECT *, min(CASE WHEN ply = rn AND dup = 1 THEN 1 ELSE 0 END)
        OVER (PARTITION BY corpus_id, game_id ORDER BY rn) AS good,
        string_agg(san, ' ') OVER (PARTITION BY corpus_id, game_id ORDER BY rn) AS line
      FROM n)
SELECT corpus_id, line, ply::INTEGER AS depth, count(*)::BIGINT AS games,
  (count(*) FILTER (WHERE result = '1-0'))::DOUBLE / count(*) AS white_win_rate,
  (count(*) FILTER (WHERE result = '0-1'))::DOUBLE / count(*) AS black_win_rate,
  (count(*) FILTER (WHERE result = '1/2-1/2'))::DOUBLE / count(*) AS draw_rate
FROM ok WHERE good = 1 GROUP BY corpus_id, line, ply
"""

TRANSPOSITIONS_SQL = f"""
WITH {_KEYS},
w AS (SELECT *,
        coalesce(string_agg(san, ' ') OVER (PARTITION BY corpus_id, game_id ORDER BY ply
          RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), '') AS path,
        count(*) OVER (PARTITION BY corpus_id, game_id ORDER BY ply
          RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS n_before,
        count(DISTINCT ply) OVER (PARTITION BY corpus_id, game_id ORDER BY ply
          RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS d_before,
        max(ply) OVER (PARTITION BY corpus_id, game_id ORDER BY ply
          RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before,
        min(ply) OVER (PARTITION BY corpus_id, game_id ORDER BY ply
          RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS min_before
      FROM p_keep),
v AS (SELECT * FROM w WHERE fen_before IS NOT NULL AND ply >= 1 AND
        (ply = 1 OR (n_before = ply - 1 AND d_before = ply - 1 AND max_before = ply - 1
                     AND min_before = 1)))
SELECT corpus_id, {_nfen('fen_before')} AS normalized_fen, count(DISTINCT path)::BIGINT AS paths,
  count(DISTINCT game_id)::BIGINT AS games
FROM v GROUP BY ALL HAVING count(DISTINCT path) >= 2
"""

_PM = _material("normalized_fen")

POSITION_MATERIAL_SQL = f"""
WITH d AS (SELECT DISTINCT {_nfen('fen_before')} AS normalized_fen FROM parsed_plies
           WHERE fen_before IS NOT NULL)
SELECT normalized_fen, {_PM['pieces']}::INTEGER AS piece_count,
  ({_PM['pieces']} BETWEEN 1 AND 7) AS is_endgame,
  CASE WHEN {_PM['pieces']} BETWEEN 1 AND 7 THEN {_PM['sig']} END AS material_signature,
  {_PM['sw']} AS stronger_is_white
FROM d
"""

BLUNDER_RATE_BY_PHASE_SQL = f"""
WITH {_KEYS}, {_LOSS}
SELECT corpus_id,
  CASE WHEN ply <= 20 THEN 'opening' WHEN ply <= 60 THEN 'middlegame' ELSE 'endgame' END AS phase,
  count(*)::BIGINT AS moves, count(*) FILTER (WHERE loss >= 300)::BIGINT AS blunders,
  (count(*) FILTER (WHERE loss >= 300))::DOUBLE / count(*) AS blunder_rate,
  avg(loss)::DOUBLE AS avg_loss
FROM l GROUP BY ALL
"""

THREEFOLD_REPETITIONS_SQL = f"""
WITH {_KEYS},
d AS (SELECT DISTINCT corpus_id, game_id, ply, {_nfen('fen_before')} AS normalized_fen, result
      FROM p_game WHERE fen_before IS NOT NULL)
SELECT corpus_id, game_id, normalized_fen, result, count(*)::BIGINT AS times,
  min(ply)::INTEGER AS first_ply
FROM d GROUP BY corpus_id, game_id, normalized_fen, result HAVING count(*) >= 3
"""
