"""Expected-result SQL (DuckDB dialect) for the reports, over views named like the stored
tables.  It states each report's result independently of the Spark plans and
is what the tests compare those plans with.
"""

# Shared definitions: exact repeats once; keys held by several distinct games are ambiguous.
_KEYS = """
g AS (SELECT DISTINCT * FROM parsed_games),
k AS (SELECT corpus_id, game_id, count(*) AS n FROM g GROUP BY corpus_id, game_id),
ug AS (SELECT g.* FROM g JOIN k USING (corpus_id, game_id) WHERE k.n = 1),
amb AS (SELECT corpus_id, game_id FROM k WHERE n > 1),
p AS (SELECT DISTINCT * FROM parsed_plies),
p_keep AS (SELECT p.* FROM p ANTI JOIN amb USING (corpus_id, game_id)),
p_game AS (SELECT p.*, ug.result, ug.rating_band, ug.time_control, ug.increment_ms
           FROM p JOIN ug USING (corpus_id, game_id))
"""

_NFEN = "array_to_string(list_slice(regexp_extract_all({f}, '\\S+'), 1, 4), ' ')"


def _nfen(col: str) -> str:
    return _NFEN.format(f=col)


def _cnt(board: str, letter: str) -> str:
    return f"(length({board}) - length(replace({board}, '{letter}', '')))"


def _material(fen: str) -> dict:
    board = f"regexp_extract({fen}, '^\\s*(\\S*)', 1)"
    out = {}
    for side, upper in (("w", True), ("b", False)):
        parts, weight = [], []
        for piece, wt in (("Q", 9), ("R", 5), ("B", 3), ("N", 3), ("P", 1)):
            letter = piece if upper else piece.lower()
            parts.append(f"repeat('{piece}', {_cnt(board, letter)})")
            weight.append(f"{wt} * {_cnt(board, letter)}")
        out[side + "s"] = "('K' || " + " || ".join(parts) + ")"
        out[side + "w"] = "(" + " + ".join(weight) + ")"
    out["pieces"] = f"length(regexp_replace({board}, '[^A-Za-z]', '', 'g'))"
    ws, ww, bs, bw = out["ws"], out["ww"], out["bs"], out["bw"]
    out["sig"] = (f"CASE WHEN {ww} > {bw} THEN {ws} || 'v' || {bs} "
                  f"WHEN {bw} > {ww} THEN {bs} || 'v' || {ws} "
                  f"ELSE least({ws}, {bs}) || 'v' || greatest({ws}, {bs}) END")
    out["ww"], out["bw"] = f"({ww})", f"({bw})"
    out["sw"] = f"({ww} >= {bw})"
    return out


_M = _material("fen_before")

_RATES = """count(*)::BIGINT AS {n},
  (count(*) FILTER (WHERE result = '1-0'))::DOUBLE / count(*) AS white_win_rate,
  (count(*) FILTER (WHERE result = '0-1'))::DOUBLE / count(*) AS black_win_rate,
  (count(*) FILTER (WHERE result = '1/2-1/2'))::DOUBLE / count(*) AS draw_rate"""

OPENING_STATS_SQL = f"""
SELECT corpus_id, eco, opening_name, {_RATES.format(n='game_count')}
FROM (SELECT DISTINCT * FROM parsed_games) WHERE eco <> ''
GROUP BY corpus_id, eco, opening_name
"""

OPENING_STATS_BY_SLICE_SQL = f"""
SELECT corpus_id, eco, opening_name, rating_band, time_control, year_month,
  {_RATES.format(n='game_count')}
FROM (SELECT DISTINCT * FROM parsed_games) WHERE eco <> ''
GROUP BY corpus_id, eco, opening_name, rating_band, time_control, year_month
"""

TOP_OPENINGS_SQL = f"""
WITH s AS ({OPENING_STATS_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY corpus_id
        ORDER BY game_count DESC, eco COLLATE "C", opening_name COLLATE "C") AS rank FROM s)
SELECT corpus_id, rank::INTEGER AS rank, eco, opening_name, game_count, white_win_rate,
  black_win_rate, draw_rate FROM r WHERE rank <= 10
"""

_ENDGAME_ITEMS = f"""
e AS (SELECT corpus_id, game_id, ply, {_M['sig']} AS material_signature,
        {_M['sw']} AS stronger_is_white
      FROM {{src}} WHERE fen_before IS NOT NULL AND {_M['pieces']} BETWEEN 1 AND 7)
"""

_OUTCOME = """CASE WHEN result = '1-0' THEN (CASE WHEN stronger_is_white THEN 'win' ELSE 'loss' END)
  WHEN result = '0-1' THEN (CASE WHEN stronger_is_white THEN 'loss' ELSE 'win' END)
  ELSE 'draw' END"""

_CONVERSION = """count(*)::BIGINT AS frequency,
  (count(*) FILTER (WHERE o = 'win'))::DOUBLE / count(*) AS stronger_side_win_rate,
  (count(*) FILTER (WHERE o = 'draw'))::DOUBLE / count(*) AS draw_rate,
  (count(*) FILTER (WHERE o = 'loss'))::DOUBLE / count(*) AS stronger_side_loss_rate"""

ENDGAME_STATS_SQL = f"""
WITH {_KEYS}, {_ENDGAME_ITEMS.format(src='p_game')},
d AS (SELECT DISTINCT e.corpus_id, e.game_id, material_signature, stronger_is_white, result
      FROM e JOIN ug USING (corpus_id, game_id))
SELECT corpus_id, material_signature, {_CONVERSION}
FROM (SELECT *, {_OUTCOME} AS o FROM d) GROUP BY corpus_id, material_signature
"""

ENDGAME_CONVERSION_BY_BAND_SQL = f"""
WITH {_KEYS}, {_ENDGAME_ITEMS.format(src='p_game')},
d AS (SELECT DISTINCT e.corpus_id, e.game_id, material_signature, stronger_is_white, result,
        rating_band
      FROM e JOIN ug USING (corpus_id, game_id))
SELECT corpus_id, rating_band, material_signature, {_CONVERSION}
FROM (SELECT *, {_OUTCOME} AS o FROM d) GROUP BY corpus_id, rating_band, material_signature
"""

ENDGAMES_REACHED_SQL = f"""
WITH {_KEYS}, {_ENDGAME_ITEMS.format(src='p_keep')}
SELECT corpus_id, game_id, material_signature, stronger_is_white, min(ply)::INTEGER AS first_ply,
  count(*)::BIGINT AS plies_in
FROM e GROUP BY corpus_id, game_id, material_signature, stronger_is_white
"""

POSITION_FREQUENCY_SQL = f"""
WITH {_KEYS},
d AS (SELECT DISTINCT corpus_id, game_id, {_nfen('fen_before')} AS normalized_fen, result
      FROM p_game WHERE fen_before IS NOT NULL AND ply > 0)
SELECT corpus_id, normalized_fen, {_RATES.format(n='reach_count')}
FROM d GROUP BY corpus_id, normalized_fen HAVING count(*) >= 1
"""

POSITIONS_REACHED_SQL = f"""
WITH {_KEYS}
SELECT corpus_id, game_id, {_nfen('fen_before')} AS normalized_fen, min(ply)::INTEGER AS first_ply,
  count(*)::BIGINT AS times
FROM p_keep WHERE fen_before IS NOT NULL AND ply > 12
GROUP BY corpus_id, game_id, normalized_fen
"""

_LOSS = f"""
r AS (SELECT * FROM p_keep WHERE fen_before IS NOT NULL AND eval_cp IS NOT NULL),
w AS (SELECT *,
        lag(eval_cp) OVER (PARTITION BY corpus_id, game_id ORDER BY ply) AS prev_eval,
        lag(clock_ms) OVER (PARTITION BY corpus_id, game_id, side ORDER BY ply) AS prev_clock
      FROM r),
l AS (SELECT *, greatest(0, CASE WHEN side = 'white' THEN prev_eval - eval_cp
                                 ELSE eval_cp - prev_eval END) AS loss
      FROM w WHERE prev_eval IS NOT NULL)
"""

PLY_CENTIPAWN_LOSS_SQL = f"""
WITH {_KEYS}, {_LOSS}
SELECT corpus_id, game_id, ply, side, prev_eval, eval_cp, loss::INTEGER AS loss,
  loss >= 300 AS is_blunder FROM l
"""

TRICKY_POSITIONS_SQL = f"""
WITH {_KEYS}, {_LOSS}
SELECT corpus_id, {_nfen('fen_before')} AS normalized_fen, count(*)::BIGINT AS support,
  avg(loss)::DOUBLE AS avg_centipawn_loss,
  avg(CASE WHEN loss >= 300 THEN 1.0 ELSE 0.0 END)::DOUBLE AS blunder_probability,
  coalesce(avg(CASE WHEN prev_clock IS NOT NULL
                    THEN greatest(0, coalesce(prev_clock - clock_ms, 0)) END), 0.0)::DOUBLE
    AS avg_think_time_ms
FROM l GROUP BY corpus_id, normalized_fen
"""

TOP_TRICKY_POSITIONS_SQL = f"""
WITH t AS ({TRICKY_POSITIONS_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY corpus_id ORDER BY avg_centipawn_loss DESC,
        avg_think_time_ms DESC, normalized_fen COLLATE "C") AS rank FROM t WHERE support >= 5)
SELECT corpus_id, rank::INTEGER AS rank, normalized_fen, support, avg_centipawn_loss,
  blunder_probability, avg_think_time_ms FROM r WHERE rank <= 20
"""

CORPUS_TOTALS_SQL = """
WITH g AS (SELECT DISTINCT * FROM parsed_games),
ids AS (SELECT corpus_id FROM corpus_specs UNION SELECT corpus_id FROM parsed_games),
t AS (SELECT corpus_id, count(*)::BIGINT AS total_games,
        (count(*) FILTER (WHERE result = '1/2-1/2'))::DOUBLE / count(*) AS draw_rate,
        avg(ply_count)::DOUBLE AS avg_ply_count,
        coalesce(min(year_month COLLATE "C") FILTER (WHERE year_month <> 'unknown'),
                 min(year_month COLLATE "C")) AS date_from,
        coalesce(max(year_month COLLATE "C") FILTER (WHERE year_month <> 'unknown'),
                 max(year_month COLLATE "C")) AS date_to
      FROM g GROUP BY corpus_id)
SELECT ids.corpus_id, coalesce(total_games, 0)::BIGINT AS total_games,
  coalesce(draw_rate, 0.0)::DOUBLE AS draw_rate, coalesce(avg_ply_count, 0.0)::DOUBLE AS avg_ply_count,
  coalesce(date_from, '') AS date_from, coalesce(date_to, '') AS date_to
FROM ids LEFT JOIN t USING (corpus_id)
"""

RATING_DISTRIBUTION_SQL = """
SELECT corpus_id, rating_band, count(*)::BIGINT AS game_count
FROM (SELECT DISTINCT * FROM parsed_games) GROUP BY corpus_id, rating_band
"""

FIRST_MOVES_SQL = f"""
WITH {_KEYS}
SELECT corpus_id, san, count(*)::BIGINT AS game_count FROM p_keep WHERE ply = 1
GROUP BY corpus_id, san
"""

LAST_MOVES_SQL = f"""
WITH {_KEYS}
SELECT corpus_id, game_id, max(ply)::INTEGER AS last_ply,
  arg_max(san, (ply, san COLLATE "C")) AS last_san, count(DISTINCT ply)::BIGINT AS plies
FROM p_keep GROUP BY corpus_id, game_id
"""

TERMINATION_MIX_SQL = f"""
WITH lm AS ({LAST_MOVES_SQL}),
gg AS (SELECT g.*, lm.last_san FROM (SELECT DISTINCT * FROM parsed_games) g
       LEFT JOIN lm USING (corpus_id, game_id))
SELECT corpus_id,
  CASE WHEN coalesce(last_san LIKE '%#', false) THEN 'mate'
       WHEN lower(termination) LIKE '%time%' THEN 'timeout'
       WHEN lower(termination) = 'normal' THEN 'resign' ELSE 'other' END AS kind,
  count(*)::BIGINT AS game_count
FROM gg GROUP BY ALL
"""

CORPUS_SUMMARY_SQL = f"""
WITH t AS ({CORPUS_TOTALS_SQL}),
rd AS ({RATING_DISTRIBUTION_SQL}),
tm AS ({TERMINATION_MIX_SQL}),
fm AS ({FIRST_MOVES_SQL}),
a AS (SELECT corpus_id, list({{'key': coalesce(rating_band, ''), 'game_count': game_count}}
        ORDER BY game_count DESC, coalesce(rating_band, '') COLLATE "C") AS items FROM rd GROUP BY ALL),
b AS (SELECT corpus_id, list({{'key': coalesce(kind, ''), 'game_count': game_count}}
        ORDER BY game_count DESC, coalesce(kind, '') COLLATE "C") AS items FROM tm GROUP BY ALL),
c AS (SELECT corpus_id, list({{'key': coalesce(san, ''), 'game_count': game_count}}
        ORDER BY game_count DESC, coalesce(san, '') COLLATE "C") AS items FROM fm GROUP BY ALL)
SELECT t.corpus_id, t.total_games, t.date_from, t.date_to, t.draw_rate, t.avg_ply_count,
  coalesce(a.items, []) AS rating_distribution, coalesce(b.items, []) AS termination_mix,
  coalesce(c.items, []) AS first_moves
FROM t LEFT JOIN a USING (corpus_id) LEFT JOIN b USING (corpus_id) LEFT JOIN c USING (corpus_id)
"""

POSITION_EXPLORER_SQL = f"""
WITH {_KEYS},
x AS (SELECT corpus_id, game_id, {_nfen('fen_before')} AS normalized_fen, san, result, eval_cp
      FROM p_game WHERE fen_before IS NOT NULL),
r AS (SELECT corpus_id, normalized_fen, san, {_RATES.format(n='games')}
      FROM (SELECT DISTINCT corpus_id, game_id, normalized_fen, san, result FROM x)
      GROUP BY corpus_id, normalized_fen, san),
e AS (SELECT corpus_id, normalized_fen, san,
        avg(eval_cp) FILTER (WHERE abs(eval_cp) < 90000) AS avg_eval_cp
      FROM x GROUP BY corpus_id, normalized_fen, san)
SELECT r.*, e.avg_eval_cp FROM r JOIN e ON r.corpus_id = e.corpus_id
  AND r.normalized_fen = e.normalized_fen AND r.san IS NOT DISTINCT FROM e.san
"""

MATERIAL_LEAD_SCORES_SQL = f"""
WITH {_KEYS},
x AS (SELECT DISTINCT corpus_id, game_id, result, abs({_M['ww']} - {_M['bw']})::INTEGER AS lead,
        {_M['sw']} AS white FROM p_game WHERE fen_before IS NOT NULL)
SELECT corpus_id, lead, count(*)::BIGINT AS cases,
  avg(CASE WHEN result = '1-0' THEN CASE WHEN white THEN 1.0 ELSE 0.0 END
           WHEN result = '0-1' THEN CASE WHEN white THEN 0.0 ELSE 1.0 END ELSE 0.5 END)::DOUBLE
    AS avg_score
FROM x GROUP BY corpus_id, lead
"""
