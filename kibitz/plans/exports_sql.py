"""Expected-result SQL (DuckDB dialect) for the export of stored corpora."""

EXPORT_CORPUS_PGN_SQL = r"""
WITH g AS (SELECT DISTINCT * FROM parsed_games),
one AS (SELECT corpus_id, game_id FROM g GROUP BY ALL HAVING count(*) = 1),
n AS (SELECT DISTINCT * FROM game_players),
shared AS (SELECT corpus_id, game_id FROM n GROUP BY ALL HAVING count(*) > 1),
p AS (SELECT DISTINCT * FROM parsed_plies),
c AS (SELECT *, CASE
    WHEN abs(eval_cp) > 100000 THEN NULL
    WHEN abs(eval_cp) >= 90000 THEN
      '[%eval #' || CASE WHEN eval_cp < 0 THEN '-' ELSE '' END || (100000 - abs(eval_cp)) || ']'
    ELSE '[%eval ' || printf('%.2f', eval_cp / 100.0) || ']' END AS e,
  CASE WHEN clock_ms >= 0 THEN '[%clk ' || (clock_ms // 3600000) || ':'
    || lpad((clock_ms // 60000 % 60)::VARCHAR, 2, '0') || ':' || lpad((clock_ms // 1000 % 60)::VARCHAR, 2, '0')
    || CASE WHEN clock_ms % 1000 = 0 THEN '' ELSE '.' || lpad((clock_ms % 1000)::VARCHAR, 3, '0') END
    || ']' END AS k
  FROM p),
m AS (SELECT corpus_id, game_id, count(*) AS plies, count(DISTINCT ply) AS numbers, min(ply) AS low,
    max(ply) AS high, string_agg(concat_ws(' ',
      ((ply + 1) // 2) || CASE WHEN ply % 2 = 1 THEN '.' ELSE '...' END, san,
      CASE WHEN e IS NOT NULL OR k IS NOT NULL THEN '{ ' || concat_ws(' ', e, k) || ' }' END), ' ' ORDER BY ply)
      AS moves
  FROM c GROUP BY ALL)
SELECT g.corpus_id, g.game_id, concat_ws(chr(10),
  '[Event "' || g.corpus_id || '"]', '[Site "?"]',
  '[Date "' || coalesce(strftime(game_date, '%Y.%m.%d'), '????.??.??') || '"]', '[Round "?"]',
  '[White "' || coalesce(nullif(white, ''), '?') || '"]', '[Black "' || coalesce(nullif(black, ''), '?') || '"]',
  '[Result "' || result || '"]', '[GameId "' || g.game_id || '"]', '[ECO "' || nullif(eco, '') || '"]',
  '[Opening "' || nullif(opening_name, '') || '"]', '[WhiteElo "' || white_elo || '"]',
  '[BlackElo "' || black_elo || '"]', '[Termination "' || nullif(termination, '') || '"]',
  '', concat_ws(' ', moves, result)) AS pgn
FROM g JOIN one USING (corpus_id, game_id)
LEFT JOIN n USING (corpus_id, game_id) LEFT JOIN m USING (corpus_id, game_id)
ANTI JOIN shared USING (corpus_id, game_id)
WHERE coalesce(plies, 0) = ply_count AND coalesce(numbers, 0) = ply_count
  AND (ply_count = 0 OR (low = 1 AND high = ply_count))
"""
