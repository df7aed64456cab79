"""Expected-result SQL (DuckDB dialect) for the maintenance jobs."""

REPAIR_CORPORA_SQL = """
WITH g AS (SELECT corpus_id, game_id, count(*) AS rows, count(DISTINCT r) AS kinds, max(ply_count) AS plies
           FROM (SELECT *, parsed_games::VARCHAR AS r FROM parsed_games) GROUP BY ALL),
p AS (SELECT corpus_id, game_id, count(*) AS rows, count(DISTINCT r) AS kinds,
        list_sort(list(DISTINCT ply)) AS numbers
      FROM (SELECT *, parsed_plies::VARCHAR AS r FROM parsed_plies) GROUP BY ALL),
b AS (SELECT corpus_id, game_id, coalesce(g.rows, 0) AS g_rows, coalesce(g.kinds, 0) AS g_kinds,
        coalesce(p.rows, 0) AS p_rows, coalesce(p.kinds, 0) AS p_kinds,
        coalesce(p.numbers, []) = range(1, g.plies + 1) AND coalesce(p.kinds, 0) = g.plies AS complete
      FROM g FULL JOIN p USING (corpus_id, game_id))
SELECT corpus_id, game_id,
  CASE WHEN g_rows = 0 THEN 'orphan' WHEN g_kinds > 1 THEN 'ambiguous' WHEN NOT complete THEN 'incomplete'
       WHEN g_rows > g_kinds OR p_rows > p_kinds THEN 'repeated' ELSE 'clean' END AS state,
  g_kinds::BIGINT AS games_kept, (g_rows - g_kinds)::BIGINT AS games_removed,
  (CASE WHEN g_rows = 0 THEN 0 ELSE p_kinds END)::BIGINT AS plies_kept,
  (CASE WHEN g_rows = 0 THEN p_rows ELSE p_rows - p_kinds END)::BIGINT AS plies_removed
FROM b
"""
