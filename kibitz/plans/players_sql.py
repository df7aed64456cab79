"""Expected-result SQL (DuckDB dialect) for the player reports."""

from kibitz.plans.analyses_sql import PLY_THINK_TIMES_SQL
from kibitz.plans.reports_sql import _KEYS, _LOSS, PLY_CENTIPAWN_LOSS_SQL, _nfen

_SIDES = f"""
{_KEYS},
n AS (SELECT DISTINCT corpus_id, game_id, white, black FROM game_players),
un AS (SELECT corpus_id, game_id, min(white) AS white, min(black) AS black FROM n
       GROUP BY corpus_id, game_id HAVING count(*) = 1),
s AS (SELECT ug.*, 'white' AS side, white AS player, white_elo AS elo,
        result = '1-0' AS won, result = '0-1' AS lost FROM ug JOIN un USING (corpus_id, game_id)
      UNION ALL
      SELECT ug.*, 'black', black, black_elo, result = '0-1', result = '1-0'
      FROM ug JOIN un USING (corpus_id, game_id)),
ps AS (SELECT * FROM s WHERE player NOT IN ('', '?'))
"""

OPENING_STATS_BY_PLAYER_SQL = f"""
WITH {_SIDES}
SELECT corpus_id, player, side, eco, opening_name, count(*)::BIGINT AS game_count,
  (count(*) FILTER (WHERE won))::DOUBLE / count(*) AS win_rate,
  (count(*) FILTER (WHERE result = '1/2-1/2'))::DOUBLE / count(*) AS draw_rate,
  (count(*) FILTER (WHERE lost))::DOUBLE / count(*) AS loss_rate
FROM ps WHERE eco <> '' GROUP BY corpus_id, player, side, eco, opening_name
"""

PLAYER_REPORTS_SQL = f"""
WITH {_SIDES},
r AS (SELECT corpus_id, player, count(*)::BIGINT AS games, (count(*) FILTER (WHERE won))::BIGINT AS wins,
        (count(*) FILTER (WHERE result = '1/2-1/2'))::BIGINT AS draws,
        (count(*) FILTER (WHERE lost))::BIGINT AS losses, max(elo) AS peak_elo
      FROM ps GROUP BY corpus_id, player),
cl AS ({PLY_CENTIPAWN_LOSS_SQL}),
tt AS ({PLY_THINK_TIMES_SQL}),
a AS (SELECT corpus_id, player, count(*)::BIGINT AS moves, avg(loss) AS avg_centipawn_loss,
        avg(CASE WHEN is_blunder THEN 1.0 ELSE 0.0 END) AS blunder_rate
      FROM ps JOIN cl USING (corpus_id, game_id, side) GROUP BY corpus_id, player),
t AS (SELECT corpus_id, player, avg(think_with_increment_ms) AS avg_think_ms
      FROM ps JOIN tt USING (corpus_id, game_id, side) GROUP BY corpus_id, player)
SELECT corpus_id, player, games, wins, draws, losses, peak_elo, coalesce(moves, 0) AS moves,
  avg_centipawn_loss, blunder_rate, avg_think_ms
FROM r LEFT JOIN a USING (corpus_id, player) LEFT JOIN t USING (corpus_id, player)
"""

ACCURACY_OUTLIERS_SQL = f"""
WITH {_SIDES},
cl AS ({PLY_CENTIPAWN_LOSS_SQL}),
f AS (SELECT corpus_id, game_id, side, player, time_control, avg(loss) AS loss,
        CASE WHEN elo < 1200 THEN 0 WHEN elo < 1600 THEN 1 WHEN elo < 2000 THEN 2 WHEN elo < 2400 THEN 3 ELSE 4 END AS band
      FROM ps JOIN cl USING (corpus_id, game_id, side)
      WHERE elo IS NOT NULL AND abs(prev_eval) < 90000 AND abs(eval_cp) < 90000
      GROUP BY corpus_id, game_id, side, player, time_control, elo),
peers AS (SELECT time_control, band, avg(loss) AS m, stddev_samp(loss) AS s FROM f GROUP BY time_control, band)
SELECT player, count(*)::BIGINT AS performances, avg(loss) AS avg_loss, avg(m) AS peer_loss,
  sum((m - loss) / s) / sqrt(count(*)) AS deviation
FROM f JOIN peers USING (time_control, band) WHERE s >= 0.000001 GROUP BY player
"""

REPERTOIRE_ADVICE_SQL = f"""
WITH {_SIDES}, {_LOSS},
mv AS (SELECT corpus_id, game_id, side, uci, loss, {_nfen('fen_before')} AS normalized_fen FROM l WHERE uci <> ''),
rec AS (SELECT normalized_fen, uci, count(DISTINCT (corpus_id, game_id))::BIGINT AS games, avg(loss) AS loss
        FROM mv GROUP BY normalized_fen, uci),
own AS (SELECT player, normalized_fen, uci, count(DISTINCT (corpus_id, game_id))::BIGINT AS games, avg(loss) AS avg_loss
        FROM mv JOIN ps USING (corpus_id, game_id, side) GROUP BY player, normalized_fen, uci),
c AS (SELECT own.*, b.uci AS better_uci, b.games AS better_games, b.loss AS better_avg_loss,
        row_number() OVER (PARTITION BY player, own.normalized_fen, own.uci
                           ORDER BY b.loss, b.games DESC, b.uci COLLATE "C") AS place
      FROM own JOIN rec ON rec.normalized_fen = own.normalized_fen AND rec.uci = own.uci
      JOIN rec b ON b.normalized_fen = own.normalized_fen AND b.uci <> own.uci AND b.games >= 5 AND b.loss < rec.loss
      WHERE own.games >= 3)
SELECT * EXCLUDE (place) FROM c WHERE place = 1
"""
