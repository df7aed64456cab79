"""Expected-result SQL (DuckDB dialect) for splitting raw PGN lines into game texts."""

_LINES = """
l0 AS (SELECT DISTINCT ON (file_name, line_no) file_name, line_no, corpus_id,
         regexp_replace(regexp_replace(line, '^' || chr(65279), ''), chr(13) || '$', '') AS line
       FROM pgn_lines),
l AS (SELECT *, NOT regexp_matches(line, '\\S') AS blank, starts_with(line, '[') AS tag FROM l0)
"""

_EVENT_GAMES = _LINES + """,
n AS (SELECT *, sum(CASE WHEN starts_with(line, '[Event ') THEN 1 ELSE 0 END)
        OVER (PARTITION BY file_name ORDER BY line_no) AS game_no FROM l)
"""

_TAG_GAMES = _LINES + """,
pv AS (SELECT *, last_value(CASE WHEN NOT blank THEN tag END IGNORE NULLS)
         OVER (PARTITION BY file_name ORDER BY line_no
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_tag FROM l),
n AS (SELECT *, sum(CASE WHEN tag AND NOT coalesce(prev_tag, false) THEN 1 ELSE 0 END)
        OVER (PARTITION BY file_name ORDER BY line_no) AS game_no FROM pv)
"""

_TEXTS = """,
b AS (SELECT file_name, game_no, any_value(corpus_id) AS corpus_id,
        min(line_no) FILTER (WHERE NOT blank) AS first_nb, max(line_no) FILTER (WHERE NOT blank) AS last_nb
      FROM n WHERE game_no > 0 GROUP BY file_name, game_no),
t AS (SELECT b.corpus_id, n.file_name, n.game_no, b.first_nb AS first_line_no,
        string_agg(n.line, chr(10) ORDER BY n.line_no) AS pgn,
        bool_or(regexp_matches(n.line, '^\\[(\\w+)\\s+"(.*)"\\]\\s*$')) AS has_tag
      FROM n JOIN b USING (file_name, game_no)
      WHERE n.line_no BETWEEN b.first_nb AND b.last_nb GROUP BY ALL)
"""

SPLIT_PGN_GAMES_SQL = "WITH " + _EVENT_GAMES + _TEXTS + """
SELECT corpus_id, file_name, game_no::INTEGER AS game_no, first_line_no, pgn FROM t
"""

SPLIT_GAMES_BY_TAGS_SQL = "WITH " + _TAG_GAMES + _TEXTS + """
SELECT corpus_id, file_name, game_no::INTEGER AS game_no, first_line_no, pgn FROM t WHERE has_tag
"""

RAW_DUPLICATE_GAMES_SQL = "WITH " + _TAG_GAMES + _TEXTS + """,
d AS (SELECT corpus_id, file_name, first_line_no, regexp_replace(pgn, '\\s+', '', 'g') AS body
      FROM t WHERE has_tag)
SELECT corpus_id, arg_min(file_name, (file_name COLLATE "C", first_line_no)) AS first_file,
  arg_min(first_line_no, (file_name COLLATE "C", first_line_no)) AS first_line_no,
  count(*)::BIGINT AS copies, count(DISTINCT file_name)::BIGINT AS files
FROM d GROUP BY corpus_id, body HAVING count(*) >= 2
"""

_DATE = r"^([0-9]{4})[./-]([0-9]{1,2})[./-]([0-9]{1,2})$"

FILE_ARRIVAL_SQL = "WITH " + _TAG_GAMES + _TEXTS + """,
tg AS (SELECT n.file_name, n.game_no,
         arg_max(regexp_extract(line, '^\\[UTCDate\\s+"(.*)"\\]\\s*$', 1), line_no)
           FILTER (WHERE regexp_matches(line, '^\\[UTCDate\\s+"(.*)"\\]\\s*$')) AS utc,
         arg_max(regexp_extract(line, '^\\[Date\\s+"(.*)"\\]\\s*$', 1), line_no)
           FILTER (WHERE regexp_matches(line, '^\\[Date\\s+"(.*)"\\]\\s*$')) AS dt
       FROM n JOIN t USING (file_name, game_no) WHERE t.has_tag GROUP BY ALL),
gd AS (SELECT file_name, coalesce(utc, dt) AS v FROM tg),
gdd AS (SELECT file_name, CASE WHEN regexp_matches(v, '""" + _DATE + """')
          THEN TRY_CAST(regexp_extract(v, '""" + _DATE + """', 1) || '-' ||
                        lpad(regexp_extract(v, '""" + _DATE + """', 2), 2, '0') || '-' ||
                        lpad(regexp_extract(v, '""" + _DATE + """', 3), 2, '0') AS DATE) END AS d
        FROM gd),
pf AS (SELECT file_name, count(*) AS games, max(d) AS newest FROM gdd GROUP BY file_name),
fl AS (SELECT file_name, any_value(corpus_id) AS corpus_id, count(*) AS n_rows,
         count(DISTINCT line_no) AS lines, max(landed_at) AS landed_at
       FROM pgn_lines GROUP BY file_name)
SELECT fl.file_name, fl.corpus_id, fl.lines::BIGINT AS lines,
  (fl.n_rows - fl.lines)::BIGINT AS repeated_rows, coalesce(pf.games, 0)::BIGINT AS games,
  pf.newest AS newest_game_date, fl.landed_at,
  date_diff('day', pf.newest, CAST(fl.landed_at AS DATE))::INTEGER AS lag_days
FROM fl LEFT JOIN pf USING (file_name)
"""
