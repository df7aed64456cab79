"""Expected-result SQL (DuckDB dialect) for the streaming queries: once every row
has arrived, each equals its batch report."""

from kibitz.plans.reports_sql import CORPUS_TOTALS_SQL, OPENING_STATS_SQL, TRICKY_POSITIONS_SQL

STREAM_OPENING_STATS_SQL = OPENING_STATS_SQL

STREAM_CORPUS_TOTALS_SQL = f"""
SELECT * FROM ({CORPUS_TOTALS_SQL}) WHERE total_games > 0
"""

STREAM_TRICKY_POSITIONS_SQL = TRICKY_POSITIONS_SQL
