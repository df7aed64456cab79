"""Explicit schemas of the stored tables.

Reading with these schemas keeps the column types fixed even when a folder is
empty or a file was written by an older job, and lets the Parquet reader prune
columns without inferring anything.
"""

from pyspark.sql import types as T

KEY = ["corpus_id", "game_id"]

GAMES = T.StructType([
    T.StructField("corpus_id", T.StringType()),
    T.StructField("game_id", T.StringType()),
    T.StructField("result", T.StringType()),
    T.StructField("eco", T.StringType()),
    T.StructField("opening_name", T.StringType()),
    T.StructField("white_elo", T.IntegerType()),
    T.StructField("black_elo", T.IntegerType()),
    T.StructField("time_control", T.StringType()),
    T.StructField("termination", T.StringType()),
    T.StructField("ply_count", T.IntegerType()),
    T.StructField("year_month", T.StringType()),
    T.StructField("rating_band", T.StringType()),
    T.StructField("game_date", T.DateType()),
    T.StructField("increment_ms", T.IntegerType()),
])

PLIES = T.StructType([
    T.StructField("corpus_id", T.StringType()),
    T.StructField("game_id", T.StringType()),
    T.StructField("ply", T.IntegerType()),
    T.StructField("side", T.StringType()),
    T.StructField("san", T.StringType()),
    T.StructField("uci", T.StringType()),
    T.StructField("fen_before", T.StringType()),
    T.StructField("eval_cp", T.IntegerType()),
    T.StructField("clock_ms", T.IntegerType()),
])

GAME_PLAYERS = T.StructType([
    T.StructField("corpus_id", T.StringType()),
    T.StructField("game_id", T.StringType()),
    T.StructField("white", T.StringType()),
    T.StructField("black", T.StringType()),
])

PGN_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("corpus_id", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

CORPUS_SPECS = T.StructType([
    T.StructField("corpus_id", T.StringType()),
    T.StructField("source_kind", T.StringType()),
    T.StructField("source_uri", T.StringType()),
    T.StructField("rating_band", T.StringType()),
    T.StructField("time_control", T.StringType()),
    T.StructField("date_from", T.StringType()),
    T.StructField("date_to", T.StringType()),
    T.StructField("sample_rate", T.DoubleType()),
    T.StructField("replay", T.BooleanType()),
    T.StructField("requested_at", T.TimestampType()),
])

JOB_RUNS = T.StructType([
    T.StructField("job_id", T.StringType()),
    T.StructField("corpus_id", T.StringType()),
    T.StructField("job_type", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("spark_application", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("started_at_ms", T.LongType()),
    T.StructField("finished_at_ms", T.LongType()),
])

ANALYSIS_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("corpus_id", T.StringType()),
    T.StructField("reports", T.StringType()),
    T.StructField("book_plies", T.IntegerType()),
    T.StructField("min_reach", T.IntegerType()),
    T.StructField("min_support", T.IntegerType()),
    T.StructField("job_id", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
])

SUMMARY_ITEM = T.ArrayType(T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("game_count", T.LongType()),
]))

TABLES = {
    "parsed_games": GAMES,
    "parsed_plies": PLIES,
    "game_players": GAME_PLAYERS,
    "pgn_lines": PGN_LINES,
    "corpus_specs": CORPUS_SPECS,
    "job_runs": JOB_RUNS,
    "analysis_requests": ANALYSIS_REQUESTS,
}
