"""Streaming jobs.  Each ``run_*`` function starts a query with a checkpoint and
waits for it; the ``*_result`` helpers read the maintained result as a batch
DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kibitz import schemas
from kibitz.functions import fen as fenf
from kibitz.functions import results as res
from kibitz.operators import ingest as ing
from kibitz.operators.reports import loss_rows
from kibitz.sources import sinks

GAME_BUCKETS = 64


def _with(schema: T.StructType, *extra: tuple[str, str]) -> T.StructType:
    out = T.StructType(list(schema.fields))
    for name, kind in extra:
        out = out.add(name, kind)
    return out


def _run(stream_writer, checkpoint: str, available_now: bool = True,
         timeout_s: float | None = None) -> None:
    w = stream_writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    q = w.start()
    q.awaitTermination(timeout_s)
    if q.exception() is not None:
        raise q.exception()


def _reader(spark: SparkSession, schema: T.StructType, max_files_per_trigger: int | None,
            options: dict | None):
    reader = spark.readStream.schema(schema).options(**(options or {}))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader


def _replace(path: str):
    """A foreachBatch function writing the whole (small) result table each batch."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


# --------------------------------------------------------------------------- games

def distinct_rows(df: DataFrame) -> DataFrame:
    """Drop exact repeats across micro-batches.  The deduplication state keeps a
    16-byte digest of each row (its JSON form, nulls included) rather than the
    whole row."""
    digest = F.md5(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}))
    return df.withColumn("_row", digest).dropDuplicates(["_row"]).drop("_row")


def streaming_opening_stats(games: DataFrame) -> DataFrame:
    """Openings report over a stream of games; exact repeats count once across batches."""
    g = distinct_rows(games).where(F.col("eco") != "")
    return g.groupBy("corpus_id", "eco", "opening_name").agg(*res.result_rates())


def streaming_corpus_totals(games: DataFrame) -> DataFrame:
    """Corpus totals over a stream of games; exact repeats count once across batches."""
    g = distinct_rows(games)
    known = F.when(F.col("year_month") != "unknown", F.col("year_month"))
    a = g.groupBy("corpus_id").agg(
        F.count(F.lit(1)).alias("total_games"),
        F.count_if(res.is_draw("result")).alias("_draws"),
        F.avg("ply_count").alias("_avg_ply"),
        F.min(known).alias("_kmin"), F.max(known).alias("_kmax"),
        F.min("year_month").alias("_min"), F.max("year_month").alias("_max"))
    return a.select("corpus_id", "total_games",
                    (F.col("_draws") / F.col("total_games")).alias("draw_rate"),
                    F.col("_avg_ply").cast("double").alias("avg_ply_count"),
                    F.coalesce("_kmin", "_min").alias("date_from"),
                    F.coalesce("_kmax", "_max").alias("date_to"))


def run_game_aggregate(spark: SparkSession, source: str, out: str, checkpoint: str,
                       aggregate, max_files_per_trigger: int | None = None,
                       options: dict | None = None) -> None:
    """Run ``aggregate`` (one of the streaming_* functions above) over the games
    Parquet files landing in ``source``, keeping the result table at ``out``."""
    reader = _reader(spark, schemas.GAMES, max_files_per_trigger, options)
    stream = aggregate(reader.parquet(source))
    _run(stream.writeStream.outputMode("complete").foreachBatch(_replace(out)), checkpoint)


# --------------------------------------------------------------------------- landing

def _land(batch: DataFrame, batch_id: int, path: str) -> list[int]:
    """Store a micro-batch under ``path/bucket=B/batch_id=N`` (the batch must carry a
    ``bucket`` column); a retried batch rewrites the same partitions.  Returns
    the buckets it touched (at most GAME_BUCKETS numbers)."""
    sinks._overwrite(batch.withColumn("batch_id", F.lit(batch_id)), path, ["bucket", "batch_id"])
    return [r.bucket for r in batch.select("bucket").distinct().collect()]


def _landed(spark: SparkSession, path: str, schema: T.StructType, buckets: list[int]) -> DataFrame:
    """Landed rows of the given buckets only; the bucket filter prunes partitions,
    so a batch reads its buckets' history, not everything landed so far."""
    full = _with(schema, ("bucket", "integer"), ("batch_id", "long"))
    return (spark.read.schema(full).parquet(path)
            .where(F.col("bucket").isin(*buckets)).drop("batch_id"))


# --------------------------------------------------------------------------- ingestion

def run_ingest_stream(spark: SparkSession, source: str, specs: DataFrame, store: str,
                      checkpoint: str, max_files_per_trigger: int | None = None,
                      options: dict | None = None) -> None:
    """Ingest raw PGN lines as they land.

    Each micro-batch is landed, then every file it touched is re-ingested from
    all of its landed lines and its games and plies are replaced together, also
    by none, so a file delivered twice or a restarted batch never yields a game
    twice, and a file's games are complete once all of its lines have landed.
    """
    reader = _reader(spark, schemas.PGN_LINES, max_files_per_trigger, options)
    lines = reader.parquet(source)

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("bucket", _bucket("file_name"))
        buckets = _land(batch, batch_id, f"{store}/landed")
        files = batch.select("file_name").distinct()
        landed = (_landed(batch.sparkSession, f"{store}/landed", schemas.PGN_LINES, buckets)
                  .drop("bucket").join(files, "file_name", "left_semi"))
        kept = ing.kept_games(landed, specs)
        sinks.replace_together({"games": kept.select(*ing.assemble.GAME_COLUMNS, "file_name"),
                                "plies": ing.plies_table(kept, extra=["file_name"])},
                               store, files, key="file_name")

    _run(lines.writeStream.foreachBatch(process), checkpoint)


def ingested_games(spark: SparkSession, store: str) -> DataFrame:
    return sinks.read_together(spark, store, "games", key="file_name").select(*schemas.GAMES.names)


# --------------------------------------------------------------------------- tricky

def _bucket(col: str = "game_id") -> F.Column:
    return F.pmod(F.xxhash64(col), F.lit(GAME_BUCKETS)).cast("int")


def _contributions(plies: DataFrame, games: DataFrame) -> DataFrame:
    """Per corpus, game bucket and position: the sums the tricky report is made of."""
    rows = loss_rows(plies, games)
    think = F.when(F.col("prev_clock").isNotNull(),
                   F.greatest(F.lit(0), F.col("prev_clock") - F.col("clock_ms")))
    return (rows.select("corpus_id", _bucket().alias("bucket"),
                        fenf.normalize_fen("fen_before").alias("normalized_fen"),
                        "loss", "is_blunder", think.alias("_think"))
            .groupBy("corpus_id", "bucket", "normalized_fen")
            .agg(F.count(F.lit(1)).alias("moves"), F.sum("loss").alias("loss_sum"),
                 F.count_if("is_blunder").alias("blunders"), F.sum("_think").alias("think_sum"),
                 F.count("_think").alias("think_n")))


def run_tricky_stream(spark: SparkSession, source: str, games: DataFrame, store: str,
                      checkpoint: str, max_files_per_trigger: int | None = None,
                      options: dict | None = None) -> None:
    """Maintain the tricky-positions sums as plies land, in any order.

    A ply's loss depends on the game's earlier retained plies, so each batch
    recomputes the game buckets it touched from all their landed plies and
    replaces those buckets' sums; late plies are therefore placed correctly
    however late they come.  The sums have one folder per bucket, however many
    corpora there are.
    """
    reader = _reader(spark, schemas.PLIES, max_files_per_trigger, options)
    plies = reader.parquet(source)

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("bucket", _bucket())
        buckets = _land(batch, batch_id, f"{store}/landed")
        landed = _landed(batch.sparkSession, f"{store}/landed", schemas.PLIES, buckets).drop("bucket")
        # Landing more plies never removes a loss row of a game (the first
        # retained ply stays without a previous one, the rest keep one), so a
        # touched bucket always has output and its partition is replaced.
        sums = sinks._clustered(_contributions(landed, games), ["bucket"])
        sinks._overwrite(sums, f"{store}/sums", ["bucket"])

    _run(plies.writeStream.foreachBatch(process), checkpoint)


def tricky_result(spark: SparkSession, store: str, min_support: int = 1) -> DataFrame:
    """The tricky-positions report from the maintained sums."""
    s = spark.read.parquet(f"{store}/sums")
    a = s.groupBy("corpus_id", "normalized_fen").agg(
        F.sum("moves").alias("support"), F.sum("loss_sum").alias("_loss"),
        F.sum("blunders").alias("_bl"), F.sum("think_sum").alias("_think"),
        F.sum("think_n").alias("_tn"))
    return a.select("corpus_id", "normalized_fen", F.col("support").cast("long").alias("support"),
                    (F.col("_loss") / F.col("support")).alias("avg_centipawn_loss"),
                    (F.col("_bl") / F.col("support")).alias("blunder_probability"),
                    F.coalesce(F.col("_think") / F.col("_tn"), F.lit(0.0)).alias("avg_think_time_ms")
                    ).where(F.col("support") >= min_support)
