"""The operators applied to stored tables, ``(spark, root) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kibitz.llm import (decontaminate, graph_index, line_dedup, mixing, near_dedup, passage_dedup, quality, top_k,
                        toxicity, url_filter, warc)
from kibitz.llm.storage import shared_folder, stored

URL_RULES = """VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
    ('net', '/es/', 'block'), ('net', '/fr/', 'block') AS rules(host, path, verdict)"""


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}.parquet")


def fold(doc_id: str, folds: int) -> Column:
    """Remainder that decides whether a document is held out from training."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def judged_urls(spark: SparkSession, root: str) -> DataFrame:
    """Verdict and deciding rule of every page's URL."""
    pages = read(spark, root, "pages").select("page_id", "url")
    rules = spark.sql(f"SELECT * FROM {URL_RULES}")
    return url_filter.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document; a third of the labels is held out from training."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    labels = read(spark, root, "labels").where(fold("doc_id", 3) != 1).select("doc_id", "quality")
    model = quality.fit_quality(docs, labels)
    return quality.score_quality(docs, model, keep_text=False).select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), F.col("quality").alias("score"),
        (F.col("quality") >= 0.5).cast("int").alias("predicted"))


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that lie inside phrases of benchmark items, and which items."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    found = decontaminate.find_test_items(docs, read(spark, root, "benchmark"), keep_text=False)
    hit = decontaminate.hit_words(F.col("matches.spans"))
    return found.select(
        "doc_id", F.col("matches.n_words").alias("n_words"), hit.alias("n_hit"),
        F.size("matches.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("matches.items"), ",").cast("binary"), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five vectors with the largest inner product for every fiftieth vector."""
    vectors = read(spark, root, "embeddings").select("vec_id", top_k.fixed_point(F.col("embedding")).alias("vector"))
    found = top_k.top_k(vectors, vectors.where("vec_id % 50 = 0"), 5, "vec_id")
    return found.select(F.col("query_id").cast("long").alias("query_id"), "rank",
                        F.col("id").cast("long").alias("vec_id"), "score")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages below the session's checkpoint folder and list the records read back."""
    folder = shared_folder(spark)
    pages = read(spark, root, "pages").select("page_id", "url", "html")
    archives = stored(warc.write_archives(warc.payload_roles(pages), folder))
    files = max(1, archives.count())
    records = warc.read_archives(spark, folder, archives.repartition(files), payload=False)
    kind = pages.schema["page_id"].dataType
    return records.select(F.col("page_id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest",
                          "record_type", F.col("refers_to").cast(kind).alias("refers_to"))


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix with weighted sources takes of every document."""
    docs = read(spark, root, "documents").select("doc_id", "text", "source")
    return mixing.plan_mix(docs).select(
        "doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.size") * F.col("mix.copies")).alias("taken"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group of near-duplicates of every document, by shingles of four words."""
    groups = near_dedup.near_duplicates(read(spark, root, "documents"), shingle_words=4)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def line_deduplicated(spark: SparkSession, root: str) -> DataFrame:
    """Lines dropped from every document as repeats, and a digest of what is left."""
    docs = line_dedup.drop_repeated_lines(read(spark, root, "documents").select("doc_id", "text"))
    return docs.select("doc_id", F.col("lines.total").alias("n_lines"), F.col("lines.dropped").alias("n_dropped"),
                       F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def passage_deduplicated(spark: SparkSession, root: str) -> DataFrame:
    """Passages cut from every document as repeats, by character offsets, and a digest of what is left."""
    docs = passage_dedup.drop_repeated_passages(read(spark, root, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the labels is held out from training."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    labels = read(spark, root, "labels").where(fold("doc_id", 5) != 0).select("doc_id", "toxic")
    model = toxicity.fit_toxicity(docs, labels)
    return toxicity.score_toxicity(docs, model, keep_text=False).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five vectors found nearest by angle to every fiftieth vector."""
    vectors = read(spark, root, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    index = graph_index.build_index(vectors, "vec_id")
    found = graph_index.nearest(index, vectors.where("vec_id % 50 = 0"), 5, "vec_id")
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
