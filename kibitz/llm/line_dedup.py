"""Line deduplication across documents.

Lines are normalised and digested; per digest the number of documents is found from
the smallest and largest document id, which combine before the shuffle.  Only
positions of lines to drop return to the documents, which are reassembled from
the rest.  All of it is Spark SQL.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kibitz.llm.texts import column, join_grouped

MIN_LENGTH = 10
BLANKS = " \t\n\x0b\x0c\r"


def _body(text: str) -> Column:
    """Tells rows with equal ids but different texts apart."""
    return F.xxhash64(column(text))


def repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   min_length: int = MIN_LENGTH) -> DataFrame:
    """(doc_id, body, line) of each line whose key an earlier document holds; lines count from 0.

    A key is the line without blanks at both ends, A-Z lower-cased; keys of fewer
    than ``min_length`` characters never count.  Earlier means a smaller id.
    ``body`` is a hash of the document's text.
    """
    source = docs.where(column(doc_id).isNotNull() & column(text).isNotNull())
    lines = source.select(column(doc_id).alias("doc_id"), _body(text).alias("body"),
                          F.posexplode(F.split(column(text), "\n")).alias("line", "content"))
    trimmed = F.btrim("content", F.lit(BLANKS))
    # Only A-Z change; where all characters are ASCII, lower() does just that and is much faster.
    key = F.when(F.octet_length(trimmed) == F.length(trimmed), F.lower(trimmed)).otherwise(
        F.translate(trimmed, string.ascii_uppercase, string.ascii_lowercase))
    lines = lines.where(F.length(trimmed) >= min_length).select(
        "doc_id", "body", "line", F.unhex(F.left(F.sha2(key, 256), F.lit(32))).alias("key"))
    shared = (lines.groupBy("key").agg(F.min("doc_id").alias("keeper"), F.max("doc_id").alias("latest"))
              .where("keeper < latest").select("key", "keeper"))
    return join_grouped(lines, shared, ["key"]).where("doc_id > keeper").select("doc_id", "body", "line")


def drop_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                        min_length: int = MIN_LENGTH) -> DataFrame:
    """Documents with repeated lines taken out of ``text``, and struct ``lines``: total, dropped.

    Each key of at least ``min_length`` characters stays only in the smallest
    document id that holds it, there with all its lines.  Other lines stay in
    order.  Null or empty texts are one empty line and become empty.  Documents
    with a null id keep all lines; rows with equal ids count as one document, but each
    loses lines of its own text only.
    Other columns stay; a column ``lines`` is replaced.
    """
    drops = (repeated_lines(docs, doc_id, text, min_length)
             .groupBy(F.col("doc_id").alias("_id"), F.col("body").alias("_body")).agg(F.collect_set("line").alias("_drops")))
    split = F.split(F.coalesce(column(text), F.lit("")), "\n")
    numbers = F.sequence(F.lit(0), F.size(split) - 1)
    kept = F.array_except(numbers, F.col("_drops"))
    rest = F.when(F.col("_drops").isNull(), F.coalesce(column(text), F.lit(""))).otherwise(
        F.array_join(F.transform(kept, lambda n: F.get(F.col("_split"), n)), "\n"))
    others = [c for c in docs.columns if c != "lines"]
    same = (column(doc_id) == F.col("_id")) & (_body(text) == F.col("_body"))
    joined = docs.join(drops, same, "left").withColumn("_split", split)
    return joined.select(
        *(rest.alias(c) if c == text else column(c) for c in others),
        F.struct(F.size("_split").cast("long").alias("total"),
                 F.coalesce(F.size("_drops"), F.lit(0)).cast("long").alias("dropped")).alias("lines"))
