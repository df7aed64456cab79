"""URL filters: allow and block rules on host suffixes and path prefixes.

Each URL is expanded into the (host suffix, path prefix) expressions that a
rule could name.  Expressions meet rules in an equi-join on short hash
prefixes, full digests confirm the match, and the longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kibitz.llm.texts import column, join_grouped

UPPER, LOWERED = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PREFIX_DIGITS = 8


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, "^(?s).*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWERED), F.lit(""))


def url_path(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, "^(?s).*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(expression: Column) -> Column:
    return F.sha2(expression.cast("binary"), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to each page.

    ``rules`` has columns host, path and verdict (``allow`` or ``block``).  A rule
    fits its host and all subdomains if the URL's path starts with the rule's.
    The longest fitting rule (host and path together) wins, then the longer host,
    then ``block``.  Without a fitting rule, as for a null URL or one without
    ``://``, ``rule`` is null and the verdict is ``default``.  Every input row
    stays, repeated ones too; input columns with the added names are replaced.

    The lengths that occur in the rules bound the expansion: only host suffixes
    with as many labels, and path prefixes as long, as those of some rule.
    """
    added = ("host", "path", "rule", "verdict")
    rules = rules.where("host is not null and path is not null and verdict is not null").select(
        F.translate("host", UPPER, LOWERED).alias("_host"), F.col("path").alias("_path"), F.col("verdict").alias("_verdict"))
    labels = F.size(F.split("_host", "\\."))
    shapes = rules.select(F.collect_set(labels), F.collect_set(F.length("_path"))).first()
    label_counts = F.array(*(F.lit(n) for n in sorted(shapes[0]))).cast("array<int>")
    path_lengths = F.array(*(F.lit(n) for n in sorted(shapes[1]))).cast("array<int>")

    # In a struct, the pages' columns can't clash with any name used here.
    names = [c for c in pages.columns if c not in added]
    pages = pages.select(F.struct(*(column(c) for c in names)).alias("_page"), column(url).alias("_url"))
    urls = pages.select("_url").where("_url is not null").distinct().select(
        "_url", url_host(F.col("_url")).alias("_h"), url_path(F.col("_url")).alias("_p"))
    hosts = F.transform(F.filter(label_counts, lambda n: n <= F.size(F.split("_h", "\\."))),
                        lambda n: F.array_join(F.slice(F.split("_h", "\\."), -n, n), "."))
    paths = F.transform(F.filter(path_lengths, lambda n: n <= F.length("_p")),
                        lambda n: F.substring(F.col("_p"), F.lit(1), n))
    expressions = (urls.where("_h != ''")
                   .select("_url", "_p", F.explode(hosts).alias("_suffix"))
                   .withColumn("_prefix", F.explode(paths))
                   .select("_url", _digest(F.concat("_suffix", F.lit("\n"), "_prefix")).alias("_seen"))
                   .withColumn("_short", F.substring("_seen", 1, PREFIX_DIGITS)))
    listed = (rules.withColumn("_full", _digest(F.concat("_host", F.lit("\n"), "_path")))
              .withColumn("_short", F.substring("_full", 1, PREFIX_DIGITS)))
    decided = (expressions.join(listed, "_short").where("_seen = _full")
               .groupBy("_url").agg(F.max(F.struct(
                   (F.length("_host") + F.length("_path")).alias("length"), F.length("_host").alias("host_length"),
                   F.col("_verdict").alias("verdict"), F.concat("_host", "_path").alias("rule"))).alias("_best")))
    # One URL can stand in very many rows.
    return join_grouped(pages, decided, ["_url"], "left").select(
        *(F.col("_page").getField(c).alias(c) for c in names), url_host(F.col("_url")).alias("host"),
        url_path(F.col("_url")).alias("path"), F.col("_best.rule").alias("rule"),
        F.coalesce("_best.verdict", F.lit(default)).alias("verdict"))
