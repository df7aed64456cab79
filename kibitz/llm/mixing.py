"""Mix sources to target weights by repeating documents.

Words are summed per source; a source's repetition rate is its target divided
by its size.  Each document is taken ``floor(rate)`` times, and once more if its
seeded hash falls below the rate's fraction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def word_count(text: Column) -> Column:
    """Number of runs of characters other than blanks (space, tab to carriage return); null gives 0."""
    marks = F.regexp_replace(text, "[^\\x20\\x09-\\x0D]+", "w")
    return F.coalesce(F.length(marks) - F.length(F.translate(marks, "w", "")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, max_rate: float = 3.0) -> DataFrame:
    """Target per source, from (source, source_size, weight): the total size shared by weight.

    No target exceeds ``max_rate`` times its source's size; what a source can't
    take goes to the others by weight.  Sources are filled in order of the level
    at which they reach their limit, so one running sum finds the final level.
    The table has one row per source.
    """
    limit = F.col("source_size") * max_rate
    full_at = F.coalesce(F.try_divide(limit, F.col("weight")), F.lit(float("inf")))
    filled = Window.orderBy(full_at, "source")
    everything = Window.partitionBy()
    levels = sizes.withColumns({
        "_limit": limit,
        "_total": F.sum("source_size").over(everything),
        "_weights_left": F.sum("weight").over(everything) - F.coalesce(
            F.sum("weight").over(filled.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        "_limits_before": F.coalesce(
            F.sum(limit).over(filled.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)),
    }).withColumn("_level", F.try_divide(F.col("_total") - F.col("_limits_before"), F.col("_weights_left")))
    # The first source that stays below its limit fixes the level of it and all after it.
    open_level = F.min(F.when(F.col("_level") * F.col("weight") <= F.col("_limit"),
                              F.struct(full_at.alias("full_at"), "_level"))).over(everything)
    return levels.withColumn("target", F.least(
        F.col("_limit"), F.coalesce(open_level["_level"] * F.col("weight"), F.col("_limit")))).select(
        *sizes.columns, "target")


def cycled_weights(sizes: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """Weight the sources in code point order, null last, by repeating ``weights``."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sizes.withColumn("weight", F.element_at(
        F.array(*(F.lit(w) for w in weights)), (rank % len(weights) + 1).cast("int")))


def plan_mix(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
             weights: DataFrame | None = None, max_rate: float = 3.0, seed: int = 17) -> DataFrame:
    """Documents with struct ``mix``: size, source_size, target and copies.

    ``weights`` holds (source, weight); without it the sources are weighted by
    :func:`cycled_weights`.  A source absent from ``weights`` gets no copies.
    Null sources form a source of their own.  Documents without words, and rows
    with a null id, follow the same rule; equal ids get equal decisions.  An
    existing column ``mix`` is replaced.
    """
    sized = docs.drop("mix").withColumn("_size", word_count(F.col(text)))
    sizes = sized.groupBy(F.col(source).alias("source")).agg(F.sum("_size").alias("source_size"))
    if weights is None:
        weighted = cycled_weights(sizes)
    else:
        given = weights.select(F.col("source").alias("_source"), F.col("weight").cast("double"))
        weighted = sizes.join(given, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    targets = source_targets(weighted, max_rate).select(
        F.col("source").alias("_source"), F.col("source_size").alias("_source_size"), F.col("target").alias("_target"))
    rate = F.coalesce(F.col("_target") / F.nullif(F.col("_source_size"), F.lit(0)), F.lit(0.0))
    share = F.pmod(F.xxhash64(F.lit(seed), F.col(doc_id)), F.lit(1 << 53)) / float(1 << 53)
    copies = (F.floor(rate) + F.when(share < rate - F.floor(rate), 1).otherwise(0)).cast("long")
    # One row per source: without the hint, Spark may gather all texts of a source in one task.
    return (sized.join(F.broadcast(targets), F.col(source).eqNullSafe(F.col("_source")), "left")
            .withColumn("mix", F.struct(
                F.col("_size").alias("size"), F.col("_source_size").alias("source_size"),
                F.col("_target").alias("target"), F.coalesce(copies, F.lit(0)).alias("copies")))
            .select(*docs.drop("mix").columns, "mix"))


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: every document as often as :func:`plan_mix` decides, same columns."""
    planned = plan_mix(docs, **options)
    return (planned.where("mix.copies > 0")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("mix.copies"))))
            .select(*docs.columns))
