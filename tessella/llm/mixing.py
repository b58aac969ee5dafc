"""Mixing sources to target weights by weighted sampling without replacement.

Each source has a target number of words. As many whole passes over the source
as fit come first. The rest is filled in the order of Efraimidis-Spirakis keys:
``-ln(u) / weight`` for a uniform ``u`` of each document, smallest first, until
the words before a document reach the budget. ``u`` is a keyed hash of the id, so
runs agree.

Running totals need no task that holds a whole source: keys fall into a fixed
number of ranges, the totals of the ranges are summed first, and only documents
of one range are ordered together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessella.llm.text import word_count
from tessella.session import fresh_folder
from tessella.sources.sinks import stage

# Ranges of sampling keys per source.
KEY_RANGES = 4096


def source_targets(sizes: DataFrame, weights: list[float], share: float, limit: float) -> DataFrame:
    """``(source, source_size, target)`` from rows with ``source`` and ``size``.

    Sources in code point order, null last, take the weights in turn and share
    ``share`` times all words by weight. No target exceeds ``limit`` times its
    source; what is cut off is shared again by weight. So a target is
    ``min(limit * size, level * weight)``, and the level is the largest that the
    sources still below their limit give when those that fill up first are full.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    # One row per source from here on.
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    sources = totals.select(
        "source", "source_size", F.get(F.array(*map(F.lit, weights)), turn).cast("double").alias("_weight"),
        (F.col("source_size") * F.lit(float(limit))).alias("_most"),
    )
    by_fill = Window.orderBy(F.col("_most") / F.col("_weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy(F.lit(0))
    full = F.coalesce(F.sum("_most").over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    others = F.sum("_weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) * F.lit(share) - full) / others
    return sources.withColumn("_level", level).select(
        "source", "source_size",
        F.least("_most", F.col("_weight") * F.max("_level").over(everything)).alias("target"),
    )


def mix(
    docs: DataFrame,
    weights: list[float],
    share: float = 1.5,
    limit: float = 2.0,
    seed: int = 7,
    quality: DataFrame | None = None,
    whole_documents: bool = False,
) -> DataFrame:
    """``(doc_id, size, source_size, target, taken)`` for every row of ``docs``.

    ``docs`` has ``doc_id``, ``text`` and ``source``; ``quality`` has one positive
    sampling ``weight`` per ``doc_id`` (1 where missing). ``taken`` counts the
    words the mix takes of a document, repeated passes included. The document
    in which a source's budget ends gives only the words that are left, or with
    ``whole_documents`` all of its words if at least half of them fit. Null or blank
    texts have size 0 and give nothing; a null source is a source of its own.
    Rows repeated under one id are sampled one by one.
    """
    spark = docs.sparkSession
    # Only ids and sizes meet the weights; texts stay where they are read.
    sized = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.col("source").cast("string").alias("source"),
        word_count(F.col("text")).alias("size"),
    )
    weight = F.lit(1.0)
    if quality is not None:
        sized = sized.join(quality.select("doc_id", F.col("weight").alias("_weight")), "doc_id", "left")
        weight = F.greatest(F.coalesce("_weight", F.lit(1.0)), F.lit(1e-6))
    uniform = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    sized = sized.select("doc_id", "source", "size", (-F.log(uniform) / weight).alias("_key"))
    # exp(-key) lies between 0 and 1, so its ranges are those of the key.
    sized = sized.withColumn("_range", F.floor((1 - F.exp(-F.col("_key"))) * KEY_RANGES))
    sized = stage(sized, fresh_folder(spark, "document-sizes"))
    targets = source_targets(sized, weights, share, limit)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-12)).otherwise(F.lit(0))
    budgets = targets.withColumn("_passes", passes).withColumn(
        "_budget", F.round(F.col("target") - F.col("_passes") * F.col("source_size")).cast("bigint")
    )
    earlier = Window.partitionBy("source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (
        sized.groupBy("source", "_range").agg(F.sum("size").alias("_words"))
        .select("source", "_range", F.coalesce(F.sum("_words").over(earlier), F.lit(0)).alias("_start"))
        .join(budgets.withColumnRenamed("source", "_of"), F.col("source").eqNullSafe(F.col("_of"))).drop("_of")
    )
    ranges = ranges.withColumnsRenamed({"source": "_of", "_range": "_in"})
    here = Window.partitionBy("source", "_range").orderBy("_key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = sized.withColumn("_upto", F.sum("size").over(here)).join(
        ranges, F.col("source").eqNullSafe(F.col("_of")) & (F.col("_range") == F.col("_in"))
    )
    left = F.col("_budget") - (F.col("_start") + F.col("_upto") - F.col("size"))
    if whole_documents:
        rest = F.when(2 * left >= F.col("size"), F.col("size")).otherwise(F.lit(0))
    else:
        rest = F.greatest(F.lit(0), F.least(left, F.col("size")))
    taken = (F.col("_passes") * F.col("size") + rest).cast("bigint")
    return placed.select("doc_id", "size", "source_size", "target", taken.alias("taken"))


def mixed_documents(docs: DataFrame, weights: list[float], **options) -> DataFrame:
    """The documents of the mix, each as often as it is taken, with the columns of ``docs``.

    Documents stay whole; those without words are left out. Rows that share an
    id are taken as one document.
    """
    taken = mix(docs, weights, whole_documents=True, **options).where("taken > 0")
    copies = taken.groupBy("doc_id").agg(F.max(F.col("taken") / F.col("size")).cast("int").alias("_copies"))
    rows = docs.dropDuplicates(["doc_id"]).join(copies, "doc_id")
    return rows.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*docs.columns)
