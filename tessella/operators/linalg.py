"""Iterative linear algebra on sparse matrices: powers and power iteration.

Intermediate matrices and vectors are staged as Parquet in the shared folder
between steps. That keeps every step's plan short (no lineage growing with
the number of steps) and lets a lost executor re-read a finished step instead
of recomputing all earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessella.operators.blocks import multiply_blocked
from tessella.operators.matrix import multiply
from tessella.session import fresh_folder
from tessella.sources.sinks import stage


def square(m: DataFrame, dense: bool = False) -> DataFrame:
    """``M x M``, staged in the shared folder; ``dense`` multiplies dense blocks."""
    spark = m.sparkSession
    product = multiply_blocked(m, m) if dense else multiply(m, m)
    return stage(product, fresh_folder(spark, "matrix-square"))


def power_of_two(m: DataFrame, exponent_log2: int, dense: bool = False) -> DataFrame:
    """``M`` raised to ``2 ** exponent_log2`` by repeated squaring.

    Powers fill in quickly, so for matrices that are already mostly full
    ``dense`` switches to the block-dense product.
    """
    spark = m.sparkSession
    result = stage(m, fresh_folder(spark, "matrix-power"))
    for _ in range(exponent_log2):
        result = square(result, dense)
    return result


def power_iteration(g: DataFrame, size: int, steps: int, stage_every: int = 5) -> DataFrame:
    """Dominant direction of a square matrix over indices ``0 .. size-1``.

    Starts from the all-ones vector and repeats ``steps`` times ``y = G x``
    (absent cells are zero, null values count as zero) followed by ``x = y /
    ||y||``; stops with ``x = y`` if ``y`` is all zero. Returns ``(j, value)``
    for every index.

    The vector has exactly ``size`` rows, so it is broadcast to the tasks
    that scan G, and G is cached clustered by row, so a step's sums need no
    shuffle. Every ``stage_every`` steps the vector is staged in the shared
    folder, which bounds the lineage a lost executor would recompute. Only the
    norm, one number, reaches the driver.
    """
    spark = g.sparkSession
    inside = F.col("i").between(0, size - 1) & F.col("j").between(0, size - 1)
    g = stage(
        g.where(inside).select("i", "j", F.coalesce("value", F.lit(0.0)).alias("value")),
        fresh_folder(spark, "iteration-matrix"),
    )
    # Clustered by row and cached: with the vector broadcast, each step's sum
    # per row runs inside the partitions that hold the row, without a shuffle.
    g = g.repartition(spark.sparkContext.defaultParallelism, "i").persist()
    indices = spark.range(size).select(F.col("id").alias("p"))
    x = indices.select("p", F.lit(1.0).alias("x"))
    cached = [g]
    for step in range(steps):
        # Indices without a row in G get y = 0; they add nothing to the norm
        # or to the next product, so the vector is padded only at the end.
        y = (
            g.join(F.broadcast(x), g["j"] == x["p"])
            .groupBy(g["i"].alias("p"))
            .agg(F.sum(F.col("value") * F.col("x")).alias("x"))
        )
        staged = not (step + 1) % stage_every or step + 1 == steps
        y = stage(y, fresh_folder(spark, "iteration-vector")) if staged else y.persist()
        # Scaled by the largest entry first, so that squares neither overflow nor vanish.
        most = y.agg(F.max(F.abs("x"))).first()[0]
        if staged:
            for done in cached[1:]:
                done.unpersist()
            cached = cached[:1]
        else:
            cached.append(y)
        if not most:
            x = y
            break
        scaled = F.col("x") / F.lit(most)
        norm = y.agg(F.sqrt(F.sum(scaled * scaled))).first()[0]
        x = y.select("p", (scaled / F.lit(norm)).alias("x"))
    g.unpersist()
    padded = indices.join(F.broadcast(x), "p", "left")
    return padded.select(F.col("p").alias("j"), F.coalesce("x", F.lit(0.0)).alias("value"))
