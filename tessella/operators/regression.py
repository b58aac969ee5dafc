"""Linear regression on sparse samples.

Few features are solved from the sums of their pairwise products; any number of them by
conjugate gradients over distributed vectors.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessella.operators.fixed import ENTRIES_PER_TASK, FixedMatrix
from tessella.operators.matrix import gram, sum_cells, transpose
from tessella.session import fresh_folder
from tessella.sources.sinks import stage


# Features whose pairwise sums, 32 MB at most, the driver solves at once.
DIRECT_FEATURES = 2000


def _solve(used: DataFrame, start: DataFrame, penalty: float) -> DataFrame:
    """``(j, weight)`` from the sums of all pairs of features; ``start`` has ``(j, r)``, their sums with the target."""
    sums = start.select("j", "r").toPandas().sort_values("j")
    pairs = gram(used.select("i", "j", "value")).toPandas()
    at = {name: np.searchsorted(sums.j, pairs[name]) for name in ("i", "j")}
    matrix = penalty * np.eye(len(sums))
    matrix[at["i"], at["j"]] += pairs.value
    weights = np.linalg.solve(matrix, sums.r)
    return used.sparkSession.createDataFrame(list(zip(sums.j.tolist(), weights.tolist())), "j bigint, weight double")


def ridge_weights(
    samples: DataFrame, targets: DataFrame, penalty: float = 1.0, tolerance: float = 1e-12, max_steps: int = 2000,
    direct_features: int = DIRECT_FEATURES, entries_per_task: int = ENTRIES_PER_TASK,
) -> DataFrame:
    """``(j, weight)`` minimising the squared errors plus ``penalty`` times the squared weights.

    ``samples`` has the entries ``(i, j, value)`` of sample i and feature j, where copies of a
    coordinate add up, null values count as 0 and entries with a null index take no part. ``targets`` has one ``(i, y)`` per
    sample; samples without a target don't count, and features found only there weigh 0. Values must be finite.

    Up to ``direct_features`` features are solved directly. Beyond, neither the matrix of feature pairs nor
    any vector has to fit in one place: a step multiplies by the samples and by their transpose, and only sums reach the driver. Features are scaled by their
    length, which keeps the steps few when some features are far more common than others. Raises if the
    remaining gradient, relative to the first, is above ``tolerance`` after ``max_steps``.
    """
    spark = samples.sparkSession
    cells = stage(sum_cells(samples.select("i", "j", F.coalesce("value", F.lit(0.0)).alias("value"))), fresh_folder(spark, "samples"))
    known = targets.where("i is not null and y is not null").select("i", "y")
    used = stage(cells.join(known, "i"), fresh_folder(spark, "samples-with-target"))
    v, y = F.col("value"), F.col("y")
    start = used.groupBy("j").agg((F.sum(v * v) + penalty).alias("scale"), F.sum(v * y).alias("r"))
    start = stage(start, fresh_folder(spark, "feature-sums"))
    features = cells.select("j").distinct()
    if 0 < start.count() <= direct_features:
        solved = _solve(used, start, penalty)
        return features.join(solved, "j", "left").select("j", F.coalesce("weight", F.lit(0.0)).alias("weight"))
    state = features.join(start, "j", "left").select(
        "j", F.coalesce("scale", F.lit(float(penalty))).alias("scale"), F.lit(0.0).alias("w"), F.coalesce("r", F.lit(0.0)).alias("r")
    )
    state = stage(state.withColumn("p", F.col("r") / F.col("scale")), fresh_folder(spark, "weights"))
    w, r, p, q, scale = map(F.col, ("w", "r", "p", "q", "scale"))
    first = left = state.agg(F.sum(r * r / scale)).first()[0]
    if not first:
        return state.select("j", w.alias("weight"))
    with FixedMatrix(used, entries_per_task) as a, FixedMatrix(transpose(used), entries_per_task) as a_transposed:
        for _ in range(max_steps):
            predicted = a.products(state.select("j", p.alias("x"))).groupBy(F.col("i").alias("j")).agg(F.sum("value").alias("x"))
            slope = a_transposed.products(predicted).select(F.col("i").alias("j"), F.col("value").alias("q"))
            terms = state.withColumn("q", penalty * p).unionByName(slope, allowMissingColumns=True)
            # All but q are known once for each feature.
            state = stage(terms.groupBy("j").agg(*[F.max(c).alias(c) for c in ("scale", "w", "r", "p")], F.sum("q").alias("q")), fresh_folder(spark, "weights"))
            step = left / state.agg(F.sum(p * q)).first()[0]
            state = state.select("j", "scale", (w + step * p).alias("w"), (r - step * q).alias("r"), "p")
            before, left = left, state.agg(F.sum(r * r / scale)).first()[0]
            if left <= first * tolerance**2:
                return state.select("j", w.alias("weight"))
            state = state.withColumn("p", r / scale + left / before * p)
    raise ArithmeticError(f"the weights did not settle in {max_steps} steps")
