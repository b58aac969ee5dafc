"""The strongest directions of a sparse matrix's rows, and each row's scores along them.

Nothing is centred or scaled, so the directions are the first right singular vectors: unit
vectors over the columns, at right angles, each with the largest sum of squared scores that is left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessella.operators.fixed import ENTRIES_PER_TASK, FixedMatrix
from tessella.operators.matrix import gram, sum_cells, transpose
from tessella.session import fresh_folder
from tessella.sources.sinks import stage

# Columns whose pairwise sums, 32 MB at most, the driver takes apart at once.
DIRECT_COLUMNS = 2000
# Sums of squared scores this far below the largest are rounding errors of a zero.
NOTHING = 1e-12


def _strongest(sums: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a symmetric matrix, largest first, and their vectors as columns."""
    values, vectors = np.linalg.eigh(sums)
    return values[::-1][:k], vectors[:, ::-1][:, :k]


def _direct(cells: DataFrame, k: int) -> DataFrame:
    """``(j, v)`` from the sums of all pairs of columns; ``v`` holds a column's weight in each direction."""
    pairs = gram(cells).toPandas()
    columns = np.unique(pairs.i)
    sums = np.zeros((len(columns), len(columns)))
    sums[np.searchsorted(columns, pairs.i), np.searchsorted(columns, pairs.j)] = pairs.value
    values, vectors = _strongest((sums + sums.T) / 2, k)
    vectors = vectors[:, values > NOTHING * max(values[0], 0.0)]
    return cells.sparkSession.createDataFrame(list(zip(columns.tolist(), vectors.tolist())), "j bigint, v array<double>")


def _inner_products(rows: DataFrame, width: int) -> np.ndarray:
    """The sums of ``s[a] * s[b]`` over all rows: one small matrix from each task, added up."""

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width))
        for batch in batches:
            if len(batch):
                s = np.stack(batch.s)
                total += s.T @ s
        yield pd.DataFrame({"at": np.arange(width * width), "value": total.ravel()})

    added = rows.select("s").mapInPandas(partial, "at int, value double").groupBy("at").agg(F.sum("value").alias("value"))
    return added.toPandas().sort_values("at").value.to_numpy().reshape(width, width)


def _combined(rows: DataFrame, weights: np.ndarray) -> DataFrame:
    """``(j, s)`` with each row's ``s`` multiplied by a small matrix."""

    def combine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield pd.DataFrame({"j": batch.j, "s": list(np.stack(batch.s) @ weights)})

    return rows.select("j", "s").mapInPandas(combine, "j bigint, s array<double>")


def _iterated(cells: DataFrame, k: int, tolerance: float, max_steps: int, entries_per_task: int) -> DataFrame:
    """``(j, v)`` for any number of columns, of which only sums over the search space reach the driver.

    Each step finds the best directions within a small space, and then searches the one spanned by these, by what
    N^T N makes of them beyond their own multiples, and by how they moved. That settles about as fast as
    conjugate gradients do.
    """
    spark = cells.sparkSession
    kept = k + 6  # the last of the directions settle slowly
    noise = [F.xxhash64("j", F.lit(c)) / F.lit(2.0**63) for c in range(kept)]
    space, width = stage(cells.select("j").distinct().select("j", F.array(*noise).alias("s")), fresh_folder(spark, "search-space")), kept

    def multiplied(matrix: FixedMatrix, vectors: DataFrame, width: int) -> DataFrame:
        sums = [F.sum(F.col("value") * F.col("s")[c]) for c in range(width)]
        return matrix.meet(vectors).groupBy(F.col("i").alias("j")).agg(F.array(*sums).alias("s"))

    with FixedMatrix(cells, entries_per_task) as n, FixedMatrix(transpose(cells), entries_per_task) as n_transposed:
        for _ in range(max_steps):
            # Vectors of the space are scaled to length 1; combinations that nearly vanish are left out.
            overlap = _inner_products(space, width)
            scale = 1 / np.sqrt(np.maximum(np.diag(overlap), np.finfo(float).tiny))
            lengths, axes = np.linalg.eigh(overlap * np.outer(scale, scale))
            sound = lengths > 1e-12 * lengths[-1]
            basis = scale[:, None] * axes[:, sound] / np.sqrt(lengths[sound])
            scores = stage(multiplied(n, space, width), fresh_folder(spark, "scores"))
            values, within = _strongest(basis.T @ _inner_products(scores, width) @ basis, kept)
            best = basis @ within
            found = best.shape[1]
            image = multiplied(n_transposed, _combined(scores, best), found).withColumnRenamed("s", "image")
            moved = np.where(np.arange(width)[:, None] < kept, 0.0, best) if width > kept else best[:, :0]
            weights = np.block([[best, -best * values, moved], [np.zeros((found, found)), np.eye(found), np.zeros((found, moved.shape[1]))]])
            space = stage(_combined(space.join(image, "j").select("j", F.concat("s", "image").alias("s")), weights), fresh_folder(spark, "search-space"))
            width, kept = weights.shape[1], found
            rest = space.agg(*[F.sum(F.col("s")[found + c] * F.col("s")[found + c]) for c in range(min(k, found))]).first()
            if max(rest) ** 0.5 <= tolerance * values[0]:
                wanted = int(np.sum(values[:k] > NOTHING * values[0]))
                return space.select("j", F.slice("s", 1, wanted).alias("v"))
    raise ArithmeticError(f"the directions did not settle in {max_steps} steps")


def row_scores(
    n: DataFrame, k: int, direct_columns: int = DIRECT_COLUMNS, tolerance: float = 1e-10, max_steps: int = 500,
    entries_per_task: int = ENTRIES_PER_TASK,
) -> DataFrame:
    """``(i, component, score)``: each row's dot products with the ``k`` strongest directions, rounded to 6 decimals.

    Copies of a coordinate add up, null values count as 0 and entries with a null index take no part. Values must
    be finite. In every direction the weight that is largest by absolute value is positive. There are fewer
    directions when the rows span fewer, and none if all cells are 0.

    Up to ``direct_columns`` columns the directions come from the sums of all column pairs. Beyond, they are searched for
    step by step; raises if a direction still changes by more than ``tolerance`` after ``max_steps``.
    """
    spark = n.sparkSession
    cells = stage(sum_cells(n.select("i", "j", F.coalesce("value", F.lit(0.0)).alias("value"))), fresh_folder(spark, "cells"))
    used = cells.where("value != 0")
    if used.isEmpty():
        return spark.createDataFrame([], "i bigint, component int, score double")
    few = used.select("j").distinct().count() <= direct_columns
    found = _direct(used, k) if few else _iterated(used, k, tolerance, max_steps, entries_per_task)
    directions = stage(found, fresh_folder(spark, "directions"))
    count = len(directions.first().v)
    weights = [F.col("v")[c] for c in range(count)]
    # Of two equally large weights the positive one is the greater.
    largest = directions.agg(*[F.max(F.struct(F.abs(w), w.alias("w"))).w for w in weights]).first()
    sums = [F.coalesce(F.sum(F.col("value") * w), F.lit(0.0)) * (1.0 if top > 0 else -1.0) for w, top in zip(weights, largest)]
    scores = cells.join(directions, "j", "left").groupBy("i").agg(F.array(*sums).alias("scores"))
    return scores.select("i", F.posexplode("scores").alias("at", "score")).select(
        "i", (F.col("at") + 1).alias("component"), (F.round("score", 6) + 0.0).alias("score")
    )
