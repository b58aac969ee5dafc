"""Size estimates of a sparse product before computing it.

Row ``i`` of ``M x N`` reaches the union, over the inner indices ``k`` of
row ``i`` of M, of the columns of row ``k`` of N. Each row of N is summarised
once by a mergeable HyperLogLog sketch of its columns; a row of the product
unions the sketches of its ``k`` and reads off the estimate. Only one sketch
per ``(i, k)`` coordinate moves, never the pairs themselves, so the cost is
that of scanning M and N, not of the product.

With ``lg_k = 16`` the relative standard error is about 0.4%, and rows with
few distinct columns are counted from a coupon list, which is nearly exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# log2 of the number of HyperLogLog buckets in each sketch.
DEFAULT_LG_K = 16


def column_sketches(n: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Per row ``k`` of N: a sketch of the distinct columns it holds."""
    return (
        n.where(F.col("i").isNotNull() & F.col("j").isNotNull())
        .groupBy(F.col("i").alias("k"))
        .agg(F.hll_sketch_agg(F.col("j"), lg_k).alias("sketch"))
    )


def row_nnz_sketches(m: DataFrame, n: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Per product row ``i``: the union sketch of the columns it reaches."""
    coords = (
        m.where(F.col("i").isNotNull() & F.col("j").isNotNull())
        .select("i", F.col("j").alias("k"))
        .distinct()
    )
    return (
        coords.join(column_sketches(n, lg_k), "k")
        .groupBy("i")
        .agg(F.hll_union_agg(F.col("sketch")).alias("sketch"))
    )


def estimate_row_nnz(m: DataFrame, n: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Estimated distinct columns per product row: ``(i, n_cols)``."""
    return row_nnz_sketches(m, n, lg_k).select(
        "i", F.hll_sketch_estimate(F.col("sketch")).cast("double").alias("n_cols")
    )


def estimate_nnz(m: DataFrame, n: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Estimated number of product cells: the sum of the per-row estimates."""
    return estimate_row_nnz(m, n, lg_k).agg(
        F.coalesce(F.sum("n_cols"), F.lit(0.0)).cast("double").alias("n_cells")
    )
