"""Jobs on the Gram matrix of N (``N^T x N``) and product size estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessella.operators import linalg, sketch
from tessella.operators import matrix as mx
from tessella.sources.tables import left_matrix, right_matrix

# Indices of the power iteration's vector: 0 .. ITERATION_SIZE-1.
ITERATION_SIZE = 512
# Steps of the power iteration.
ITERATION_STEPS = 30
# The matrix power job computes G^(2^POWER_LOG2) = G^4.
POWER_LOG2 = 2


GRAM_SQL = """
SELECT a.j AS i, b.j AS j, SUM(a.value * b.value) AS value
FROM right_cells a JOIN right_cells b ON a.i = b.i
WHERE a.j IS NOT NULL AND b.j IS NOT NULL
GROUP BY a.j, b.j
"""


def gram_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``N^T x N`` over column indices; null values skipped."""
    return mx.gram(right_matrix(spark, tables_dir))


GRAM_FOURTH_POWER_SQL = """
WITH g AS (
  SELECT a.j AS i, b.j AS j, SUM(COALESCE(a.value, 0) * COALESCE(b.value, 0)) AS value
  FROM right_cells a JOIN right_cells b ON a.i = b.i
  WHERE a.j IS NOT NULL AND b.j IS NOT NULL GROUP BY a.j, b.j
), h AS (
  SELECT x.i AS i, y.j AS j, SUM(x.value * y.value) AS value
  FROM g x JOIN g y ON x.j = y.i GROUP BY x.i, y.j
)
SELECT x.i AS i, y.j AS j, SUM(x.value * y.value) AS value
FROM h x JOIN h y ON x.j = y.i GROUP BY x.i, y.j
"""


def gram_matrix_power(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``G^4`` for ``G = N^T x N`` (nulls as zero), by squaring twice.

    A Gram matrix over a bounded set of columns is close to full, so the
    squares are computed on dense blocks.
    """
    g = mx.gram(right_matrix(spark, tables_dir), nulls_as_zero=True)
    return linalg.power_of_two(g, POWER_LOG2, dense=True)


def gram_power_iteration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dominant direction of ``N^T x N`` over indices 0..511 after 30 steps."""
    g = mx.gram(right_matrix(spark, tables_dir), nulls_as_zero=True)
    return linalg.power_iteration(g, ITERATION_SIZE, ITERATION_STEPS)


def estimate_product_nnz(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of cells of ``M x N``, from sketches of N's rows."""
    return sketch.estimate_nnz(left_matrix(spark, tables_dir), right_matrix(spark, tables_dir))


def estimate_row_nnz(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct columns reached by each row of ``M x N``."""
    return sketch.estimate_row_nnz(left_matrix(spark, tables_dir), right_matrix(spark, tables_dir))


# Exact counts the estimates approximate (they are checked within 5%, not equal).
EXACT_ROW_NNZ_SQL = """
SELECT m.i AS i, CAST(COUNT(DISTINCT n.j) AS DOUBLE) AS n_cols
FROM left_cells m JOIN right_cells n ON m.j = n.i
WHERE m.i IS NOT NULL AND n.j IS NOT NULL GROUP BY m.i
"""
EXACT_PRODUCT_NNZ_SQL = f"SELECT CAST(SUM(n_cols) AS DOUBLE) AS n_cells FROM ({EXACT_ROW_NNZ_SQL}) r"
