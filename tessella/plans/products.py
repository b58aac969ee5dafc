"""Jobs over the two coordinate matrices: M (``left_cells``) and N (``right_cells``).

Each job takes the session and the folder holding the tables and returns a
DataFrame. The file-writing steps take their output folders as arguments;
the jobs over a tables folder pick fresh folders in the shared folder.
The ``*_SQL`` constants state the same results in plain SQL over the tables
(DuckDB dialect) and serve as independent checks of the Spark plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.operators import matrix as mx
from tessella.operators.skew import DEFAULT_PAIRS_PER_TASK, tasks_for
from tessella.session import fresh_folder
from tessella.sources.sinks import write_lines, write_matrix
from tessella.sources.tables import left_matrix, load_table, register, right_matrix
from tessella.functions.format import matrix_line

# Shape of the bounds filter job.
CLIP_ROWS, CLIP_COLS = 2000, 20000
# Bounds of the zero-filled product job.
FILLED_ROWS, FILLED_COLS = 2000, 512
# Copies made by the replication job.
REPLICAS = 3
# Columns of N addressed by the per-cell dot products: cell (i, i mod 512).
DOT_WIDTH = 512


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return left_matrix(spark, tables_dir), right_matrix(spark, tables_dir)


def read_matrix_output(spark: SparkSession, path: str) -> DataFrame:
    """Entries read back from ``i,j,value`` or ``i,j,<TAB>value`` lines this library wrote.

    The layout is known, so fields are cast directly (a cast trims the tab);
    an empty value field is a null value, and a line without both indices
    fails the job.
    """
    fields = F.split(F.col("value"), ",", -1)
    parsed = spark.read.text(path).select(
        F.get(fields, 0).try_cast("bigint").alias("i"),
        F.get(fields, 1).try_cast("bigint").alias("j"),
        F.get(fields, 2).try_cast("double").alias("value"),
        F.col("value").alias("line"),
    )
    guard = F.when(
        F.col("i").isNull() | F.col("j").isNull(),
        F.raise_error(F.concat(F.lit("bad output line: "), F.col("line"))),
    )
    return parsed.where(guard.isNull()).select("i", "j", "value")


# --- core product ---------------------------------------------------------

SPARSE_PRODUCT_SQL = """
SELECT m.i AS i, n.j AS j, SUM(m.value * n.value) AS value
FROM left_cells m JOIN right_cells n ON m.j = n.i
WHERE m.i IS NOT NULL AND n.j IS NOT NULL
GROUP BY m.i, n.j
"""


def multiply_sparse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sparse product M x N as a table, one row per reached cell."""
    m, n = _inputs(spark, tables_dir)
    return mx.multiply(m, n)


# --- SQL over named views ---------------------------------------------------

# The product in Spark SQL over two views. Copies of a coordinate are summed
# before the join so that repeated entries never multiply out pair by pair;
# next to each finite sum a bitmask records the value classes present
# (1 positive, 2 negative, 4 zero, 8 +Infinity, 16 -Infinity, 32 NaN) so that
# NaN and infinite cells come out as a pair-by-pair sum gives them. An inner index
# with more pairs than {pairs} is laid out as a grid: its entries are divided into parts on
# both sides, and each part meets every part of the other side in a task of its own. {hint} sets the
# number of tasks where all pairs together are more than one task's.
_CLASS_SQL = (
    "BIT_OR(CASE WHEN value IS NULL THEN 0 WHEN isnan(value) THEN 32 "
    "WHEN value = double('Infinity') THEN 8 WHEN value = double('-Infinity') THEN 16 "
    "WHEN value > 0 THEN 1 WHEN value < 0 THEN 2 ELSE 4 END)"
)
_FINITE_SQL = "SUM(CASE WHEN NOT isnan(value) AND abs(value) != double('Infinity') THEN value END)"
PRODUCT_OVER_VIEWS_SQL = f"""
WITH a AS (
  SELECT i, j AS k, {_FINITE_SQL} AS ta, {_CLASS_SQL} AS ma FROM {{left}}
  WHERE i IS NOT NULL AND j IS NOT NULL GROUP BY i, j
), b AS (
  SELECT i AS k, j, {_FINITE_SQL} AS tb, {_CLASS_SQL} AS mb FROM {{right}}
  WHERE i IS NOT NULL AND j IS NOT NULL GROUP BY i, j
), g AS (
  SELECT k, CEIL(na * LEAST(nb, SQRT({{pairs}})) / {{pairs}}) AS pa, CEIL(nb * LEAST(na, SQRT({{pairs}})) / {{pairs}}) AS pb
  FROM (SELECT k, DOUBLE(COUNT(*)) AS na FROM a GROUP BY k) JOIN (SELECT k, DOUBLE(COUNT(*)) AS nb FROM b GROUP BY k) USING (k)
  WHERE na * nb > {{pairs}}
), ga AS (
  SELECT {{hint}} a.*, EXPLODE(TRANSFORM(SEQUENCE(0L, COALESCE(pb, 1L) - 1), c -> PMOD(XXHASH64(i), COALESCE(pa, 1L)) * COALESCE(pb, 1L) + c)) AS cell
  FROM a LEFT JOIN g ON a.k = g.k
), gb AS (
  SELECT {{hint}} b.*, EXPLODE(TRANSFORM(SEQUENCE(0L, COALESCE(pa, 1L) - 1), r -> r * COALESCE(pb, 1L) + PMOD(XXHASH64(j), COALESCE(pb, 1L)))) AS cell
  FROM b LEFT JOIN g ON b.k = g.k
), c AS (
  SELECT a.i AS i, b.j AS j,
         SUM(a.ta * b.tb) AS finite,
         BOOL_OR(((ma & 32) != 0 AND mb != 0) OR ((mb & 32) != 0 AND ma != 0)
                 OR ((ma & 24) != 0 AND (mb & 4) != 0) OR ((ma & 4) != 0 AND (mb & 24) != 0)) AS has_nan,
         BOOL_OR(((ma & 8) != 0 AND (mb & 9) != 0) OR ((ma & 16) != 0 AND (mb & 18) != 0)
                 OR ((ma & 1) != 0 AND (mb & 8) != 0) OR ((ma & 2) != 0 AND (mb & 16) != 0)) AS has_pinf,
         BOOL_OR(((ma & 8) != 0 AND (mb & 18) != 0) OR ((ma & 16) != 0 AND (mb & 9) != 0)
                 OR ((ma & 1) != 0 AND (mb & 16) != 0) OR ((ma & 2) != 0 AND (mb & 8) != 0)) AS has_ninf,
         BOOL_OR(ma != 0 AND mb != 0) AS nonnull
  FROM ga a JOIN gb b ON a.k = b.k AND a.cell = b.cell
  GROUP BY a.i, b.j
)
SELECT i, j,
       CASE WHEN NOT nonnull THEN CAST(NULL AS DOUBLE)
            WHEN has_nan OR (has_pinf AND has_ninf) THEN double('NaN')
            WHEN has_pinf THEN double('Infinity')
            WHEN has_ninf THEN double('-Infinity')
            ELSE COALESCE(finite, 0.0) END AS value
FROM c
ORDER BY i, j
"""
PAIRS_OVER_VIEWS_SQL = """
SELECT SUM(na * nb)
FROM (SELECT k, DOUBLE(COUNT(*)) AS na FROM (SELECT DISTINCT i, j AS k FROM {left} WHERE i IS NOT NULL) GROUP BY k)
JOIN (SELECT k, DOUBLE(COUNT(*)) AS nb FROM (SELECT DISTINCT i AS k, j FROM {right} WHERE j IS NOT NULL) GROUP BY k) USING (k)
"""


def multiply_sql(spark: SparkSession, left_view: str, right_view: str, pairs_per_task: int = DEFAULT_PAIRS_PER_TASK) -> DataFrame:
    """The sparse product of two registered views, ordered by row then column."""
    views = {"left": left_view, "right": right_view}
    tasks = tasks_for(spark, spark.sql(PAIRS_OVER_VIEWS_SQL.format(**views)).first()[0], pairs_per_task)
    hint = f"/*+ REPARTITION({tasks}, k, cell) */" if tasks else ""
    return spark.sql(PRODUCT_OVER_VIEWS_SQL.format(**views, pairs=f"{pairs_per_task}D", hint=hint))


def multiply_sql_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register M and N as views ``left_cells`` / ``right_cells`` and multiply in SQL."""
    m, n = _inputs(spark, tables_dir)
    register(m, "left_cells")
    register(n, "right_cells")
    return multiply_sql(spark, "left_cells", "right_cells")


# --- two-pass product through a staging folder ------------------------------


def two_pass_product(m: DataFrame, n: DataFrame, staging_path: str, out_path: str) -> DataFrame:
    """Product in two passes that meet only through text files.

    Pass 1 writes every matching pair as an ``i,j,<TAB>a*b`` line to
    ``staging_path`` (kept afterwards). Pass 2 reads only that folder, sums
    per cell and writes ``i,j,<TAB>value`` lines to ``out_path``. Both folders
    must not exist yet. Any failure propagates and fails the job. Returns the
    cells read back from ``out_path``.
    """
    spark = m.sparkSession
    pairs = mx.partial_products(m, n)
    write_lines(pairs, matrix_line(F.col("i"), F.col("j"), F.col("value"), True), staging_path)
    staged = read_matrix_output(spark, staging_path)
    cells = staged.groupBy("i", "j").agg(F.sum("value").alias("value"))
    write_matrix(cells, out_path, tab_before_value=True)
    return read_matrix_output(spark, out_path)


def multiply_two_pass(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product through a kept staging folder of partial-product lines, summed by a second pass."""
    m, n = _inputs(spark, tables_dir)
    return two_pass_product(
        m, n, fresh_folder(spark, "two-pass-staging"), fresh_folder(spark, "two-pass-out")
    )


# --- one-pass bounded, zero-filled product -----------------------------------

FILLED_PRODUCT_SQL = """
WITH m AS (SELECT * FROM left_cells WHERE i IS NOT NULL AND j IS NOT NULL AND value IS NOT NULL),
     n AS (SELECT * FROM right_cells WHERE i IS NOT NULL AND j IS NOT NULL AND value IS NOT NULL),
     c AS (SELECT m.i AS i, n.j AS j, SUM(m.value * n.value) AS value
           FROM m JOIN n ON m.j = n.i GROUP BY m.i, n.j),
     g AS (SELECT r.i AS i, q.j AS j FROM range(2000) r(i), range(512) q(j)
           WHERE r.i IN (SELECT i FROM m) OR q.j IN (SELECT j FROM n))
SELECT g.i, g.j, COALESCE(c.value, 0.0) AS value
FROM g LEFT JOIN c ON c.i = g.i AND c.j = g.j
"""


def filled_product_job(m: DataFrame, n: DataFrame, n_rows: int, n_cols: int, out_path: str) -> DataFrame:
    """Bounded zero-filled product written as ``i,j,<TAB>value`` lines; returns the cells."""
    cells = mx.multiply_filled(m, n, n_rows, n_cols)
    write_matrix(cells, out_path, tab_before_value=True)
    return read_matrix_output(m.sparkSession, out_path)


def multiply_one_pass_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product zero-filled inside 2000 x 512 for occupied rows and columns, written as tab lines."""
    m, n = _inputs(spark, tables_dir)
    return filled_product_job(m, n, FILLED_ROWS, FILLED_COLS, fresh_folder(spark, "filled-product"))


# --- single ordered export ----------------------------------------------------


def export_single_file(m: DataFrame, n: DataFrame, out_path: str) -> DataFrame:
    """Write the product as one file of ``i,j,value`` lines ascending by ``(i, j)``.

    A null value is an empty field. Returns the cells read back from the file.
    """
    cells = mx.multiply(m, n)
    write_matrix(cells, out_path, single_file=True)
    return read_matrix_output(m.sparkSession, out_path)


def export_product_single_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product exported as one ordered text file, returned as read back from it."""
    m, n = _inputs(spark, tables_dir)
    return export_single_file(m, n, fresh_folder(spark, "product-export"))


# --- reports and derived tables of the product -------------------------------

INDEXED_PRODUCT_SQL = f"""
SELECT i, j, value, ROW_NUMBER() OVER (ORDER BY i, j) - 1 AS idx
FROM ({SPARSE_PRODUCT_SQL}) c
"""


def index_product_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product's cells numbered 0..n-1 in row-then-column order."""
    m, n = _inputs(spark, tables_dir)
    return mx.number_cells(mx.multiply(m, n))


ROW_TOTALS_SQL = f"""
SELECT i, SUM(value) AS value FROM ({SPARSE_PRODUCT_SQL}) c GROUP BY i
"""


def product_row_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row totals of the product, ``M x N x 1``, without forming the product."""
    m, n = _inputs(spark, tables_dir)
    return mx.row_totals(m, n)


COLUMN_TOTALS_SQL = f"""
SELECT j, SUM(value) AS value FROM ({SPARSE_PRODUCT_SQL}) c GROUP BY j
"""


def product_column_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column totals of the product, ``1 x M x N``, without forming the product."""
    m, n = _inputs(spark, tables_dir)
    return mx.column_totals(m, n)


PRODUCT_SUMMARY_SQL = f"""
SELECT
  (SELECT COUNT(*) FROM left_cells m JOIN right_cells n ON m.j = n.i
    WHERE m.i IS NOT NULL AND n.j IS NOT NULL) AS n_pairs,
  COUNT(*) AS n_cells,
  COUNT(*) FILTER (WHERE value = 0) AS n_zero_cells,
  COUNT(*) FILTER (WHERE value IS NULL) AS n_null_cells,
  COUNT(DISTINCT i) AS n_rows,
  COUNT(DISTINCT j) AS n_cols
FROM ({SPARSE_PRODUCT_SQL}) c
"""


def product_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row size report of the product."""
    m, n = _inputs(spark, tables_dir)
    return mx.product_summary(m, n)


PARTIAL_PRODUCTS_SQL = """
SELECT m.i AS i, m.j AS k, n.j AS j, m.value * n.value AS value
FROM left_cells m JOIN right_cells n ON m.j = n.i
WHERE m.i IS NOT NULL AND n.j IS NOT NULL
"""


def partial_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every matching pair of an M entry and an N entry, unsummed."""
    m, n = _inputs(spark, tables_dir)
    return mx.partial_products(m, n)


DOT_CELLS_SQL = """
WITH m AS (SELECT * FROM left_cells WHERE i IS NOT NULL AND j IS NOT NULL AND value IS NOT NULL),
     n AS (SELECT * FROM right_cells WHERE i IS NOT NULL AND j IS NOT NULL AND value IS NOT NULL),
     t AS (SELECT DISTINCT i, ((i % 512) + 512) % 512 AS j FROM left_cells WHERE i IS NOT NULL),
     d AS (SELECT t.i, t.j, SUM(m.value * n.value) AS value
           FROM t JOIN m ON m.i = t.i JOIN n ON n.i = m.j AND n.j = t.j
           GROUP BY t.i, t.j)
SELECT t.i, t.j, COALESCE(d.value, 0.0) AS value
FROM t LEFT JOIN d ON d.i = t.i AND d.j = t.j
"""


def dot_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dot products at cells ``(i, i mod 512)`` for every row index of M."""
    m, n = _inputs(spark, tables_dir)
    cells = m.where(F.col("i").isNotNull()).select(
        "i", F.pmod(F.col("i"), F.lit(DOT_WIDTH)).cast("bigint").alias("j")
    )
    return mx.dot_cells(m, n, cells)


# --- single-matrix operators ---------------------------------------------------

SUM_CELLS_SQL = """
SELECT i, j, SUM(value) AS value FROM left_cells
WHERE i IS NOT NULL AND j IS NOT NULL GROUP BY i, j
"""


def sum_duplicate_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """M with repeated coordinates merged by adding their values."""
    m, _ = _inputs(spark, tables_dir)
    return mx.sum_cells(m)


CLIP_SQL = """
SELECT i, j, value FROM left_cells
WHERE i >= 0 AND i < 2000 AND j >= 0 AND j < 20000
"""


def clip_to_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """M's entries inside 2000 rows and 20000 columns."""
    m, _ = _inputs(spark, tables_dir)
    return mx.clip(m, CLIP_ROWS, CLIP_COLS)


REPLICATE_SQL = """
SELECT i, j, value, r.k AS k FROM left_cells, range(3) r(k)
"""


def replicate_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each entry of M once per copy number 0, 1, 2."""
    m, _ = _inputs(spark, tables_dir)
    return mx.replicate(m, REPLICAS)


INNER_INDEX_PROFILE_SQL = """
WITH l AS (SELECT j AS k, COUNT(*) AS n_left FROM left_cells WHERE j IS NOT NULL GROUP BY j),
     r AS (SELECT i AS k, COUNT(*) AS n_right FROM right_cells WHERE i IS NOT NULL GROUP BY i)
SELECT COALESCE(l.k, r.k) AS k,
       COALESCE(n_left, 0) AS n_left,
       COALESCE(n_right, 0) AS n_right,
       COALESCE(n_left, 0) * COALESCE(n_right, 0) AS n_pairs
FROM l FULL OUTER JOIN r ON l.k = r.k
"""


def cogroup_inner_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per inner index: entries of M and N there and the pairs a join makes (for skew planning)."""
    m, n = _inputs(spark, tables_dir)
    return mx.inner_index_profile(m, n)


ROW_STATS_SQL = """
SELECT i, COUNT(*) AS n_entries, COUNT(*) FILTER (WHERE value IS NULL) AS n_null_values,
       SUM(value) AS value_sum
FROM left_cells WHERE i IS NOT NULL GROUP BY i
"""


def row_entry_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per row of M: entries, null values and the sum of values, to find dense rows."""
    m, _ = _inputs(spark, tables_dir)
    return mx.row_stats(m)


GROUP_ROWS_SQL = """
SELECT i, COUNT(*) AS n,
       list({'j': j, 'value': CASE WHEN value = 0 THEN 0.0 ELSE value END}
            ORDER BY j ASC NULLS FIRST, value ASC NULLS FIRST) AS entries
FROM left_cells WHERE i IS NOT NULL GROUP BY i
"""


def group_row_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each row of M with its entries ordered by column."""
    m, _ = _inputs(spark, tables_dir)
    return mx.group_rows(m)


def row_entry_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each row of M as ordered entries in numbered chunks of bounded size, for rows too long for one value."""
    return mx.row_chunks(left_matrix(spark, tables_dir))


TAGGED_UNION_SQL = """
SELECT j AS k, 0 AS tag, i AS idx, value FROM left_cells
UNION ALL
SELECT i AS k, 1 AS tag, j AS idx, value FROM right_cells
"""


def tagged_union_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both matrices keyed by the inner index, tagged 0 for M and 1 for N."""
    m, n = _inputs(spark, tables_dir)
    return mx.tagged_union(m, n)


TRANSPOSE_SQL = "SELECT j AS i, i AS j, value FROM right_cells"


def transpose_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """N with row and column swapped."""
    _, n = _inputs(spark, tables_dir)
    return mx.transpose(n)


# --- matrix times vector, and a report on heavy inner indices -----------------------------

VECTOR_PRODUCT_SQL = """
SELECT m.i, SUM(m.value * x.value) + 0.0 AS value
FROM left_cells m JOIN vector_cells x ON m.j = x.j
WHERE m.i IS NOT NULL GROUP BY m.i
"""


def matrix_vector_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The left matrix times the vector: the core step of iterative solvers."""
    return mx.multiply_vector(left_matrix(spark, tables_dir), load_table(spark, tables_dir, "vector_cells"))


# Pairs that the report counts as one task's share.
REPORTED_SHARE = 100


def inner_index_skew_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inner indices with more pairs than one task's share, and the parts into which the product divides them."""
    return mx.skewed_inner_indices(left_matrix(spark, tables_dir), right_matrix(spark, tables_dir), REPORTED_SHARE)
