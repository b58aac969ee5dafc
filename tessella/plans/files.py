"""Whole jobs from delimited text files to delimited text files.

These are the jobs as a scheduler runs them over landed files: input paths
in, an output folder out (refused if it exists), each returning what it wrote
as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessella.functions.format import TAB, as_text
from tessella.operators import matrix as mx
from tessella.operators import relational as rel
from tessella.plans.products import read_matrix_output
from tessella.sources.sinks import write_key_value, write_lines, write_matrix
from tessella.sources.text import read_fields, read_matrix, read_records

EMPLOYEE_SCHEMA = T.StructType(
    [
        T.StructField("ename", T.StringType()),
        T.StructField("dno", T.IntegerType()),
        T.StructField("address", T.StringType()),
    ]
)
DEPARTMENT_SCHEMA = T.StructType(
    [T.StructField("dname", T.StringType()), T.StructField("dno", T.IntegerType())]
)
MEASUREMENT_SCHEMA = T.StructType(
    [T.StructField("k", T.IntegerType()), T.StructField("v", T.DoubleType())]
)
LAYOUTS = ("key_value", "spaced", "raw")


def multiply_files(
    spark: SparkSession,
    m_path: str,
    n_path: str,
    out_path: str,
    strict: bool = True,
    single_file: bool = False,
) -> DataFrame:
    """Read M and N from ``i,j,value`` text, multiply, write ``i,j,value`` lines
    ascending by row then column.

    Strict reading fails the job on a bad line; lenient reading loads bad
    fields as null. ``single_file`` writes exactly one ordered file.
    """
    m = read_matrix(spark, m_path, strict)
    n = read_matrix(spark, n_path, strict)
    cells = mx.multiply(m, n)
    if not single_file:
        cells = cells.orderBy("i", "j")
    write_matrix(cells, out_path, single_file=single_file)
    return read_matrix_output(spark, out_path)


def join_files(
    spark: SparkSession, employees_path: str, departments_path: str, out_path: str, layout: str = "key_value"
) -> DataFrame:
    """Join employee and department records read from comma-separated text.

    ``key_value`` writes ``dno<TAB>ename dname``, ``spaced`` writes ``ename
    dname`` (both on the integer number, failing on a non-numeric one), and
    ``raw`` writes ``ename,dname,address`` joining the numbers as written.
    Returns the written lines as column ``line``.
    """
    if layout not in LAYOUTS:
        raise ValueError(f"layout must be one of {LAYOUTS}")
    if layout == "raw":
        emp = read_fields(spark, employees_path, ["ename", "dno", "address"])
        dept = read_fields(spark, departments_path, ["dname", "dno"])
        joined = rel.join_raw_keys(emp, dept)
        line = F.concat_ws(",", F.col("ename"), F.col("dname"), as_text(F.col("address")))
    else:
        emp = read_records(spark, employees_path, EMPLOYEE_SCHEMA)
        dept = read_records(spark, departments_path, DEPARTMENT_SCHEMA)
        joined = emp.join(dept, "dno")
        label = F.concat(F.col("ename"), F.lit(" "), F.col("dname"))
        line = F.concat(as_text(F.col("dno")), F.lit(TAB), label) if layout == "key_value" else label
    out = joined.select(line.alias("line"))
    write_lines(out, "line", out_path)
    return spark.read.text(out_path).withColumnRenamed("value", "line")


def average_file(spark: SparkSession, in_path: str, out_path: str) -> DataFrame:
    """Mean per key of ``k,v`` text records, written as ``k<TAB>mean`` lines
    ordered by key within each file. Returns the means."""
    rows = read_records(spark, in_path, MEASUREMENT_SCHEMA)
    means = rel.mean_by_key(rows).select("k", "mean")
    write_key_value(means, out_path, "k", "mean", sort_by=["k"])
    return means
