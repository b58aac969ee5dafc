"""Jobs over employee and department records and keyed measurements.

Department numbers arrive as text. The typed jobs read a number after trimming
spaces (``007`` is 7) and set the other rows aside; the raw-key job compares
the text exactly as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.functions.format import TAB, as_text, join_fields
from tessella.operators import relational as rel
from tessella.session import fresh_folder
from tessella.sources.sinks import refuse_existing, stage, write_key_value, write_lines, write_records
from tessella.sources.tables import load_table

# A department number as DuckDB reads it: the space-trimmed text if it is a
# signed base-10 integer that fits in 32 bits, else null.
_KEY_SQL = (
    "CASE WHEN regexp_matches(trim({c}, ' '), '^[+-]?[0-9]+$') "
    "THEN TRY_CAST(trim({c}, ' ') AS INTEGER) END"
)
_TYPED_VIEWS_SQL = f"""
WITH e AS (SELECT ename, {_KEY_SQL.format(c='dno')} AS dno, address FROM employees),
     d AS (SELECT dname, {_KEY_SQL.format(c='dno')} AS dno FROM departments)
"""


def _records(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    emp = load_table(spark, tables_dir, "employees").select("ename", "dno", "address")
    dept = load_table(spark, tables_dir, "departments").select("dname", "dno")
    return emp, dept


# --- typed scan -----------------------------------------------------------------

TYPED_EMPLOYEES_SQL = _TYPED_VIEWS_SQL + "SELECT ename, dno, address FROM e WHERE dno IS NOT NULL"


def scan_employees_typed_job(employees: DataFrame, set_aside_path: str) -> DataFrame:
    """Employees with ``dno`` as an integer; rows whose ``dno`` is not a number
    are written unchanged to ``set_aside_path`` as Parquet."""
    typed, set_aside = rel.typed_records(employees, "dno")
    set_aside.write.mode("errorifexists").parquet(set_aside_path)
    return typed.select("ename", "dno", "address")


def scan_employees_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees with an integer department number; the other rows are set aside."""
    emp, _ = _records(spark, tables_dir)
    return scan_employees_typed_job(emp, fresh_folder(spark, "employees-set-aside"))


# --- typed joins ------------------------------------------------------------------

TYPED_JOIN_SQL = _TYPED_VIEWS_SQL + """
SELECT e.dno AS dno, e.ename, d.dname, e.address
FROM e JOIN d ON e.dno = d.dno
"""


def join_employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees joined to departments on the integer department number."""
    emp, dept = _records(spark, tables_dir)
    return rel.join_records(emp, dept).select("dno", "ename", "dname", "address")


KEY_VALUE_JOIN_SQL = _TYPED_VIEWS_SQL + """
SELECT e.dno AS dno, e.ename, d.dname,
       CAST(e.dno AS VARCHAR) || chr(9) || e.ename || ' ' || d.dname AS line
FROM e JOIN d ON e.dno = d.dno
"""


def key_value_join_job(employees: DataFrame, departments: DataFrame, out_path: str, set_aside_path: str) -> DataFrame:
    """Join on the integer number and write ``dno<TAB>ename dname`` lines.

    Employee and department rows whose number does not parse are written
    unchanged under ``set_aside_path`` (``employees/`` and ``departments/``).
    """
    refuse_existing(employees.sparkSession, out_path, f"{set_aside_path}/employees", f"{set_aside_path}/departments")
    _, emp_rest = rel.typed_records(employees, "dno")
    _, dept_rest = rel.typed_records(departments, "dno")
    emp_rest.write.mode("errorifexists").parquet(f"{set_aside_path}/employees")
    dept_rest.write.mode("errorifexists").parquet(f"{set_aside_path}/departments")
    joined = rel.join_records(employees, departments)
    label = F.concat(F.col("ename"), F.lit(" "), F.col("dname"))
    out = joined.select(
        "dno", "ename", "dname", F.concat(as_text(F.col("dno")), F.lit(TAB), label).alias("line")
    )
    out = stage(out, fresh_folder(out.sparkSession, "joined-key-value"))  # joined once, for the lines and the caller
    write_lines(out, "line", out_path)
    return out


def join_key_value_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees joined to departments, written as dno<TAB>ename dname lines."""
    emp, dept = _records(spark, tables_dir)
    return key_value_join_job(
        emp, dept, fresh_folder(spark, "join-key-value"), fresh_folder(spark, "join-key-value-set-aside")
    )


SPACED_JOIN_SQL = _TYPED_VIEWS_SQL + """
SELECT e.ename, d.dname, e.ename || ' ' || d.dname AS line
FROM e JOIN d ON e.dno = d.dno
"""


def spaced_join_job(employees: DataFrame, departments: DataFrame, out_path: str, set_aside_path: str) -> DataFrame:
    """Join on the integer number and write ``ename dname`` lines."""
    refuse_existing(employees.sparkSession, out_path, f"{set_aside_path}/employees", f"{set_aside_path}/departments")
    _, emp_rest = rel.typed_records(employees, "dno")
    _, dept_rest = rel.typed_records(departments, "dno")
    emp_rest.write.mode("errorifexists").parquet(f"{set_aside_path}/employees")
    dept_rest.write.mode("errorifexists").parquet(f"{set_aside_path}/departments")
    joined = rel.join_records(employees, departments)
    out = stage(joined.select("ename", "dname"), fresh_folder(joined.sparkSession, "joined-spaced"))  # joined once, for the lines and the caller
    write_records(out, out_path, out.columns, " ")
    return out.withColumn("line", join_fields(" ", *map(F.col, out.columns)))


def join_names_spaced(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees joined to departments, written as ename dname lines."""
    emp, dept = _records(spark, tables_dir)
    return spaced_join_job(
        emp, dept, fresh_folder(spark, "join-spaced"), fresh_folder(spark, "join-spaced-set-aside")
    )


# --- raw-key join -------------------------------------------------------------------

RAW_KEY_JOIN_SQL = """
SELECT e.ename, d.dname, e.address,
       e.ename || ',' || d.dname || ',' || COALESCE(e.address, '') AS line
FROM employees e JOIN departments d ON e.dno = d.dno
WHERE e.dno <> '' AND d.dno <> ''
"""


def raw_key_join_job(employees: DataFrame, departments: DataFrame, out_path: str) -> DataFrame:
    """Join on the department number as stored text; write ``ename,dname,address`` lines."""
    joined = rel.join_raw_keys(employees, departments)
    out = stage(joined.select("ename", "dname", "address"), fresh_folder(joined.sparkSession, "joined-raw-keys"))  # joined once, for the lines and the caller
    write_records(out, out_path, out.columns)
    return out.withColumn("line", join_fields(",", *map(F.col, out.columns)))


def join_raw_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees joined to departments on the number as stored, written as ename,dname,address lines."""
    emp, dept = _records(spark, tables_dir)
    return raw_key_join_job(emp, dept, fresh_folder(spark, "join-raw-keys"))


# --- counts per department ---------------------------------------------------------

HEADCOUNT_SQL = _TYPED_VIEWS_SQL + """
SELECT COALESCE(a.dno, b.dno) AS dno,
       COALESCE(a.n, 0) AS n_employees, COALESCE(b.n, 0) AS n_departments
FROM (SELECT dno, COUNT(*) AS n FROM e WHERE dno IS NOT NULL GROUP BY dno) a
FULL OUTER JOIN (SELECT dno, COUNT(*) AS n FROM d WHERE dno IS NOT NULL GROUP BY dno) b
ON a.dno = b.dno
"""


def department_headcount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per department number: employee rows and department rows, either side possibly zero."""
    emp, dept = _records(spark, tables_dir)
    return rel.key_headcount(emp, dept)


PAIRS_PER_DEPARTMENT_SQL = _TYPED_VIEWS_SQL + """
SELECT e.dno AS dno, d.dname, COUNT(*) AS n_pairs
FROM e JOIN d ON e.dno = d.dno GROUP BY e.dno, d.dname
"""


def employees_per_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joined employee-department pairs per department number and name."""
    emp, dept = _records(spark, tables_dir)
    return rel.pairs_per_group(emp, dept)


# --- measurements ----------------------------------------------------------------------

MEAN_BY_KEY_SQL = "SELECT k, AVG(v) AS mean, COUNT(v) AS cnt FROM measurements GROUP BY k"


def mean_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and count of measurement values per key, null keys as one group."""
    rows = load_table(spark, tables_dir, "measurements").select("k", "v")
    return rel.mean_by_key(rows)


AVERAGE_JOB_SQL = "SELECT k, AVG(v) AS mean FROM measurements WHERE k IS NOT NULL GROUP BY k"


def average_job(measurements: DataFrame, out_path: str, set_aside_path: str) -> DataFrame:
    """Mean per non-null key written as ``k<TAB>mean`` lines, ordered by key
    within each file; rows with a null key are written to ``set_aside_path``."""
    measurements.where(F.col("k").isNull()).write.mode("errorifexists").parquet(set_aside_path)
    means = rel.mean_by_key(measurements.where(F.col("k").isNotNull())).select("k", "mean")
    means = stage(means, fresh_folder(means.sparkSession, "means"))  # computed once, for the lines and the caller
    write_key_value(means, out_path, "k", "mean", sort_by=["k"])
    return means


def average_by_key_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean per non-null key written as k<TAB>mean lines; rows without a key set aside."""
    rows = load_table(spark, tables_dir, "measurements").select("k", "v")
    return average_job(rows, fresh_folder(spark, "average-out"), fresh_folder(spark, "average-set-aside"))


# --- daily means restated by late rows ---------------------------------------------------------

RESTATED_MEANS_SQL = """
WITH d AS (SELECT k, CAST(recorded_at AS DATE) AS event_day, CAST(received_at AS DATE) AS arrival_day, COUNT(*) AS n, SUM(v) AS s
           FROM measurements WHERE k IS NOT NULL AND v IS NOT NULL GROUP BY ALL)
SELECT a.k, a.event_day, a.arrival_day, a.n AS n_late,
       SUM(b.s) FILTER (WHERE b.arrival_day < a.arrival_day) / SUM(b.n) FILTER (WHERE b.arrival_day < a.arrival_day) AS mean_before,
       SUM(b.s) / SUM(b.n) AS mean_after
FROM d a JOIN d b ON a.k = b.k AND a.event_day = b.event_day AND b.arrival_day <= a.arrival_day
WHERE a.arrival_day > a.event_day GROUP BY a.k, a.event_day, a.arrival_day, a.n
"""


def restate_daily_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How measurements that arrive on a later day change the daily means already reported per key."""
    return rel.restated_means(load_table(spark, tables_dir, "measurements"), "k", "v", "recorded_at", "received_at")


# --- measurements far outside their key's range --------------------------------------------------

OUTLIERS_SQL = """
WITH m AS (SELECT * FROM measurements WHERE k IS NOT NULL AND v IS NOT NULL AND isfinite(v)),
     c AS (SELECT k, MEDIAN(v) AS centre FROM m GROUP BY k),
     s AS (SELECT k, centre, MEDIAN(ABS(v - centre)) AS spread FROM m JOIN c USING (k) GROUP BY k, centre)
SELECT k, v, recorded_at, received_at, centre, spread FROM m JOIN s USING (k) WHERE ABS(v - centre) > 4.4478 * spread
"""


def flag_outlying_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements far outside their key's usual range, to be checked before averages are taken."""
    return rel.outliers(load_table(spark, tables_dir, "measurements").select("k", "v", "recorded_at", "received_at"), "k", "v")
