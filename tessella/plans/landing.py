"""Jobs over matrix files as they land: validation, typed loading, delivery
merging, and whole file-to-file products.

A line is ``i,j,value``: split at commas, the first three fields trimmed of
spaces, tabs and carriage returns, later fields ignored. ``i`` and ``j`` are
signed 64-bit integers; ``value`` is a decimal, an exponent, ``NaN`` or
``Infinity``. Any other line is malformed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.operators import history
from tessella.operators import matrix as mx
from tessella.session import fresh_folder
from tessella.sources import landed as ld
from tessella.sources.sinks import stage, write_matrix
from tessella.sources.tables import load_table
from tessella.plans.products import read_matrix_output


def _landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "matrix_lines").select("path", "line_no", "line", "landed_at")


def _staged(df: DataFrame, name: str) -> DataFrame:
    """Validated lines feed several outputs; stage them once instead of re-parsing per output."""
    return stage(df, fresh_folder(df.sparkSession, name))


# --- the parsing rule in DuckDB SQL, for the SQL statements of results below ------

_FIELD_SQL = "trim(string_split(line, ',')[{n}], ' ' || chr(9) || chr(13))"
_LONG_SQL = "CASE WHEN regexp_matches({f}, '^[+-]?[0-9]+$') THEN TRY_CAST({f} AS BIGINT) END"
_DOUBLE_SQL = (
    "CASE WHEN regexp_matches({f}, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$') "
    "OR regexp_matches({f}, '^[+-]?(NaN|Infinity)$') THEN TRY_CAST({f} AS DOUBLE) END"
)
_PARSED_SQL = f"""
parsed AS (
  SELECT path, line_no, landed_at, line,
         len(string_split(line, ',')) AS n_fields,
         {_LONG_SQL.format(f=_FIELD_SQL.format(n=1))} AS pi,
         {_LONG_SQL.format(f=_FIELD_SQL.format(n=2))} AS pj,
         {_DOUBLE_SQL.format(f=_FIELD_SQL.format(n=3))} AS pv
  FROM (SELECT DISTINCT path, line_no, landed_at, line FROM matrix_lines)
), checked AS (
  SELECT *, (n_fields >= 3 AND pi IS NOT NULL AND pj IS NOT NULL AND pv IS NOT NULL) AS ok
  FROM parsed
), latest AS (
  SELECT c.* FROM checked c
  JOIN (SELECT path, MAX(landed_at) AS landed_at FROM matrix_lines GROUP BY path) l
  USING (path, landed_at)
)
"""


# --- per-line validation and lenient load ------------------------------------------

VALIDATED_LINES_SQL = f"""
WITH {_PARSED_SQL}
SELECT path, line_no, landed_at, ok,
       CASE WHEN ok THEN pi END AS i, CASE WHEN ok THEN pj END AS j, CASE WHEN ok THEN pv END AS value
FROM checked
"""


def validate_job(landed: DataFrame, quarantine_path: str) -> DataFrame:
    """Every distinct line flagged well-formed or not, with its fields when it is;
    malformed lines are written with path, line number and raw text to
    ``quarantine_path``."""
    checked = _staged(ld.validate(landed), "validated-lines")
    ld.quarantine(checked).write.mode("errorifexists").parquet(quarantine_path)
    return checked.select("path", "line_no", "landed_at", "ok", "i", "j", "value")


def validate_matrix_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct landed line flagged well-formed or not, with its parsed fields; malformed lines are quarantined."""
    return validate_job(_landed(spark, tables_dir), fresh_folder(spark, "lines-quarantine"))


LENIENT_LINES_SQL = f"""
WITH {_PARSED_SQL}
SELECT path, line_no, landed_at, pi AS i, pj AS j, pv AS value FROM checked
"""


def scan_matrix_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct line as ``(i, j, value)``, each missing or bad field null."""
    return ld.lenient(_landed(spark, tables_dir))


# --- delivery report ------------------------------------------------------------------

DELIVERY_REPORT_SQL = f"""
WITH {_PARSED_SQL}
SELECT path, landed_at, split_part(path, '/', 1) AS matrix,
       COUNT(*) AS n_lines, COUNT(*) FILTER (WHERE NOT ok) AS n_malformed,
       landed_at < MAX(landed_at) OVER (PARTITION BY path) AS superseded
FROM checked GROUP BY path, landed_at
"""


def lines_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per delivery: its matrix, line counts, malformed lines and whether a later delivery supersedes it."""
    return ld.delivery_report(_landed(spark, tables_dir))


# --- batch load of the latest deliveries --------------------------------------------

LOADED_ENTRIES_SQL = f"""
WITH {_PARSED_SQL}
SELECT split_part(path, '/', 1) AS matrix, path, line_no, pi AS i, pj AS j, pv AS value
FROM latest WHERE ok
"""


def load_tables_job(landed: DataFrame, out_path: str) -> DataFrame:
    """Load each path's latest delivery into typed entry tables.

    Writes ``<out_path>/entries`` partitioned by matrix (``matrix=m`` is M,
    ``matrix=n`` is N) and ``<out_path>/quarantine`` with the malformed lines.
    Refuses existing tables. Returns the entries read back.
    """
    checked = _staged(ld.validate(ld.latest_deliveries(landed)), "validated-lines")
    entries = ld.typed_entries(checked)
    entries.write.mode("errorifexists").partitionBy("matrix").parquet(f"{out_path}/entries")
    ld.quarantine(checked).write.mode("errorifexists").parquet(f"{out_path}/quarantine")
    # A partitioned write of no rows leaves no file to take the schema from.
    loaded = landed.sparkSession.read.schema(entries.schema).parquet(f"{out_path}/entries")
    return loaded.select("matrix", "path", "line_no", "i", "j", "value")


def load_matrix_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed M and N entry tables from each path's latest delivery, malformed lines quarantined."""
    return load_tables_job(_landed(spark, tables_dir), fresh_folder(spark, "matrix-tables"))


# --- merging deliveries into a keyed table -------------------------------------------


def merge_deliveries(
    entries: DataFrame, versions: DataFrame, landed: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Merge new deliveries into an entry table keyed by ``(path, line_no)``.

    ``entries`` holds ``(matrix, path, line_no, i, j, value, landed_at)``, and
    ``versions`` the ``landed_at`` of the delivery each path currently shows
    (kept separately, because a delivery of only malformed lines still
    replaces its path's rows). Applying deliveries one at a time in landing
    order leaves each path with the rows of its latest delivery, so the merge
    is done set-wise: the newest delivery per path wins, and a rerun of a
    delivery already merged gives the same table. Returns ``(entries,
    versions, quarantine)`` for the new state.
    """
    incoming = landed.groupBy("path").agg(F.max("landed_at").alias("landed_at"))
    winners = versions.unionByName(incoming).groupBy("path").agg(F.max("landed_at").alias("landed_at"))
    from_incoming = winners.join(incoming, ["path", "landed_at"], "left_semi")
    checked = _staged(ld.validate(landed), "validated-lines")
    fresh = (
        checked.join(from_incoming, ["path", "landed_at"], "left_semi")
        .where(F.col("ok"))
        .withColumn("matrix", ld.matrix_name())
    )
    kept = entries.join(from_incoming.select("path"), "path", "left_anti").join(
        winners, ["path", "landed_at"], "left_semi"
    )
    columns = ["matrix", "path", "line_no", "i", "j", "value", "landed_at"]
    merged = kept.select(*columns).unionByName(fresh.select(*columns))
    return merged, winners, ld.quarantine(checked)


ENTRY_TABLE_SCHEMA = "matrix STRING, path STRING, line_no BIGINT, i BIGINT, j BIGINT, value DOUBLE, landed_at TIMESTAMP"
VERSION_SCHEMA = "path STRING, landed_at TIMESTAMP"


def upsert_job(spark: SparkSession, landed: DataFrame, table_path: str, previous: str | None = None) -> DataFrame:
    """Merge ``landed`` into the table snapshot at ``previous`` (or an empty
    table) and write the new snapshot to ``table_path`` (``entries``,
    ``versions`` and ``quarantine`` folders). Returns the new entries.
    """
    if previous is None:
        entries = spark.createDataFrame([], ENTRY_TABLE_SCHEMA)
        versions = spark.createDataFrame([], VERSION_SCHEMA)
    else:
        entries = spark.read.parquet(f"{previous}/entries")
        versions = spark.read.parquet(f"{previous}/versions")
    merged, winners, rejected = merge_deliveries(entries, versions, landed)
    merged.write.mode("errorifexists").parquet(f"{table_path}/entries")
    winners.write.mode("errorifexists").parquet(f"{table_path}/versions")
    rejected.write.mode("errorifexists").parquet(f"{table_path}/quarantine")
    return spark.read.parquet(f"{table_path}/entries")


def upsert_matrix_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All deliveries merged into an empty keyed entry table; each path keeps its latest delivery's rows."""
    merged = upsert_job(spark, _landed(spark, tables_dir), fresh_folder(spark, "entry-table"))
    return merged.select("matrix", "path", "line_no", "i", "j", "value")


# --- whole file-to-file products --------------------------------------------------------

STRICT_FILES_PRODUCT_SQL = f"""
WITH {_PARSED_SQL},
accepted AS (
  SELECT * FROM latest WHERE (path, landed_at) NOT IN (SELECT (path, landed_at) FROM latest WHERE NOT ok)
), m AS (SELECT pi AS i, pj AS j, pv AS value FROM accepted WHERE split_part(path, '/', 1) = 'm'),
   n AS (SELECT pi AS i, pj AS j, pv AS value FROM accepted WHERE split_part(path, '/', 1) = 'n')
SELECT m.i AS i, n.j AS j, SUM(m.value * n.value) AS value
FROM m JOIN n ON m.j = n.i GROUP BY m.i, n.j
"""


def text_files_product_job(landed: DataFrame, out_path: str, rejected_path: str) -> DataFrame:
    """Strict whole-file product of the latest deliveries.

    A delivery holding any malformed line is rejected whole; the rejected
    deliveries are listed in ``rejected_path``. The product of the accepted
    lines is written as ``i,j,value`` lines ascending by ``(i, j)`` (range
    partitioned, so part files follow each other in order). Returns the
    cells read back.
    """
    checked = _staged(ld.validate(ld.latest_deliveries(landed)), "validated-lines")
    accepted, rejected = ld.accepted_only(checked)
    rejected.write.mode("errorifexists").parquet(rejected_path)
    m, n = ld.split_matrices(ld.typed_entries(accepted))
    cells = mx.multiply(m, n).orderBy("i", "j")
    write_matrix(cells, out_path)
    return read_matrix_output(landed.sparkSession, out_path)


def multiply_text_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict product of the latest deliveries: deliveries with a bad line are rejected whole, the product written as ordered lines."""
    return text_files_product_job(
        _landed(spark, tables_dir), fresh_folder(spark, "files-product"), fresh_folder(spark, "files-rejected")
    )


LENIENT_FILES_PRODUCT_SQL = f"""
WITH {_PARSED_SQL},
m AS (SELECT pi AS i, pj AS j, pv AS value FROM latest WHERE split_part(path, '/', 1) = 'm'),
n AS (SELECT pi AS i, pj AS j, pv AS value FROM latest WHERE split_part(path, '/', 1) = 'n')
SELECT m.i AS i, n.j AS j, SUM(m.value * n.value) AS value
FROM m JOIN n ON m.j = n.i WHERE m.i IS NOT NULL AND n.j IS NOT NULL GROUP BY m.i, n.j
"""


def lenient_script_job(landed: DataFrame, out_path: str) -> DataFrame:
    """Lenient whole-file product of the latest deliveries: bad fields load as
    null, entries with a null index take no part, null values are skipped.
    Writes ``i,j,value`` lines ascending by ``(i, j)``; returns the cells read back."""
    loaded = _staged(
        ld.lenient(ld.latest_deliveries(landed)).withColumn("matrix", ld.matrix_name()), "lenient-lines"
    )
    m, n = ld.split_matrices(loaded)
    cells = mx.multiply(m, n).orderBy("i", "j")
    write_matrix(cells, out_path)
    return read_matrix_output(landed.sparkSession, out_path)


def multiply_lenient_script(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lenient product of the latest deliveries (bad fields null), written as ordered lines."""
    return lenient_script_job(_landed(spark, tables_dir), fresh_folder(spark, "lenient-product"))


# --- how the product changes as files land --------------------------------------------

PRODUCT_CHANGES_SQL = f"""
WITH {_PARSED_SQL}, days AS (
  SELECT day, LAG(day) OVER (ORDER BY day) AS day_before FROM (SELECT DISTINCT CAST(landed_at AS DATE) AS day FROM matrix_lines)
), newest AS (
  SELECT day, path, MAX(landed_at) AS landed_at FROM matrix_lines JOIN days ON CAST(landed_at AS DATE) <= day GROUP BY day, path
), entries AS (
  SELECT day, split_part(path, '/', 1) AS matrix, pi, pj, pv FROM newest JOIN checked USING (path, landed_at) WHERE ok
), cells AS (
  SELECT m.day AS day, m.pi AS i, n.pj AS j, SUM(m.pv * n.pv) AS value
  FROM entries m JOIN entries n ON m.day = n.day AND m.pj = n.pi
  WHERE m.matrix = 'm' AND n.matrix = 'n' GROUP BY ALL
), earlier AS (
  SELECT days.day, i, j, value FROM cells JOIN days ON cells.day = day_before
)
SELECT day, i, j, b.value AS value_before, a.value AS value_after
FROM cells a FULL JOIN earlier b USING (day, i, j) WHERE a.value IS DISTINCT FROM b.value
"""


def product_changes_job(landed: DataFrame) -> DataFrame:
    """``(day, i, j, value_before, value_after)``: what landed files changed in the product of M and N, day by day.

    A day's state holds each path's latest delivery so far. Malformed lines are left out.
    """
    lines = ld.validate(landed).where("ok").join(ld.delivery_periods(landed), ld.DELIVERY)
    entries = _staged(lines.select(ld.matrix_name().alias("matrix"), "path", "i", "j", "value", "since", "until"), "dated-entries")
    return history.product_changes(entries.where("matrix = 'm'"), entries.where("matrix = 'n'"), source="path")


def product_change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every day on which matrix files landed, the cells of their product that changed, before and after."""
    return product_changes_job(_landed(spark, tables_dir))
