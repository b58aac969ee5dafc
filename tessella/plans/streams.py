"""Streaming jobs over the tables, each read as a stream of its files.

Each job runs its stream until the input available now is processed and
returns the table the stream keeps current. Progress, output and state live
in a fresh folder under the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessella.plans import landing, products, records
from tessella.session import fresh_folder
from tessella.sources.tables import load_table, right_matrix
from tessella.streaming import jobs


def _source(tables_dir: str, name: str) -> str:
    # A glob naming the table, so the file source watches it whether the table
    # is one Parquet file or a folder of part files.
    return f"{tables_dir.rstrip('/')}/{{{name}.parquet}}"


# Bytes of files that each core takes in one trigger of a stream whose state grows with its input. A trigger's
# changed keys are gathered in memory before they go to the state store.
TRIGGER_BYTES = 16 << 20


def _stream(spark: SparkSession, tables_dir: str, name: str, **limits: int) -> DataFrame:
    schema = load_table(spark, tables_dir, name).schema
    return jobs.parquet_stream(spark, _source(tables_dir, name), schema, **limits)


def state_partitions(spark: SparkSession) -> int:
    """State partitions for the stateful streams: one per core of the cluster."""
    return spark.sparkContext.defaultParallelism


def _folders(spark: SparkSession, name: str) -> tuple[str, str]:
    base = fresh_folder(spark, name)
    return f"{base}/table", f"{base}/checkpoint"


CELL_SUMS_SQL = products.SUM_CELLS_SQL


def stream_cell_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-cell sums of M's entries, kept current as entries stream in."""
    jobs.prefer_rocksdb_state(spark)
    limit = TRIGGER_BYTES * state_partitions(spark)
    entries = _stream(spark, tables_dir, "left_cells", max_bytes_per_trigger=limit).select("i", "j", "value")
    return jobs.run_cell_sums(entries, *_folders(spark, "stream-cell-sums"), state_partitions(spark))


RUNNING_MEAN_SQL = records.MEAN_BY_KEY_SQL


def stream_running_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running mean and count per key as measurements stream in."""
    jobs.prefer_rocksdb_state(spark)
    rows = _stream(spark, tables_dir, "measurements").select("k", "v")
    return jobs.run_running_mean(rows, *_folders(spark, "stream-running-mean"), state_partitions(spark))


def stream_windowed_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly mean per key by event time; rows later than the watermark are dropped."""
    jobs.prefer_rocksdb_state(spark)
    rows = _stream(spark, tables_dir, "measurements").select("k", "v", "recorded_at")
    table, checkpoint = _folders(spark, "stream-windowed-mean")
    return jobs.run_windowed_mean(rows, table, checkpoint, state_partitions=state_partitions(spark))


EMPLOYEE_JOIN_SQL = records.TYPED_JOIN_SQL


def stream_employee_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees streamed against the static departments table."""
    employees = _stream(spark, tables_dir, "employees").select("ename", "dno", "address")
    departments = load_table(spark, tables_dir, "departments").select("dname", "dno")
    return jobs.run_employee_join(employees, departments, *_folders(spark, "stream-employee-join"))


LEFT_STREAM_PRODUCT_SQL = products.SPARSE_PRODUCT_SQL


def stream_multiply_left(spark: SparkSession, tables_dir: str) -> DataFrame:
    """M's entries streamed against the static N; the product kept current."""
    jobs.prefer_rocksdb_state(spark)
    entries = _stream(spark, tables_dir, "left_cells").select("i", "j", "value")
    return jobs.run_product_against(entries, right_matrix(spark, tables_dir), *_folders(spark, "stream-product"))


STREAMED_ROW_TOTALS_SQL = products.ROW_TOTALS_SQL


def stream_row_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """M's entries streamed against the static N; the row totals of the product kept current."""
    entries = _stream(spark, tables_dir, "left_cells").select("i", "j", "value")
    return jobs.run_row_totals(entries, right_matrix(spark, tables_dir), *_folders(spark, "stream-row-totals"))


# Streams keep each path's first delivery instead of its latest.
_FIRST_SQL = landing._PARSED_SQL.replace("MAX(landed_at)", "MIN(landed_at)")

INGESTED_LINES_SQL = f"""
WITH {_FIRST_SQL}
SELECT split_part(path, '/', 1) AS matrix, path, line_no, pi AS i, pj AS j, pv AS value
FROM latest WHERE ok
"""


def stream_ingest_matrix_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines parsed into typed entries as they arrive, first delivery per path."""
    landed = _stream(spark, tables_dir, "matrix_lines").select(
        "path", "line_no", "line", "landed_at"
    )
    return jobs.run_ingest_lines(landed, *_folders(spark, "stream-ingest")).select(
        "matrix", "path", "line_no", "i", "j", "value"
    )


LINES_STREAM_PRODUCT_SQL = landing.STRICT_FILES_PRODUCT_SQL.replace("MAX(landed_at)", "MIN(landed_at)")


def stream_lines_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sparse product of accepted first deliveries, kept current as files land."""
    landed = _stream(spark, tables_dir, "matrix_lines").select(
        "path", "line_no", "line", "landed_at"
    )
    return jobs.run_lines_product(landed, *_folders(spark, "stream-lines-product"))
