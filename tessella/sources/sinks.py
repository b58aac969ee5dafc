"""Text sinks and staging.

Every sink refuses an existing output folder (the writer's default
``errorifexists`` mode): a job never overwrites earlier results. Lines are
written with ``write.text`` from a single string column, so no quoting or
trimming is applied.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.functions.format import join_fields, key_value_line, matrix_line
from tessella.session import fresh_folder

# Lines that are put together before they reach the task writing a single file.
PIECE_LINES = 100


def in_order(rows: DataFrame, order: list, tasks: int | None = None) -> DataFrame:
    """``rows`` with ``_part`` and ``_at``, which ascend together in ``order``.

    The rows are range-partitioned by sampled bounds, so one dense row is split between partitions;
    each partition is sorted, and its number and the positions in it are written with the rows to the
    shared folder, which fixes them and cuts lineage. ``tasks`` sets the number of partitions, otherwise
    the session does.
    """
    spark = rows.sparkSession
    sorted_rows = rows.orderBy(*order) if tasks is None else rows.repartitionByRange(tasks, *order).sortWithinPartitions(*order)
    placed = sorted_rows.select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_at"))
    folder = fresh_folder(spark, "ordered-rows")
    placed.write.parquet(folder)
    return spark.read.parquet(folder).withColumn("_at", F.col("_at") - F.shiftleft(F.col("_part").cast("bigint"), 33))


def _joined_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines put together to pieces of ``PIECE_LINES``."""
    for batch in batches:
        if batch.num_rows:
            ends = pa.array([*range(0, batch.num_rows, PIECE_LINES), batch.num_rows], pa.int32())
            yield pa.RecordBatch.from_arrays([pc.binary_join(pa.ListArray.from_arrays(ends, batch.column(0)), "\n")], ["value"])


def _in_file_order(ordered: DataFrame) -> DataFrame:
    """``ordered`` staged and read back file after file, so that its partitions keep their order without being sorted again."""
    spark = ordered.sparkSession
    folder = fresh_folder(spark, "ordered-lines")
    staged = stage(ordered, folder)
    # Spark numbers the files by partition.
    names = sorted(file.rsplit("/", 1)[1] for file in staged.inputFiles())
    parts = [spark.read.schema(staged.schema).parquet(f"{folder}/{name}") for name in names]
    while len(parts) > 1:  # in pairs, which keeps the plan flat
        parts = [reduce(DataFrame.union, parts[at : at + 2]) for at in range(0, len(parts), 2)]
    return parts[0]


def refuse_existing(spark: SparkSession, *paths: str) -> None:
    """Raise if one of these folders exists; jobs with several outputs call it before they write the first."""
    settings = spark._jsparkSession.sessionState().newHadoopConf()
    for path in paths:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        if folder.getFileSystem(settings).exists(folder):
            raise FileExistsError(f"output folder already exists: {path}")


def write_lines(
    df: DataFrame,
    line: Column | str,
    path: str,
    sort_by: list[str] | None = None,
    single_file: bool = False,
) -> None:
    """Write one text line per row of ``df``.

    ``sort_by`` orders lines within each output file (each part file is then
    sorted, as a key-sorted reducer output is). With ``single_file`` all lines
    go to exactly one file, ordered by ``sort_by``: they are sorted and put together to pieces in
    parallel, and the one task that writes the file reads the pieces in order, holding few at a time.
    """
    line_col = F.coalesce(F.col(line) if isinstance(line, str) else line, F.lit(""))
    if single_file and sort_by:
        lines = df.select(*sort_by, line_col.alias("_line")).orderBy(*sort_by).select("_line")
        out = _in_file_order(lines.mapInArrow(_joined_lines, "value string")).coalesce(1)
    elif single_file:
        out = df.select(line_col.alias("value")).repartition(1)
    elif sort_by:
        out = df.sortWithinPartitions(*sort_by).select(line_col.alias("value"))
    else:
        out = df.select(line_col.alias("value"))
    out.write.mode("errorifexists").text(path)


def write_matrix(
    m: DataFrame, path: str, tab_before_value: bool = False, single_file: bool = False, ordered: bool = True
) -> None:
    """Write entries as ``i,j,value`` lines (``i,j,<TAB>value`` on request).

    A null value is written as an empty field; ``-0.0`` as ``0.0``.
    """
    line = matrix_line(F.col("i"), F.col("j"), F.col("value"), tab_before_value)
    write_lines(m, line, path, ["i", "j"] if ordered else None, single_file)


def write_key_value(df: DataFrame, path: str, key: Column | str, value: Column | str, sort_by=None) -> None:
    """Write ``key<TAB>value`` lines."""
    k = F.col(key) if isinstance(key, str) else key
    v = F.col(value) if isinstance(value, str) else value
    write_lines(df, key_value_line(k, v), path, sort_by)


def write_records(df: DataFrame, path: str, columns: list[str], sep: str = ",") -> None:
    """Write the given columns separated by ``sep``, unquoted; null as empty text."""
    write_lines(df, join_fields(sep, *[F.col(c) for c in columns]), path)


def stage(df: DataFrame, path: str, group_bytes: int | None = None) -> DataFrame:
    """Materialise ``df`` as Parquet at ``path`` and return a scan of it.

    Cuts the lineage: a lost executor later re-reads the staged files instead
    of recomputing the plan. The folder must outlive the returned DataFrame.

    Parquet looks at the size of what it holds only after 100 rows, too late for rows of several megabytes.
    With ``group_bytes`` it looks after every row and writes a row group out at that size, which bounds
    the memory of the tasks that write and read such rows.
    """
    writer = df.write.mode("errorifexists")
    if group_bytes is not None:
        writer = writer.option("parquet.block.size", group_bytes)
        writer = writer.option("parquet.page.size.row.check.min", 1).option("parquet.page.size.row.check.max", 1)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
