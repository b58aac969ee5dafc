"""Loading the Parquet tables a job receives.

A job is pointed at a folder that holds one ``<name>.parquet`` per table.
Reading is lazy: Catalyst prunes the columns a plan does not use and pushes
filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` from the folder ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def left_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The left matrix M as entries ``(i, j, value)``."""
    return load_table(spark, tables_dir, "left_cells").select("i", "j", "value")


def right_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The right matrix N as entries ``(i, j, value)``."""
    return load_table(spark, tables_dir, "right_cells").select("i", "j", "value")


def register(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` to SQL as ``name``, replacing any view of that name."""
    df.createOrReplaceTempView(name)
    return df
