"""Reproducible shuffle into shards of equal row counts.

Rows get global numbers in the order of their id, and a keyed Feistel network
permutes the numbers. The network works on a grid of at least as many places as
there are rows; a number that lands beyond the last row walks on through the
network until it is back inside, which keeps the permutation exact. A row's
position gives its shard and slot, and the inverse gives the row at any slot,
so no shuffled copy is needed to find or resume one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessella.llm.text import id_and_text
from tessella.session import fresh_folder

ROUNDS = 6


def number_rows(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``row``, the gapless position from 0 in the given order.

    The rows are written once in range partitions, which fixes the order of
    ties; only one count per partition then passes through a single task.
    """
    spark, folder = rows.sparkSession, fresh_folder(rows.sparkSession, "numbered-rows")
    part, place = F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_place")
    rows.orderBy(*order).select(F.struct(*rows.columns).alias("_row"), part, place).write.parquet(folder)
    placed = spark.read.parquet(folder)
    counts = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_place").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_part", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    # One row per partition, so the broadcast side is bounded by the partition count.
    return placed.join(F.broadcast(starts), "_part").select("_row.*", (F.col("_place") + F.col("_shift")).alias("row"))


def _network(number: Column, width: int, height: int, key: int, inverse: bool) -> Column:
    """One pass of the keyed network over a grid of ``height`` rows and ``width`` columns."""
    start = F.struct(F.floor(number / width).alias("y"), (number % width).alias("x"))
    rounds = [F.lit(k) for k in (reversed(range(ROUNDS)) if inverse else range(ROUNDS))]

    def turn(place: Column, k: Column) -> Column:
        x, y, sign = place["x"], place["y"], -1 if inverse else 1
        by_x = F.pmod(y + sign * F.pmod(F.xxhash64(F.lit(key), k, x), F.lit(height)), F.lit(height))
        by_y = F.pmod(x + sign * F.pmod(F.xxhash64(F.lit(key), k, y), F.lit(width)), F.lit(width))
        even = k % 2 == 0
        return F.struct(F.when(even, by_x).otherwise(y).alias("y"), F.when(even, x).otherwise(by_y).alias("x"))

    return F.aggregate(F.array(*rounds), start, turn, lambda place: place["y"] * width + place["x"])


def permute(number: Column, n_rows: int, key: int, inverse: bool = False) -> Column:
    """The keyed permutation of ``0 .. n_rows-1`` at ``number``, or its inverse."""
    width = max(1, math.isqrt(max(0, n_rows - 1)) + 1)
    height = max(1, -(-n_rows // width))
    # Places beyond the last row: the longest possible walk outside.
    outside = width * height - n_rows
    first = _network(number.cast("bigint"), width, height, key, inverse)
    if not outside:
        return first
    walk = F.aggregate(
        F.sequence(F.lit(1), F.lit(outside)),
        first,
        lambda at, _: F.when(at < n_rows, at).otherwise(_network(at, width, height, key, inverse)),
    )
    return F.when(first < n_rows, first).otherwise(walk)


def assign_shards(
    docs: DataFrame, shards: int = 8, key: int = 2024, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(doc_id, size, text_crc32, row, shard, slot)`` for every row.

    Shard sizes differ by at most one row and slots are gapless from 0 in each
    shard. ``size`` is the text's UTF-8 bytes plus 1; a null text counts as
    empty. Null ids are numbered first; rows that are equal in all columns are
    interchangeable. Other columns are ignored; an empty table gives no rows.
    """
    rows = id_and_text(docs, id_col, text_col).select(
        "doc_id",
        (F.octet_length("text") + 1).cast("bigint").alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
    )
    numbered = number_rows(rows, ["doc_id", "text_crc32", "size"])
    placed = numbered.withColumn("_at", permute(F.col("row"), numbered.count(), key))
    return placed.select(
        *numbered.columns,
        (F.col("_at") % shards).cast("int").alias("shard"),
        F.floor(F.col("_at") / shards).cast("bigint").alias("slot"),
    )


def rows_at(slots: DataFrame, n_rows: int, shards: int = 8, key: int = 2024) -> DataFrame:
    """Add ``row``, the global row number stored at each ``(shard, slot)``."""
    at = F.col("slot").cast("bigint") * shards + F.col("shard")
    return slots.withColumn("row", permute(at, n_rows, key, inverse=True))
