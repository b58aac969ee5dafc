"""The best rows of every group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_key(rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of each key in ``order``, with their place from 1 in the column ``rank``.

    Spark drops all but the first ``k`` of a key in every task before it moves rows to their key
    (``WindowGroupLimit``), so a key with very many rows sends few. ``order`` should leave no ties.
    """
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank, place).where(F.col(rank) <= k)


def top_over_tasks(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], k: int, task: str, tasks: int, rank: str = "rank"
) -> DataFrame:
    """:func:`top_per_key` for rows that already lie in ``tasks`` tasks, numbered by the column ``task``.

    Each task keeps its own first ``k`` rows of a key. If keys have few rows, nearly all are left, so they are ranked
    by as many tasks again, not by the session's number of shuffle partitions.
    """
    first = top_per_key(rows, [*keys, task], order, k, rank).drop(rank, task)
    return top_per_key(first.repartition(tasks, *keys), keys, order, k, rank)
