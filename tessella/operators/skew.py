"""Equi-joins that stay balanced when a few keys carry most of the pairs.

A many-to-many join on a key ``k`` produces ``n_left(k) * n_right(k)`` rows for
that key, and a hash-partitioned join computes all of them in the one task that
owns ``k``. Adaptive execution splits a partition only when its *input* is
large, so a key with a moderate number of rows on both sides but a quadratic
number of pairs slips through.

``balanced_join`` lays each key's pairs out as a grid. With ``P`` pairs per task
and ``T = sqrt(P)``, the left rows are divided into
``ceil(n_left * min(n_right, T) / P)`` parts and the right rows likewise, and each
part is copied across the parts of the other side. Every pair meets in exactly one
cell of the grid, so the result is the plain inner join. A cell holds about ``P``
pairs and at most about ``T`` rows of a side that is itself divided; for most keys the
formula gives a single cell.

The pairs are counted first, and the keys with several cells are written. Mostly there are none, and a plain join follows;
otherwise Spark knows the table's size and sends it to all tasks only if it is small. If all pairs
together are more than one task's, the join gets as many tasks as they need: adaptive execution would choose
their number by the size of the input, however many pairs come out of it.

``numbered_pairs`` is the same join for callers that sum the pairs up. It keeps the number of the task in which
a pair comes out, so they can be summed where they are before the sums move.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.session import fresh_folder
from tessella.sources.sinks import stage

# Pairs one task should produce.
DEFAULT_PAIRS_PER_TASK = 4_000_000
# Pairs or sums that a task should hold at once when each may belong to another group; one takes about 500 bytes.
SUMS_PER_TASK = 1_000_000
# Rows in which the heavy keys are written.
_SUMMARY_ROWS = 64

_LEFT, _RIGHT, _CELL = "_left_parts", "_right_parts", "_cell"
# The task in which a pair comes out.
TASK = "_task"


_DIVIDED = f"{_LEFT} > 1 OR {_RIGHT} > 1"


def _counted(left: DataFrame, right: DataFrame, key: str, pairs_per_task: int) -> DataFrame:
    """Every key on both sides with its rows and parts on either.

    Counts are doubles, so the pairs of two very large sides do not overflow.
    """
    n_left = left.groupBy(key).agg(F.count(F.lit(1)).cast("double").alias("_n_left"))
    n_right = right.groupBy(key).agg(F.count(F.lit(1)).cast("double").alias("_n_right"))
    side = F.lit(float(pairs_per_task) ** 0.5)

    def parts(mine: str, other: str) -> Column:
        return F.ceil(F.col(mine) * F.least(F.col(other), side) / F.lit(float(pairs_per_task)))

    return n_left.join(n_right, key).select(
        key, "_n_left", "_n_right", parts("_n_left", "_n_right").alias(_LEFT), parts("_n_right", "_n_left").alias(_RIGHT)
    )


def grid_parts(left: DataFrame, right: DataFrame, key: str, pairs_per_task: int = DEFAULT_PAIRS_PER_TASK) -> DataFrame:
    """Keys whose pairs fill more than one task, with the parts of either side."""
    return _counted(left, right, key, pairs_per_task).where(_DIVIDED)


def tasks_for(spark: SparkSession, pairs: float | None, pairs_per_task: int) -> int | None:
    """The number of tasks for so many pairs, or None if one task can make them all."""
    if not pairs or pairs <= pairs_per_task:
        return None
    return max(spark.sparkContext.defaultParallelism, math.ceil(pairs / pairs_per_task))


def balanced_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_spread: Sequence[str],
    right_spread: Sequence[str],
    pairs_per_task: int = DEFAULT_PAIRS_PER_TASK,
) -> DataFrame:
    """Inner equi-join on ``key`` that spreads the pairs of heavy keys over several tasks.

    ``left_spread`` / ``right_spread`` name columns that vary within a key on
    each side; their hash assigns a row to its part. The result has the columns
    of both sides (the key once), exactly as ``left.join(right, key)``.
    """
    return numbered_pairs(left, right, key, left_spread, right_spread, pairs_per_task, pairs_per_task)[0].drop(TASK)


def numbered_pairs(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_spread: Sequence[str],
    right_spread: Sequence[str],
    pairs_per_task: int = DEFAULT_PAIRS_PER_TASK,
    sums_per_task: int = SUMS_PER_TASK,
) -> tuple[DataFrame, int | None]:
    """The pairs of :func:`balanced_join` and the number of tasks that they need, None if one can make them all.

    With several tasks the column ``_task`` tells where a pair comes out. Grouping by it and others moves no pair.
    A task gets about ``sums_per_task`` pairs if that is less than ``pairs_per_task``, by which heavy keys are divided.
    """
    spark = left.sparkSession
    heavy = F.collect_list(F.when(F.expr(_DIVIDED), F.struct(key, _LEFT, _RIGHT))).alias("_heavy")
    counted = _counted(left, right, key, pairs_per_task).groupBy(F.pmod(F.xxhash64(key), F.lit(_SUMMARY_ROWS)).alias("_row"))
    summary = stage(counted.agg(F.sum(F.col("_n_left") * F.col("_n_right")).alias("_pairs"), heavy), fresh_folder(spark, "heavy-keys"))
    pairs, n_heavy = summary.agg(F.sum("_pairs"), F.sum(F.size("_heavy"))).first()
    tasks = tasks_for(spark, pairs, min(pairs_per_task, sums_per_task))

    def joined(a: DataFrame, b: DataFrame, keys: list[str]) -> DataFrame:
        if tasks is None:
            return a.join(b, keys)
        task = F.pmod(F.xxhash64(*keys), F.lit(tasks)).cast("int")
        a, b = (side.withColumn(TASK, task).repartitionById(tasks, TASK) for side in (a, b))
        return a.join(b, [*keys, TASK])

    if not n_heavy:
        return joined(left, right, [key]), tasks
    grid = summary.select(F.explode("_heavy").alias("_key")).select("_key.*")
    rows, columns = (F.coalesce(F.col(c), F.lit(1).cast("bigint")) for c in (_LEFT, _RIGHT))

    def part(spread: Sequence[str], parts: Column) -> Column:
        return F.pmod(F.xxhash64(*spread), parts)

    across = F.transform(F.sequence(F.lit(0).cast("bigint"), columns - 1), lambda c: part(left_spread, rows) * columns + c)
    down = F.transform(F.sequence(F.lit(0).cast("bigint"), rows - 1), lambda r: r * columns + part(right_spread, columns))
    placed_left = left.join(grid, key, "left").withColumn(_CELL, F.explode(across)).drop(_LEFT, _RIGHT)
    placed_right = right.join(grid, key, "left").withColumn(_CELL, F.explode(down)).drop(_LEFT, _RIGHT)
    return joined(placed_left, placed_right, [key, _CELL]).drop(_CELL), tasks
