"""How a matrix product changes over time, from entries that hold for a span of days.

The product is never formed day by day. Entries that stay the same from one version to the next become one
entry with a longer span, so each pair of entries meets once, however many days it lasts. A cell is then
summed on those days only on which one of its pairs begins or ends. It is summed anew on each: taking what
ended off a running total would leave the rounding errors of values long gone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessella.operators.matrix import finite_value, product_sum, product_value, value_summary
from tessella.operators.skew import DEFAULT_PAIRS_PER_TASK, balanced_join

# Changes this small against the sum of a cell's absolute products are rounding differences.
ROUNDING = 1e-12
# Stands for the end of a span that has none.
OPEN = "9999-12-31"
FLAGS = ["_nan", "_pinf", "_ninf", "_nonnull"]


def lasting_entries(m: DataFrame, source: str) -> DataFrame:
    """``(i, j, total, classes, size, since, until)``: summed coordinates of each source, over the longest spans without a change.

    ``size`` sums absolute values, for judging rounding errors; ``until`` is :data:`OPEN` where there is no end.
    """
    coordinate = [source, "i", "j"]
    summed = (
        m.where("i is not null and j is not null")
        .groupBy(*coordinate, "since", F.coalesce("until", F.lit(OPEN).cast("date")).alias("until"))
        .agg(*value_summary("value", "total", "classes"), F.coalesce(F.sum(F.abs(finite_value(F.col("value")))), F.lit(0.0)).alias("size"))
    )
    order = Window.partitionBy(*coordinate).orderBy("since")
    same = [F.lag(c).over(order).eqNullSafe(F.col(now)) for c, now in (("until", "since"), ("total", "total"), ("classes", "classes"))]
    runs = summed.withColumn("_new", (~(same[0] & same[1] & same[2])).cast("int")).withColumn("_run", F.sum("_new").over(order))
    return (
        runs.groupBy(*coordinate, "_run")
        .agg(*[F.first(c).alias(c) for c in ("total", "classes")], F.max("size").alias("size"), F.min("since").alias("since"), F.max("until").alias("until"))
        .drop(source, "_run")
    )


def _differs(value: Column, before: Column, size: Column) -> Column:
    # Spark takes NaN as equal to NaN and as greater than all numbers.
    return ~(value.eqNullSafe(before) | F.coalesce(F.abs(value - before) <= ROUNDING * size, F.lit(False)))


def product_changes(m: DataFrame, n: DataFrame, source: str, pairs_per_task: int = DEFAULT_PAIRS_PER_TASK) -> DataFrame:
    """``(day, i, j, value_before, value_after)``: cells of ``M x N`` that appear, vanish or change, on each day they do.

    Both sides have ``(i, j, value, since, until)``, an entry holding from the day ``since`` until before ``until``
    (null: to this day), and a column named ``source``. Versions of one source must not overlap in time. Where
    a cell doesn't exist its value is null. ``value_after`` is exactly the cell's next ``value_before``.
    """
    left = lasting_entries(m, source).select("i", F.col("j").alias("k"), *[F.col(c).alias(f"{c}_m") for c in ("total", "classes", "size", "since", "until")])
    right = lasting_entries(n, source).select(F.col("i").alias("k"), "j", *[F.col(c).alias(f"{c}_n") for c in ("total", "classes", "size", "since", "until")])
    pairs = balanced_join(left, right, "k", ["i"], ["j"], pairs_per_task)
    spans = (
        pairs.withColumns({"since": F.greatest("since_m", "since_n"), "until": F.least("until_m", "until_n")})
        .where("since < until")
        .groupBy("i", "j", "since", "until")
        .agg(*product_sum("total_m", "classes_m", "total_n", "classes_n"), F.sum(F.col("size_m") * F.col("size_n")).alias("size"))
    )
    cell = Window.partitionBy("i", "j")
    turns = F.array_union(F.collect_set("since").over(cell), F.collect_set("until").over(cell))
    touched = F.filter("turns", lambda day: (day >= F.col("since")) & (day <= F.col("until")) & (day < F.lit(OPEN).cast("date")))
    # On the day a span ends it adds nothing, but its cell may have vanished.
    dated = spans.withColumn("turns", turns).withColumn("day", F.explode(touched)).withColumn("holds", F.col("day") < F.col("until"))
    states = dated.groupBy("i", "j", "day").agg(
        *[F.sum(F.when(F.col("holds"), F.col(c))).alias(c) for c in ("_finite", "size")],
        *[F.bool_or(F.col(c) & F.col("holds")).alias(c) for c in FLAGS], F.bool_or("holds").alias("exists"),
    )
    states = states.select("i", "j", "day", "exists", F.coalesce("size", F.lit(0.0)).alias("size"), (product_value() + 0.0).alias("value_after"))
    order = cell.orderBy("day")
    existed = F.lag("exists", 1, False).over(order)
    size = F.greatest("size", F.lag("size", 1, 0.0).over(order))
    changed = (F.col("exists") != existed) | _differs(F.col("value_after"), F.lag("value_after").over(order), size)
    reported = states.withColumn("changed", changed).where("changed")
    return reported.select("day", "i", "j", F.lag("value_after").over(order).alias("value_before"), "value_after")
