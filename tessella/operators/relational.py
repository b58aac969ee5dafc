"""Record operators: typed and raw-key equi-joins, co-group counts and keyed means.

Records arrive with their fields as text (a department number may read
``007``, `` 12`` or ``tbd``). A *typed* key is the trimmed text read as a
32-bit integer; anything else is set aside and matches nothing. A *raw* key
is compared exactly as stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessella.functions.dates import utc_day
from tessella.functions.parse import parse_key_number


def with_typed_key(df: DataFrame, key: str = "dno", out: str = "dno_number") -> DataFrame:
    """Add ``out``: the integer read from ``key`` after trimming spaces, or null."""
    return df.withColumn(out, parse_key_number(F.col(key)))


def typed_records(df: DataFrame, key: str = "dno") -> tuple[DataFrame, DataFrame]:
    """Split records into ``(typed, set_aside)`` by whether ``key`` reads as a number.

    ``typed`` has ``key`` replaced by its integer; ``set_aside`` keeps the raw rows.
    """
    keyed = with_typed_key(df, key, "_number")
    good = keyed.where(F.col("_number").isNotNull())
    typed = good.select(
        *[F.col("_number").alias(key) if c == key else F.col(c) for c in df.columns]
    )
    set_aside = keyed.where(F.col("_number").isNull()).drop("_number")
    return typed, set_aside


def join_records(employees: DataFrame, departments: DataFrame, key: str = "dno") -> DataFrame:
    """Inner equi-join of typed records on the integer ``key``.

    Every pair of rows with equal numbers is kept, copies pairing again;
    unmatched rows vanish. Spark broadcasts the department side when the
    size of its files allows, and otherwise splits the rows of heavy keys.
    """
    emp, _ = typed_records(employees, key)
    dept, _ = typed_records(departments, key)
    return emp.join(dept, key)


def join_raw_keys(employees: DataFrame, departments: DataFrame, key: str = "dno") -> DataFrame:
    """Inner equi-join on keys compared as stored text; null or empty keys match nothing."""
    usable = F.col(key).isNotNull() & (F.col(key) != "")
    emp = employees.where(usable)
    dept = departments.where(usable)
    return emp.join(dept, key)


def key_headcount(employees: DataFrame, departments: DataFrame, key: str = "dno") -> DataFrame:
    """Per typed key: rows on each side, including keys held by one side only.

    Each side is counted with a partial aggregation before the two count
    tables meet in a full outer join.
    """
    emp = with_typed_key(employees, key, "_k").where(F.col("_k").isNotNull())
    dept = with_typed_key(departments, key, "_k").where(F.col("_k").isNotNull())
    n_emp = emp.groupBy(F.col("_k").alias(key)).agg(F.count(F.lit(1)).alias("n_employees"))
    n_dept = dept.groupBy(F.col("_k").alias(key)).agg(F.count(F.lit(1)).alias("n_departments"))
    both = n_emp.join(n_dept, key, "full")
    return both.select(
        key,
        F.coalesce("n_employees", F.lit(0)).cast("bigint").alias("n_employees"),
        F.coalesce("n_departments", F.lit(0)).cast("bigint").alias("n_departments"),
    )


def pairs_per_group(employees: DataFrame, departments: DataFrame, key: str = "dno", name: str = "dname") -> DataFrame:
    """Joined pairs per ``(key, name)`` without forming the pairs.

    Employees are counted per key, department rows per ``(key, name)``; the
    pairs of a group are the product of the two counts.
    """
    emp = with_typed_key(employees, key, "_k").where(F.col("_k").isNotNull())
    dept = with_typed_key(departments, key, "_k").where(F.col("_k").isNotNull())
    n_emp = emp.groupBy(F.col("_k").alias(key)).agg(F.count(F.lit(1)).alias("_ne"))
    n_dept = dept.groupBy(F.col("_k").alias(key), F.col(name)).agg(F.count(F.lit(1)).alias("_nd"))
    return n_dept.join(n_emp, key).select(key, name, (F.col("_ne") * F.col("_nd")).alias("n_pairs"))


def mean_by_key(df: DataFrame, key: str = "k", value: str = "v") -> DataFrame:
    """Unweighted mean and count of the non-null values per key.

    Null keys form one group. ``mean`` is null when a group has no non-null
    value. Partial aggregation runs before the shuffle, so a key holding a
    large share of the rows sends one partial row per task.
    """
    return df.groupBy(key).agg(
        F.avg(value).alias("mean"), F.count(value).alias("cnt")
    )


def restated_means(rows: DataFrame, key: str, value: str, happened: str, arrived: str) -> DataFrame:
    """``(key, event_day, arrival_day, n_late, mean_before, mean_after)`` for every day whose mean later rows change.

    Rows are summed per key, day of the event and day of arrival first, which leaves at most as many totals per
    key and event day as days on which rows arrive; running sums over these give the mean after each arrival.
    What was reported before is the previous arrival's mean, so the figures form a chain without gaps.
    Rows with a null key or value take no part; days are UTC dates.
    """
    totals = (
        rows.where(F.col(key).isNotNull() & F.col(value).isNotNull())
        .groupBy(key, utc_day(happened).alias("event_day"), utc_day(arrived).alias("arrival_day"))
        .agg(F.count(F.lit(1)).alias("n_late"), F.sum(value).alias("_sum"))
    )
    by_arrival = Window.partitionBy(key, "event_day").orderBy("arrival_day")
    means = totals.withColumn("mean_after", F.sum("_sum").over(by_arrival) / F.sum("n_late").over(by_arrival))
    means = means.withColumn("mean_before", F.lag("mean_after").over(by_arrival))
    return means.where("arrival_day > event_day").select(key, "event_day", "arrival_day", "n_late", "mean_before", "mean_after")


# Three standard deviations of normally distributed values, in median absolute deviations.
OUTLYING = 4.4478


def outliers(rows: DataFrame, key: str, value: str, limit: float = OUTLYING) -> DataFrame:
    """``rows`` whose value is more than ``limit`` spreads from their key's centre, with ``centre`` and ``spread``.

    The centre is the median of a key's values, the spread the median of their distances from it; neither moves
    when fewer than half of the values are wrong. Rows with a null key or a null, NaN or infinite value take no part. Medians are taken
    over distinct values and their counts, so a key with very many rows sends each value once from every task.
    """
    v = F.col(value)
    rows = rows.where(F.col(key).isNotNull() & (F.abs(v) < float("inf")))
    counts = rows.groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))
    centres = counts.groupBy(key).agg(F.percentile(v, F.lit(0.5), F.col("_n")).alias("centre"))
    away = F.abs(v - F.col("centre"))
    spreads = counts.join(centres, key).groupBy(key).agg(F.first("centre").alias("centre"), F.percentile(away, F.lit(0.5), F.col("_n")).alias("spread"))
    return rows.join(spreads, key).where(away > limit * F.col("spread"))
