"""Products of one fixed matrix with many vectors, the core step of iterative solvers.

The matrix is dealt out once and stays where it is; each product moves only vectors. Entries are
placed by column, and a vector's value is sent to the tasks that hold its column, so neither side
has to fit in one place. A column with more entries than one task's share is divided by row, and
its value goes to every part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessella.session import fresh_folder
from tessella.sources.sinks import stage

ENTRIES_PER_TASK = 2_000_000


class FixedMatrix:
    """Entries ``(i, j, value)`` without nulls, kept for repeated products; use it in a ``with`` block."""

    def __init__(self, m: DataFrame, entries_per_task: int = ENTRIES_PER_TASK):
        spark = m.sparkSession
        m = stage(m.select("i", "j", "value"), fresh_folder(spark, "fixed-matrix"))
        tasks = max(spark.sparkContext.defaultParallelism, -(-m.count() // entries_per_task))
        parts = F.ceil(F.count(F.lit(1)) / entries_per_task).alias("_parts")
        # Fewer columns than tasks can be divided; mostly there are none.
        divided = stage(m.groupBy("j").agg(parts).where("_parts > 1"), fresh_folder(spark, "divided-columns"))
        self.divided, self.keys = (None, ["j"]) if divided.isEmpty() else (divided, ["j", "_part"])
        if self.divided is not None:
            m = m.join(divided, "j", "left").withColumn("_part", F.pmod(F.xxhash64("i"), F.coalesce("_parts", F.lit(1)))).drop("_parts")
        self.entries = m.repartition(tasks, *self.keys).persist()

    def __enter__(self) -> FixedMatrix:
        return self

    def __exit__(self, *_) -> None:
        self.entries.unpersist()

    def meet(self, x: DataFrame) -> DataFrame:
        """Every entry ``(i, j, value)`` whose column has a row in ``x``, beside the other columns of ``x``.

        ``x`` has one row per index ``j``.
        """
        if self.divided is not None:
            parts = F.sequence(F.lit(0).cast("bigint"), F.coalesce("_parts", F.lit(1)) - 1)
            x = x.join(self.divided, "j", "left").withColumn("_part", F.explode(parts)).drop("_parts")
        return self.entries.join(x, self.keys).drop("_part")

    def products(self, x: DataFrame) -> DataFrame:
        """``(i, value)`` for a vector ``(j, x)`` with one row per index: the products that each row's sum is made of.

        They are left for the caller to add up, mostly together with other terms in the same step.
        """
        return self.meet(x).select("i", (F.col("value") * F.col("x")).alias("value"))
