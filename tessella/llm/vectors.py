"""Integer vectors in blocks, for searches that compare stated queries with all rows.

Vectors and queries are packed into blocks of bounded size, and every pair of blocks is a unit of
work of its own, so neither many queries nor many equal vectors end in one task.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessella.operators.top import top_per_key

# So many blocks of queries are sent to all tasks as they are.
SENT_BLOCKS = 16


def whole_vectors(table: DataFrame, factor: float, id_col: str, vector_col: str, **more: Column) -> DataFrame:
    """``(id, vector)`` and ``more``: each component times ``factor``, rounded down.

    Null vectors, those with null, NaN or infinite components and rows without an id are left out.
    Of several rows under one id the smallest counts. Shorter vectors are filled up with zeros.
    """
    components = F.col(vector_col).cast("array<double>")
    finite = F.forall(components, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = table.where(F.col(id_col).isNotNull() & F.coalesce(finite, F.lit(False)))
    vector = F.transform(components, lambda x: F.floor(F.lit(float(factor)) * x)).alias("vector")
    rows = usable.select(F.col(id_col).cast("bigint").alias("id"), F.struct(vector, *[c.alias(n) for n, c in more.items()]).alias("row"))
    rows = rows.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*")
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    zeros = F.array_repeat(F.lit(0).cast("bigint"), F.lit(width) - F.size("vector"))
    return rows.withColumn("vector", F.concat("vector", zeros))


def without_late_copies(rows: DataFrame, keep: int, *keys: str) -> DataFrame:
    """The ``keep`` smallest ids of each vector (and ``keys``).

    Equal vectors score alike and rank by id, so the others can't be among the first ``keep`` for any query.
    """
    return top_per_key(rows, [*keys, "vector"], ["id"], keep).drop("rank")


def inner(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of integer rows; the products must fit in 64 bits."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[-1]
    return (a.astype(float) @ b.T.astype(float)).astype(np.int64) if most < 2**53 else a @ b.T


def rows_of(batch, at: int, ids: str, values: str) -> tuple[np.ndarray, np.ndarray]:
    """A block's ids and vectors from one row of an Arrow batch."""
    names = batch[ids][at].values.to_numpy()
    return names, batch[values][at].values.to_numpy().reshape(len(names), -1)


def meet(data: DataFrame, queries: DataFrame, n_data: int, n_queries: int, on: tuple[str, ...] = ()) -> DataFrame:
    """Every block of ``data`` (column ``block``) with every block of ``queries`` (column ``query_block``) that agree in ``on``.

    Up to ``SENT_BLOCKS`` blocks of queries go to all tasks, once each, and the data stays where it is. More of them are copied for
    every block of data, and the copies are never gathered in one place.
    """
    if n_queries <= SENT_BLOCKS:
        sent = F.broadcast(queries)
        return data.join(sent, list(on)) if on else data.crossJoin(sent)

    def all_of(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    copies = queries.withColumn("block", all_of(n_data)).hint("merge")
    return data.withColumn("query_block", all_of(n_queries)).join(copies, [*on, "block", "query_block"])
