"""Connected components of a large graph given as an edge table.

Alternates two star operations until nothing changes: the first connects every
larger neighbour of a node to the smallest node it touches, the second does the
same for the smaller neighbours. Each round is two aggregations and two joins,
components end as stars around their smallest node after a few rounds, and a
node with very many neighbours only makes a join key that Spark splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessella.session import fresh_folder
from tessella.sources.sinks import stage


def _to_smallest(directed: DataFrame) -> DataFrame:
    """Directed edges ``(a, b)`` with ``least``, the smallest node among ``a`` and its ``b``."""
    smallest = directed.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return directed.join(smallest, "a")


def _edges(a, b) -> list:
    return [F.greatest(a, b).alias("a"), F.least(a, b).alias("b")]


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of an edge: the smallest node reachable.

    ``edges`` has two bigint columns ``a`` and ``b`` in any direction; repeated
    edges, loops and null ends do no harm. A node that only has loops does not appear.
    """
    spark = edges.sparkSession
    clean = edges.where("a != b").select(*_edges("a", "b")).distinct()
    current, before = stage(clean, fresh_folder(spark, "edges")), None
    while True:
        state = current.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.col("b").cast("double"))).first()
        if state == before or not state[0]:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = state
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = _to_smallest(large.where("a != b"))
        small = small.select("a", F.col("least").alias("b")).unionByName(
            small.select(F.col("b").alias("a"), F.col("least").alias("b"))
        )
        current = stage(small.where("a != b").distinct(), fresh_folder(spark, "edges"))
