"""Link graphs: ranks of all nodes by where a random walk ends up, and cheapest routes from one node."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessella.operators.fixed import ENTRIES_PER_TASK, FixedMatrix
from tessella.session import fresh_folder
from tessella.sources.sinks import stage


def _by_end(links: DataFrame, linking: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``links`` to nodes in ``linking`` ``(i)``, those with links of their own, and links to all other nodes."""
    ends = linking.select(F.col("i").alias("j"))
    return links.join(ends, "j", "left_semi"), links.join(ends, "j", "left_anti")


def rank_nodes(
    links: DataFrame, follow: float = 0.85, tolerance: float = 5e-5, links_per_task: int = ENTRIES_PER_TASK
) -> DataFrame:
    """``(node, rank)`` for all nodes of ``links`` ``(i, j)``; the ranks sum to 1.

    A walker follows a random link of its node with probability ``follow`` and otherwise, or
    without a link to follow, starts again at any node. Repeated links count once, links with
    a null end not at all; without links the result is empty.

    Let A move ``follow`` times a node's rank along its links. Where the walk starts again is the
    same for all nodes, so the ranks are proportional to x = 1 + A 1 + A A 1 + ..., and dividing by
    the sum shares out what nodes without links hold. Each step adds one term d. If A d <= g d holds at
    every node, it holds for all later terms too, so what is missing is at most d g / (1 - g). The
    steps end when that is below ``tolerance`` times x at every node.

    Nodes without links of their own pass nothing on. The steps leave them out, and as x = 1 + A x, they get
    their share in one last step, with no larger relative error than the nodes that link to them.
    """
    spark = links.sparkSession
    links = stage(links.where("i is not null and j is not null").select("i", "j").distinct(), fresh_folder(spark, "links"))
    degrees = links.groupBy("i").agg((F.lit(follow) / F.count(F.lit(1))).alias("value"))
    degrees = stage(degrees, fresh_folder(spark, "linking-nodes"))
    inner, outer = _by_end(links, degrees.select("i"))

    def moves(part: DataFrame) -> DataFrame:
        return part.join(degrees, "i").select(F.col("j").alias("i"), F.col("i").alias("j"), "value")

    state = degrees.select(F.col("i").alias("node"), F.lit(1.0).alias("d"), F.lit(1.0).alias("x"))
    with FixedMatrix(moves(inner), links_per_task) as matrix:
        while True:
            moved = matrix.products(state.where("d > 0").select(F.col("node").alias("j"), F.col("d").alias("x")))
            known = state.select("node", "x", F.col("d").alias("before"), F.lit(0.0).alias("d"))
            terms = known.unionByName(moved.select(F.col("i").alias("node"), F.lit(0.0).alias("x"), F.lit(0.0).alias("before"), F.col("value").alias("d")))
            state = stage(
                terms.groupBy("node").agg(F.sum("d").alias("d"), (F.sum("x") + F.sum("d")).alias("x"), F.max("before").alias("before")),
                fresh_folder(spark, "ranks"),
            )
            growth = F.max(F.when(F.col("d") > 0, F.col("d") / F.col("before")).otherwise(0.0))
            growth, share, left = state.agg(growth, F.max(F.col("d") / F.col("x")), F.sum("d")).first()
            # No entry of x is below 1, so the sum of all later terms bounds the error too.
            if not left or left * follow / (1 - follow) <= tolerance or (growth < 1 and share * growth / (1 - growth) <= tolerance):
                break
    passed = moves(outer).join(state.select(F.col("node").alias("j"), "x"), "j")
    ends = passed.groupBy(F.col("i").alias("node")).agg((F.sum(F.col("value") * F.col("x")) + 1.0).alias("x"))
    ranks = stage(state.select("node", "x").unionByName(ends), fresh_folder(spark, "ranks"))
    return ranks.select("node", (F.col("x") / F.lit(ranks.agg(F.sum("x")).first()[0])).alias("rank"))


def cheapest_routes(links: DataFrame, start: int, links_per_task: int = ENTRIES_PER_TASK) -> DataFrame:
    """``(node, cost, previous)`` for every node that a route from ``start`` reaches, itself included.

    ``links`` has ``(i, j, cost)``, followed from i to j; costs are finite and not negative. Of repeated links
    the cheapest counts, links with a null take no part. ``previous`` is the node before on a cheapest route,
    null at the start. A start that no link names reaches nothing, so the result is empty.

    Each step follows the links of the nodes that became cheaper in the step before, so there are
    as many steps as the longest cheapest route has links. A node changes its ``previous`` only for a
    lower cost. That keeps links that cost nothing from closing a circle: around one, each node would have
    got its cost after the node before it.

    No route goes on from a node without links of its own, so such nodes are left out of the steps and reached
    in one last step from all others.
    """
    spark = links.sparkSession
    named = links.where("i is not null and j is not null and cost is not null")
    cheapest = stage(named.groupBy("i", "j").agg(F.min("cost").alias("cost")), fresh_folder(spark, "links"))
    first = cheapest.where((F.col("i") == start) | (F.col("j") == start)).limit(1)
    state = first.select(
        F.lit(start).cast("bigint").alias("node"), F.lit(0.0).alias("cost"), F.lit(None).cast("bigint").alias("previous"), F.lit(0).alias("step")
    )
    state, step = stage(state, fresh_folder(spark, "routes")), 0
    # Laid out by the node a link leaves, which is the column here.
    leaving = cheapest.where("i != j")
    inner, outer = _by_end(leaving, stage(leaving.select("i").distinct(), fresh_folder(spark, "linking-nodes")))
    with FixedMatrix(inner.select(F.col("j").alias("i"), F.col("i").alias("j"), F.col("cost").alias("value")), links_per_task) as matrix:
        while not (reached := state.where(F.col("step") == step)).isEmpty():
            step += 1
            onward = matrix.meet(reached.select(F.col("node").alias("j"), "cost")).select(
                F.col("i").alias("node"), (F.col("cost") + F.col("value")).alias("cost"), F.col("j").alias("previous"), F.lit(step).alias("step")
            )
            # At equal cost the route known first stays.
            best = F.min(F.struct("cost", "step", "previous")).alias("best")
            state = stage(state.unionByName(onward).groupBy("node").agg(best).select("node", "best.*"), fresh_folder(spark, "routes"))
    onward = outer.withColumnRenamed("cost", "value").join(state.select(F.col("node").alias("i"), "cost", "step"), "i")
    best = F.min(F.struct((F.col("cost") + F.col("value")).alias("cost"), "step", F.col("i").alias("previous"))).alias("best")
    ends = onward.groupBy(F.col("j").alias("node")).agg(best).select("node", "best.cost", "best.previous")
    return state.select("node", "cost", "previous").unionByName(ends)
