"""Cheapest routes and row scores against plain solvers."""

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from tessella.operators import components, links, matrix


def test_routes_over_free_circles_and_repeated_links(spark):
    # 1 -> 2 -> 3 -> 1 costs nothing; the long way to 5 is the cheap one; 9 can't be reached.
    rows = [(1, 2, 0.0), (2, 3, 0.0), (3, 1, 0.0), (3, 2, 0.0), (1, 5, 9.0), (1, 5, 7.0), (3, 4, 1.0), (4, 5, 1.0), (9, 1, 1.0), (5, 5, 0.0)]
    table = spark.createDataFrame([*rows, (1, None, 0.0), (None, 6, 0.0), (1, 7, None)], "i long, j long, cost double")
    for share in (2, 1000):
        found = {r.node: (r.cost, r.previous) for r in links.cheapest_routes(table, 1, links_per_task=share).collect()}
        assert found == {1: (0.0, None), 2: (0.0, 1), 3: (0.0, 2), 4: (1.0, 3), 5: (2.0, 4)}
    assert [tuple(r) for r in links.cheapest_routes(table, 5).collect()] == [(5, 0.0, None)]
    assert links.cheapest_routes(table, 77).count() == 0


def test_steps_leave_out_nodes_without_links(spark, monkeypatch):
    # 1, 2 and 3 link to each other, and each to ten nodes that link to none.
    inner = [(1, 2), (2, 3), (3, 1), (1, 3)]
    rows = inner + [(i, 10 * i + n) for i in (1, 2, 3) for n in range(10)]
    laid_out = []

    class Recorded(links.FixedMatrix):
        def __init__(self, m, *options):
            laid_out.append(sorted((r.j, r.i) for r in m.collect()))
            super().__init__(m, *options)

    monkeypatch.setattr(links, "FixedMatrix", Recorded)
    table = spark.createDataFrame(rows, "i long, j long")
    ranks = {r.node: r.rank for r in links.rank_nodes(table).collect()}
    costs = {r.node: r.cost for r in links.cheapest_routes(table.withColumn("cost", F.lit(1.0)), 1).collect()}
    assert laid_out == [sorted(inner)] * 2
    nodes = sorted({node for row in rows for node in row})
    moves = np.zeros((len(nodes), len(nodes)))
    for i, j in rows:
        moves[nodes.index(j), nodes.index(i)] = 0.85 / sum(row[0] == i for row in rows)
    x = np.linalg.solve(np.eye(len(nodes)) - moves, np.ones(len(nodes)))
    assert [ranks[node] for node in nodes] == pytest.approx(x / x.sum(), rel=1e-4)
    assert costs == {1: 0.0, 2: 1.0, 3: 1.0} | {10 + n: 1.0 for n in range(10)} | {n: 2.0 for n in range(20, 40)}


def _scores(dense, k):
    _, s, directions = np.linalg.svd(dense, full_matrices=False)
    directions = directions[: min(k, int(np.sum(s > 1e-6 * s[0])))]
    signs = np.sign(directions[np.arange(len(directions)), np.abs(directions).argmax(axis=1)])
    return dense @ (directions * signs[:, None]).T


@pytest.mark.parametrize("options", [{}, {"direct_columns": 0, "entries_per_task": 60}])
def test_row_scores_equal_the_dense_solution(spark, options):
    rng = np.random.default_rng(5)
    dense = np.round(rng.normal(size=(40, 24)) * 1.5 ** -np.arange(24) * 64) / 8
    cells = [(i - 3, j * 2**33, float(dense[i, j])) for i in range(40) for j in range(24)]
    # A repeated coordinate, a null value in a row of its own and null indices.
    cells += [(0, 0, 2.0), (90, 0, None), (None, 1, 5.0), (3, None, 5.0)]
    dense[3, 0] += 2
    got = {(r.i, r.component): r.score for r in components.row_scores(spark.createDataFrame(cells, matrix.MATRIX_SCHEMA), 3, **options).collect()}
    want = _scores(dense, 3)
    assert len(got) == 41 * 3 and all(got[90, c] == 0 for c in (1, 2, 3))
    assert [[got[i - 3, c] for c in (1, 2, 3)] for i in range(40)] == [pytest.approx(row, abs=2e-6) for row in want.tolist()]


@pytest.mark.parametrize("options", [{}, {"direct_columns": 0}])
def test_rows_that_span_less_have_fewer_directions(spark, options):
    flat = matrix.from_entries(spark, [(i, j, float(i * (j + 1))) for i in range(1, 6) for j in range(4)])
    got = components.row_scores(flat, 3, **options).orderBy("i").collect()
    assert [(r.i, r.component) for r in got] == [(i, 1) for i in range(1, 6)]
    assert [r.score for r in got] == pytest.approx([i * 30**0.5 for i in range(1, 6)], abs=1e-6)
    assert components.row_scores(flat.withColumn("value", F.lit(0.0)), 3, **options).count() == 0
