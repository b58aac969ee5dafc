"""Ranking, similarity, regression and link ranks against SQL and dense solvers."""

import numpy as np
import pytest
from helpers import as_multiset, duckdb_rows

from tessella.operators import links, matrix, regression, relational
from tessella.plans import products, records


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", [
    
    (records.restate_daily_means, records.RESTATED_MEANS_SQL), (records.flag_outlying_measurements, records.OUTLIERS_SQL),
])
def test_jobs_match_their_sql(spark, data_dir, tables, job, sql):
    folder = f"{data_dir}/{tables}"
    assert as_multiset(job(spark, folder).collect()) == as_multiset(duckdb_rows(sql, folder))


def _cosines(cells, k):
    """Brute force over dense rows."""
    rows, columns = sorted({i for i, _, _ in cells}), sorted({j for _, j, _ in cells})
    dense = np.zeros((len(rows), len(columns)))
    for i, j, v in cells:
        dense[rows.index(i), columns.index(j)] += v or 0.0
    length = np.linalg.norm(dense, axis=1)
    out = []
    for a, row in enumerate(rows):
        near = [
            (-round(float(dense[a] @ dense[b] / (length[a] * length[b])), 9), rows[b])
            for b in range(len(rows)) if b != a and length[a] and length[b]
        ]
        out += [(row, rank, other, -s) for rank, (s, other) in enumerate(sorted(x for x in near if x[0] < 0)[:k], 1)]
    return out


@pytest.mark.parametrize("options", [{}, {"direct_features": 0, "entries_per_task": 7}])
def test_ridge_weights_equal_the_dense_solution(spark, options):
    rng = np.random.default_rng(2)
    dense = np.where(rng.random((30, 8)) < 0.4, rng.integers(-3, 4, (30, 8)), 0).astype(float)
    dense[:, 0] += 1
    target = rng.integers(-5, 6, 30).astype(float)
    cells = [(i, j, float(dense[i, j])) for i in range(30) for j in range(8)]
    # A repeated coordinate, a null value, null indices, and a feature found only in samples without a target.
    cells += [(0, 1, 2.0), (0, 2, None), (None, 1, 5.0), (3, None, 5.0), (90, 70, 3.0), (91, 70, 3.0)]
    dense[0, 1] += 2
    targets = spark.createDataFrame([*enumerate(target.tolist()), (91, None), (500, 1.0)], "i long, y double")
    got = {r.j: r.weight for r in regression.ridge_weights(spark.createDataFrame(cells, matrix.MATRIX_SCHEMA), targets, **options).collect()}
    want = np.linalg.solve(dense.T @ dense + np.eye(8), dense.T @ target)
    assert [got[j] for j in range(8)] == pytest.approx(want.tolist(), abs=1e-9)
    assert got[70] == 0 and len(got) == 9
    assert regression.ridge_weights(matrix.from_entries(spark, []), targets, **options).count() == 0


def _ranks(edges, follow):
    nodes = sorted({x for e in edges for x in e})
    n, at = len(nodes), {node: k for k, node in enumerate(nodes)}
    walk = np.zeros((n, n))
    for a, b in set(edges):
        walk[at[b], at[a]] = 1
    out = walk.sum(axis=0)
    walk = np.where(out > 0, walk / np.maximum(out, 1), 1 / n)
    return dict(zip(nodes, np.linalg.solve(np.eye(n) - follow * walk, np.full(n, (1 - follow) / n)).tolist()))


@pytest.mark.parametrize("edges, options", [
    # A cycle, where ranks settle slowly; fewer steps are enough when fewer links are followed.
    ([(k, (k + 1) % 7) for k in range(7)] + [(0, 3)], {"follow": 0.4}),
    ([(1, 1), (1, 2), (1, 2), (-5, 2), (2**40, 1)] + [(9, k) for k in range(20)], {"follow": 0.85, "links_per_task": 5}),
])
def test_ranks_equal_the_dense_solution(spark, edges, options):
    table = spark.createDataFrame([*edges, (None, 1), (4, None)], "i long, j long")
    got = {r.node: r["rank"] for r in links.rank_nodes(table, **options).collect()}
    want = _ranks(edges, options["follow"])
    assert got.keys() == want.keys() and sum(got.values()) == pytest.approx(1)
    assert all(abs(got[k] / want[k] - 1) < 1e-4 for k in want)


def test_without_links_there_are_no_ranks(spark):
    assert links.rank_nodes(spark.createDataFrame([(None, 1)], "i long, j long")).count() == 0


def test_restated_means_form_a_chain(spark, data_dir):
    last = {}
    for r in records.restate_daily_means(spark, f"{data_dir}/sf0.01").orderBy("k", "event_day", "arrival_day").collect():
        before = last.get((r.k, r.event_day))
        assert before is None or before == r.mean_before
        last[r.k, r.event_day] = r.mean_after
    assert last


def test_row_chunks_hold_every_entry_in_order(spark, data_dir):
    m = spark.read.parquet(f"{data_dir}/odd/left_cells.parquet")
    rows = {}
    for r in matrix.row_chunks(m, size=100).orderBy("i", "chunk").collect():
        entries = rows.setdefault(r.i, [])
        assert len(r.entries) == r.n <= 100 and (not entries or r.chunk > 0)
        entries += r.entries
    wanted = duckdb_rows(products.GROUP_ROWS_SQL, f"{data_dir}/odd")
    assert {i: [tuple(e) for e in entries] for i, entries in rows.items()} == {i: [tuple(e.values()) for e in entries] for i, _, entries in wanted}


def test_outliers_do_not_move_the_range(spark):
    rows = [(1, float(v)) for v in (1, 2, 3, 4, 100, -100)] + [(2, 5.0)] * 3 + [(2, 5.1), (3, 7.0), (None, 900.0), (1, None), (1, float("nan")), (1, float("inf"))]
    found = relational.outliers(spark.createDataFrame(rows, "k int, v double"), "k", "v").collect()
    assert sorted(map(tuple, found)) == [(1, -100.0, 2.5, 1.5), (1, 100.0, 2.5, 1.5), (2, 5.1, 5.0, 0.0)]


def test_sql_product_divides_heavy_indices(spark):
    rng = np.random.default_rng(6)
    m = matrix.from_entries(spark, [(i, int(k), float(i)) for i in range(40) for k in rng.integers(0, 3, 2)])
    n = matrix.from_entries(spark, [(int(k), j, float(j)) for j in range(30) for k in rng.integers(0, 3, 2)])
    m.createOrReplaceTempView("heavy_left")
    n.createOrReplaceTempView("heavy_right")
    got = products.multiply_sql(spark, "heavy_left", "heavy_right", pairs_per_task=20)
    assert list(map(tuple, got.collect())) == sorted(map(tuple, matrix.multiply(m, n).collect()))
    # Many light indices get as many tasks as their pairs need, too.
    for view in ("light_left", "light_right"):
        spark.range(400).selectExpr("id % 20 AS i", "id % 19 AS j", "1.0D AS value").createOrReplaceTempView(view)
    light = products.multiply_sql(spark, "light_left", "light_right", pairs_per_task=500)
    assert light._jdf.queryExecution().optimizedPlan().toString().count("RepartitionByExpression [k") == 2
