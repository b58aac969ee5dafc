import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessella.operators import matrix as mx
from tessella.operators.skew import balanced_join
from tessella.sources.sinks import in_order

# The small worked example: M is 4x3 with cell (2,1) missing, N is 3x3 with (2,2) missing.
M_SMALL = [
    (0, 0, 5), (0, 1, -3), (0, 2, -1),
    (1, 0, 3), (1, 1, -2), (1, 2, 4),
    (2, 0, 1), (2, 2, 6),
    (3, 0, -4), (3, 1, 2), (3, 2, 7),
]
N_SMALL = [
    (0, 0, 5), (0, 1, -3), (0, 2, -1),
    (1, 0, 3), (1, 1, 8), (1, 2, -2),
    (2, 0, 9), (2, 1, 4),
]
PRODUCT_SMALL = {
    (0, 0): 7.0, (0, 1): -43.0, (0, 2): 1.0,
    (1, 0): 45.0, (1, 1): -9.0, (1, 2): 1.0,
    (2, 0): 59.0, (2, 1): 21.0, (2, 2): -1.0,
    (3, 0): 49.0, (3, 1): 56.0, (3, 2): 0.0,
}


def cells(df):
    return {(r["i"], r["j"]): r["value"] for r in df.collect()}


def test_small_product_matches_worked_example(spark):
    m = mx.from_entries(spark, M_SMALL)
    n = mx.from_entries(spark, N_SMALL)
    assert cells(mx.multiply(m, n)) == PRODUCT_SMALL


@pytest.mark.parametrize(
    "m_rows, n_rows, expected",
    [
        ([(0, 0, 2)], [(1, 1, 3)], {}),  # no shared inner index
        ([(0, 0, 1), (0, 0, 2)], [(0, 0, 4)], {(0, 0): 12.0}),  # duplicates add
        ([(4, 0, 2)], [(0, 0, 3)], {(4, 0): 6.0}),  # rows beyond any shape are ordinary
        ([(3_000_000_000, 0, 2)], [(0, 0, 3)], {(3_000_000_000, 0): 6.0}),  # 64-bit index
        ([(-2, -1, 2)], [(-1, -3, 3)], {(-2, -3): 6.0}),  # negative indices are keys
        ([(0, 0, -1)], [(0, 0, 0)], {(0, 0): 0.0}),  # negative zero sums to zero
    ],
)
def test_product_edge_cases(spark, m_rows, n_rows, expected):
    got = cells(mx.multiply(mx.from_entries(spark, m_rows), mx.from_entries(spark, n_rows)))
    assert got == expected
    for value in got.values():
        assert math.copysign(1.0, value) == 1.0 or value != 0


def test_product_nulls(spark):
    m = spark.createDataFrame(
        [(0, 0, None), (0, 1, 2.0), (1, 0, None), (2, None, 9.0), (None, 0, 1.0)],
        "i bigint, j bigint, value double",
    )
    n = mx.from_entries(spark, [(0, 0, 5), (1, 0, 3)])
    assert cells(mx.multiply(m, n)) == {(0, 0): 6.0, (1, 0): None}


def pairwise(m_rows, n_rows):
    """Brute force: every pair of entries, summed in order."""
    out = {}
    for i, k, a in m_rows:
        for k2, j, b in n_rows:
            if i is None or k is None or k2 is None or j is None or k != k2:
                continue
            prod = None if a is None or b is None else a * b
            if (i, j) not in out:
                out[(i, j)] = None
            if prod is not None:
                out[(i, j)] = prod if out[(i, j)] is None else out[(i, j)] + prod
    return out


def same(a, b):
    if a is None or b is None:
        return a is b
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return a == b or abs(a - b) <= 1e-9 * max(1.0, abs(b))


def test_non_finite_values_match_pairwise_sums(spark):
    # Infinities meeting partners of both signs, zeros and NaN: summing copies first
    # must still give what a pair-by-pair sum gives.
    m_rows = [(0, 0, float("inf")), (1, 0, 1.0), (1, 0, float("-inf")), (2, 1, float("nan")),
              (3, 2, float("inf")), (4, 0, 0.0), (5, 0, None), (5, 0, 2.0)]
    n_rows = [(0, 0, 2.0), (0, 0, -3.0), (0, 1, 4.0), (1, 0, 1.0), (2, 0, 0.0), (2, 1, 5.0),
              (0, 2, float("inf")), (0, 3, None)]
    schema = "i bigint, j bigint, value double"
    got = cells(mx.multiply(spark.createDataFrame(m_rows, schema), spark.createDataFrame(n_rows, schema)))
    want = pairwise(m_rows, n_rows)
    assert got.keys() == want.keys()
    for key in want:
        assert same(got[key], want[key]), (key, got[key], want[key])


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_products_against_numpy(spark, seed):
    rng = random.Random(seed)
    rows, inner, cols = 7, 6, 5
    m_rows = [(rng.randrange(rows), rng.randrange(inner), rng.randrange(-8, 9) / 4) for _ in range(30)]
    n_rows = [(rng.randrange(inner), rng.randrange(cols), rng.randrange(-8, 9) / 4) for _ in range(25)]
    dense_m = np.zeros((rows, inner))
    dense_n = np.zeros((inner, cols))
    for i, k, v in m_rows:
        dense_m[i, k] += v
    for k, j, v in n_rows:
        dense_n[k, j] += v
    dense = dense_m @ dense_n
    reached = {(i, j) for i, k, _ in m_rows for k2, j, _ in n_rows if k == k2}
    got = cells(mx.multiply(mx.from_entries(spark, m_rows), mx.from_entries(spark, n_rows)))
    assert set(got) == reached
    for (i, j), v in got.items():
        assert v == pytest.approx(dense[i, j])


def test_balanced_join_spreads_hot_keys_and_keeps_every_pair(spark):
    left = spark.createDataFrame([(k % 3, i) for i, k in enumerate(range(60))], "k long, i long")
    right = spark.createDataFrame([(k % 3, 100 + j) for j, k in enumerate(range(45))], "k long, j long")
    plain = sorted(map(tuple, left.join(right, "k").select("k", "i", "j").collect()))
    hot = balanced_join(left, right, "k", ["i"], ["j"], pairs_per_task=10)
    assert sorted(map(tuple, hot.select("k", "i", "j").collect())) == plain
    assert len(plain) == 3 * 20 * 15


def test_join_has_as_many_tasks_as_its_pairs_need(spark):
    # Small inputs with 40 x 40 pairs under each of 50 keys; no key is heavy.
    left = spark.range(2000).selectExpr("id % 50 AS k", "id AS i")
    right = spark.range(2000).selectExpr("id % 50 AS k", "id AS j")
    pairs = balanced_join(left, right, "k", ["i"], ["j"], pairs_per_task=2000)
    per_task = pairs.groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in per_task) == 80_000
    assert max(r["count"] for r in per_task) <= 5 * 2000


def test_cells_are_summed_by_as_many_tasks_as_their_pairs_need(spark):
    # 200 rows and 100 columns meet at 4 inner indices: 80,000 pairs for 20,000 cells.
    m = spark.range(800).select((F.col("id") % 200).alias("i"), F.floor(F.col("id") / 200).alias("j"), F.lit(2.0).alias("value"))
    n = spark.range(400).select(F.floor(F.col("id") / 100).alias("i"), (F.col("id") % 100).alias("j"), F.lit(0.5).alias("value"))
    parts = mx.product_parts(m, n, pairs_per_task=2000)
    sizes = [r["count"] for r in parts.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 20_000 and max(sizes) <= 1000
    assert {r["value"] for r in mx.finish_parts(parts).collect()} == {4.0}


def test_product_with_salting_equals_plain(spark):
    rng = random.Random(7)
    m_rows = [(rng.randrange(40), rng.choice([0, 0, 0, 1, 2]), float(rng.randrange(-4, 5))) for _ in range(200)]
    n_rows = [(rng.choice([0, 0, 1, 2]), rng.randrange(30), float(rng.randrange(-4, 5))) for _ in range(120)]
    m = mx.from_entries(spark, m_rows)
    n = mx.from_entries(spark, n_rows)
    assert cells(mx.multiply(m, n, pairs_per_task=50)) == cells(mx.multiply(m, n))


def test_partial_products_count_every_pair(spark):
    m = mx.from_entries(spark, [(0, 0, 1), (0, 0, 1), (1, 0, 2), (2, 1, None)])
    n = mx.from_entries(spark, [(0, 5, 3), (0, 6, 4), (1, 7, 1)])
    rows = sorted(map(tuple, mx.partial_products(m, n, pairs_per_task=1).collect()), key=repr)
    assert len(rows) == 3 * 2 + 1 * 1
    assert (2, 1, 7, None) in rows


def test_filled_product_edge_cases(spark):
    def filled(m_rows, n_rows):
        df = mx.multiply_filled(mx.from_entries(spark, m_rows), mx.from_entries(spark, n_rows), 4, 3)
        return cells(df)

    assert filled([(0, 0, 2)], [(1, 1, 3)]) == {
        (0, 0): 0.0, (0, 1): 0.0, (0, 2): 0.0, (1, 1): 0.0, (2, 1): 0.0, (3, 1): 0.0
    }
    assert filled([(4, 0, 2)], [(0, 0, 3)]) == {(0, 0): 0.0, (1, 0): 0.0, (2, 0): 0.0, (3, 0): 0.0}
    small = filled(M_SMALL, N_SMALL)
    assert small == PRODUCT_SMALL


def test_number_cells_is_a_gapless_row_major_index(spark):
    rng = random.Random(3)
    entries = {(rng.randrange(-5, 50), rng.randrange(20)) for _ in range(300)}
    df = spark.createDataFrame([(i, j, 1.0) for i, j in entries], "i bigint, j bigint, value double")
    numbered = {(r["i"], r["j"]): r["idx"] for r in mx.number_cells(df.repartition(5)).collect()}
    assert [numbered[c] for c in sorted(entries)] == list(range(len(entries)))


def test_cells_are_numbered_by_as_many_tasks_as_they_need(spark, monkeypatch):
    asked = []
    monkeypatch.setattr(mx, "in_order", lambda rows, order, tasks: asked.append(tasks) or in_order(rows, order, tasks))
    cells = spark.range(5000).selectExpr("id % 50 AS i", "id AS j", "1.0D AS value")
    numbered = mx.number_cells(cells, cells_per_task=100).orderBy("i", "j").collect()
    assert [r["idx"] for r in numbered] == list(range(5000))
    assert asked == [50]


def test_dot_cells_against_brute_force(spark):
    m_rows = [(0, 0, 1.0), (0, 1, 2.0), (1, 1, 3.0), (1, 1, 1.0), (2, 0, None)]
    n_rows = [(0, 0, 5.0), (1, 0, 7.0), (1, 1, 2.0)]
    requested = spark.createDataFrame([(0, 0), (1, 1), (1, 0), (2, 0), (9, 9), (0, 0)], "i bigint, j bigint")
    got = cells(mx.dot_cells(mx.from_entries(spark, m_rows), mx.from_entries(spark, n_rows), requested, pairs_per_task=1))
    assert got == {(0, 0): 19.0, (1, 1): 8.0, (1, 0): 28.0, (2, 0): 0.0, (9, 9): 0.0}


def test_row_totals_match_the_product(spark):
    m = mx.from_entries(spark, M_SMALL + [(5, 9, 1.0), (6, 0, None)])
    n = mx.from_entries(spark, N_SMALL)
    totals = {r["i"]: r["value"] for r in mx.row_totals(m, n).collect()}
    expected = {}
    for (i, _), v in PRODUCT_SMALL.items():
        expected[i] = expected.get(i, 0.0) + v
    expected[6] = None
    assert totals == expected


def test_gram_is_symmetric_and_transpose_is_an_involution(spark):
    n = mx.from_entries(spark, N_SMALL + [(0, 0, 1.0), (3, 2, None)])
    g = cells(mx.gram(n))
    assert all(g[(p, q)] == g[(q, p)] for p, q in g)
    twice = sorted(map(tuple, mx.transpose(mx.transpose(n)).collect()), key=repr)
    assert twice == sorted(map(tuple, n.collect()), key=repr)


def test_replicate_and_clip(spark):
    m = mx.from_entries(spark, [(0, 0, 1.0), (5, 1, 2.0), (-1, 0, 3.0)])
    assert mx.replicate(m, 3).count() == 9
    assert mx.replicate(m, 0).count() == 0
    assert sorted(r["i"] for r in mx.clip(m, 5, 2).collect()) == [0]


def test_group_rows_orders_entries(spark):
    m = spark.createDataFrame(
        [(1, 10, 2.0), (1, 2, None), (1, 2, -0.0), (1, None, 5.0), (None, 1, 1.0)],
        "i bigint, j bigint, value double",
    )
    (row,) = mx.group_rows(m).collect()
    assert row["n"] == 4
    assert [(e["j"], e["value"]) for e in row["entries"]] == [(None, 5.0), (2, None), (2, 0.0), (10, 2.0)]


def test_product_summary_counts(spark):
    m = mx.from_entries(spark, M_SMALL)
    n = mx.from_entries(spark, N_SMALL)
    (row,) = mx.product_summary(m, n).collect()
    assert row.asDict() == {
        "n_pairs": 29, "n_cells": 12, "n_zero_cells": 1, "n_null_cells": 0, "n_rows": 4, "n_cols": 3
    }


def test_inner_index_profile_counts_both_sides(spark):
    m = mx.from_entries(spark, [(0, 0, 1), (1, 0, 1), (2, 5, 1)])
    n = mx.from_entries(spark, [(0, 1, 1), (7, 1, 1)])
    got = {r["k"]: (r["n_left"], r["n_right"], r["n_pairs"]) for r in mx.inner_index_profile(m, n).collect()}
    assert got == {0: (2, 1, 2), 5: (1, 0, 0), 7: (0, 1, 0)}


def test_self_product(spark):
    m = mx.from_entries(spark, [(0, 1, 2.0), (1, 0, 3.0)])
    assert cells(mx.multiply(m, m)) == {(0, 0): 6.0, (1, 1): 6.0}


def test_nan_meeting_only_nulls_leaves_the_cell_finite(spark):
    schema = "i bigint, j bigint, value double"
    m = spark.createDataFrame([(0, 0, float("nan")), (0, 1, 1.0)], schema)
    n = spark.createDataFrame([(0, 5, None), (1, 5, 2.0)], schema)
    assert cells(mx.multiply(m, n)) == {(0, 5): 2.0}


@pytest.mark.parametrize("block", [2, 3, 128])
def test_block_product_equals_sparse_product(spark, block):
    from tessella.operators.blocks import multiply_blocked

    rng = random.Random(block)
    schema = "i bigint, j bigint, value double"
    specials = [float("inf"), float("-inf"), float("nan"), None, 0.0, -0.0]
    m_rows = [(rng.randrange(-3, 7), rng.randrange(6), rng.choice(specials + [1.5, -2.0, 3.0] * 6)) for _ in range(40)]
    n_rows = [(rng.randrange(6), rng.randrange(-2, 5), rng.choice(specials + [0.5, -1.0, 4.0] * 6)) for _ in range(35)]
    m = spark.createDataFrame(m_rows, schema)
    n = spark.createDataFrame(n_rows, schema)
    got = cells(multiply_blocked(m, n, block))
    want = pairwise(m_rows, n_rows)
    assert got.keys() == want.keys()
    for key in want:
        assert same(got[key], want[key]), (key, got[key], want[key])
    assert cells(mx.multiply(m, n)).keys() == want.keys()


def test_power_iteration_small_cases(spark):
    from tessella.operators.linalg import power_iteration

    nilpotent = mx.from_entries(spark, [(0, 1, 1.0), (1, 2, 1.0)])
    assert {r["j"]: r["value"] for r in power_iteration(nilpotent, 3, 7).collect()} == {0: 0.0, 1: 0.0, 2: 0.0}
    diagonal = mx.from_entries(spark, [(0, 0, 2.0), (1, 1, 1.0), (2, 2, None)])
    got = {r["j"]: r["value"] for r in power_iteration(diagonal, 3, 30).collect()}
    ratio = 2.0 ** -30
    norm = math.sqrt(1 + ratio * ratio)
    assert got[0] == pytest.approx(1 / norm) and got[1] == pytest.approx(ratio / norm) and got[2] == 0.0


def test_column_totals_match_the_product(spark):
    m = mx.from_entries(spark, M_SMALL + [(9, 5, 1.0)])
    n = mx.from_entries(spark, N_SMALL + [(7, 4, None)])
    totals = {r["j"]: r["value"] for r in mx.column_totals(m, n).collect()}
    expected = {}
    for (_, j), v in PRODUCT_SMALL.items():
        expected[j] = expected.get(j, 0.0) + v
    assert totals == expected


def test_sql_product_matches_pairwise_sums_with_special_values(spark):
    from tessella.plans.products import multiply_sql

    m_rows = [(0, 0, float("inf")), (1, 0, 1.0), (1, 0, float("-inf")), (2, 1, float("nan")),
              (3, 2, float("inf")), (4, 0, 0.0), (5, 0, None), (5, 0, 2.0), (6, 3, float("nan"))]
    n_rows = [(0, 0, 2.0), (0, 0, -3.0), (0, 1, 4.0), (1, 0, 1.0), (2, 0, 0.0), (2, 1, 5.0),
              (0, 2, float("inf")), (0, 3, None), (3, 9, None), (1, 9, 1.0)]
    schema = "i bigint, j bigint, value double"
    spark.createDataFrame(m_rows, schema).createOrReplaceTempView("m_special")
    spark.createDataFrame(n_rows, schema).createOrReplaceTempView("n_special")
    rows = multiply_sql(spark, "m_special", "n_special").collect()
    keys = [(r["i"], r["j"]) for r in rows]
    assert keys == sorted(keys)
    got = {(r["i"], r["j"]): r["value"] for r in rows}
    want = pairwise(m_rows, n_rows)
    assert got.keys() == want.keys()
    assert all(same(got[k], want[k]) for k in want), (got, want)


def test_heavy_keys_are_divided_on_both_sides(spark):
    from tessella.operators.skew import grid_parts

    # Key 0: 100 x 100 pairs; key 1: 400 x 2; key 2: 3 x 3.
    left = spark.range(503).selectExpr("CASE WHEN id < 100 THEN 0 WHEN id < 500 THEN 1 ELSE 2 END AS k", "id AS i")
    right = spark.range(105).selectExpr("CASE WHEN id < 100 THEN 0 WHEN id < 102 THEN 1 ELSE 2 END AS k", "id AS j")
    parts = {r["k"]: (r["_left_parts"], r["_right_parts"]) for r in grid_parts(left, right, "k", 100).collect()}
    assert parts == {0: (10, 10), 1: (8, 1)}
    pairs = balanced_join(left, right, "k", ["i"], ["j"], pairs_per_task=100)
    assert pairs.count() == pairs.distinct().count() == 100 * 100 + 800 + 9


def test_repeated_coordinates_count_once_for_the_grid(spark):
    m = spark.range(10_000).selectExpr("0L AS i", "0L AS j", "1.0D AS value")
    n = spark.range(100).selectExpr("0L AS i", "id AS j", "1.0D AS value")
    assert {r["value"] for r in mx.multiply(m, n, pairs_per_task=1000).collect()} == {10_000.0}


@pytest.mark.parametrize("size", [1e40, 1e-170, 1.0])
def test_power_iteration_keeps_extreme_values_in_range(spark, size):
    from tessella.operators.linalg import power_iteration

    g = mx.from_entries(spark, [(0, 0, size), (1, 1, size / 1e40)])
    got = {r["j"]: r["value"] for r in power_iteration(g, 2, 12).collect()}
    assert got[0] == pytest.approx(1.0) and got[1] == pytest.approx(0.0)


def test_sorted_entries_cluster_rows_in_column_order(spark):
    rng = random.Random(11)
    rows = [(rng.choice([0, 1, 1, 1, 2]), rng.randrange(50), float(rng.randrange(5))) for _ in range(200)]
    m = spark.createDataFrame(rows + [(None, 3, 1.0)], "i bigint, j bigint, value double")
    parts = mx.sorted_entries(m).rdd.glom().collect()
    flat = [(r["i"], r["j"]) for part in parts for r in part]
    assert flat == sorted((i, j) for i, j, _ in rows)
    assert all([(r["i"], r["j"]) for r in part] == sorted((r["i"], r["j"]) for r in part) for part in parts)
