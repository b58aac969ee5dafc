"""Property tests: products against a brute-force pair-by-pair sum on random inputs."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tessella.operators import matrix as mx
from tessella.operators.blocks import multiply_blocked

SCHEMA = "i bigint, j bigint, value double"

index = st.one_of(st.none(), st.integers(min_value=-3, max_value=6))
value = st.one_of(
    st.none(),
    st.sampled_from([0.0, -0.0, 0.5, -1.25, 2.0, 3.75, float("inf"), float("-inf"), float("nan")]),
)
entries = st.lists(st.tuples(index, index, value), max_size=25)


def brute_force(m_rows, n_rows):
    out = {}
    for i, k, a in m_rows:
        for k2, j, b in n_rows:
            if None in (i, k, k2, j) or k != k2:
                continue
            out.setdefault((i, j), None)
            if a is not None and b is not None:
                out[(i, j)] = a * b if out[(i, j)] is None else out[(i, j)] + a * b
    return out


def same(a, b):
    if a is None or b is None:
        return a is b
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return a == b or abs(a - b) <= 1e-9 * max(1.0, abs(b))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(m_rows=entries, n_rows=entries)
def test_products_match_pairwise_sums(spark, m_rows, n_rows):
    m = spark.createDataFrame(m_rows, SCHEMA)
    n = spark.createDataFrame(n_rows, SCHEMA)
    want = brute_force(m_rows, n_rows)
    for product in (mx.multiply(m, n, pairs_per_task=2), multiply_blocked(m, n, 4)):
        got = {(r["i"], r["j"]): r["value"] for r in product.collect()}
        assert got.keys() == want.keys()
        assert all(same(got[key], want[key]) for key in want), (got, want)
