"""Matrix times vector against SQL, and the laws of the skew report."""

from helpers import as_multiset, duckdb_rows

from tessella.plans import products


def test_vector_product_matches_sql(spark, data_dir):
    for size in ("sf0.001", "odd"):
        tables = f"{data_dir}/{size}"
        got = products.matrix_vector_product(spark, tables).select("i", "value").collect()
        assert as_multiset(got) == as_multiset(duckdb_rows(products.VECTOR_PRODUCT_SQL, tables))


def test_every_heavy_index_is_divided_into_fair_shares(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    rows = products.inner_index_skew_report(spark, tables).collect()
    pairs = duckdb_rows("""
        WITH m AS (SELECT j AS k, COUNT(*) AS n FROM (SELECT DISTINCT i, j FROM left_cells WHERE i IS NOT NULL AND j IS NOT NULL) GROUP BY j),
             n AS (SELECT i AS k, COUNT(*) AS n FROM (SELECT DISTINCT i, j FROM right_cells WHERE i IS NOT NULL AND j IS NOT NULL) GROUP BY i)
        SELECT k, m.n, n.n, m.n * n.n FROM m JOIN n USING (k) WHERE m.n * n.n > 100
    """, tables)
    assert as_multiset([tuple(r)[:4] for r in rows]) == as_multiset(pairs)
    for r in rows:
        assert 1 <= r.left_salts <= r.n_left and 1 <= r.right_salts <= r.n_right
        assert 25 <= r.n_pairs / (r.left_salts * r.right_salts) <= 100
