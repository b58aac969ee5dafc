"""Each job over the given tables against the plain SQL statement of its result.

Runs on the sf0.001 tables and on the small tables with nulls, repeated rows
and repeated keys. The SQL is executed by DuckDB, independently of Spark.
"""

import os

import pytest

from helpers import as_multiset, duckdb_rows
from tessella.plans import gram, landing, products, records, streams

JOBS = [
    (products.multiply_sparse, products.SPARSE_PRODUCT_SQL),
    (products.multiply_sql_views, products.SPARSE_PRODUCT_SQL),
    (products.multiply_two_pass, products.SPARSE_PRODUCT_SQL),
    (products.multiply_one_pass_filled, products.FILLED_PRODUCT_SQL),
    (products.export_product_single_file, products.SPARSE_PRODUCT_SQL),
    (products.index_product_cells, products.INDEXED_PRODUCT_SQL),
    (products.product_row_sums, products.ROW_TOTALS_SQL),
    (products.product_column_sums, products.COLUMN_TOTALS_SQL),
    (products.product_summary, products.PRODUCT_SUMMARY_SQL),
    (products.partial_products, products.PARTIAL_PRODUCTS_SQL),
    (products.dot_cells, products.DOT_CELLS_SQL),
    (products.sum_duplicate_cells, products.SUM_CELLS_SQL),
    (products.clip_to_bounds, products.CLIP_SQL),
    (products.replicate_entries, products.REPLICATE_SQL),
    (products.cogroup_inner_index, products.INNER_INDEX_PROFILE_SQL),
    (products.row_entry_stats, products.ROW_STATS_SQL),
    (products.group_row_entries, products.GROUP_ROWS_SQL),
    (products.tagged_union_entries, products.TAGGED_UNION_SQL),
    (products.transpose_matrix, products.TRANSPOSE_SQL),
    (records.join_employees, records.TYPED_JOIN_SQL),
    (records.join_key_value_lines, records.KEY_VALUE_JOIN_SQL),
    (records.join_names_spaced, records.SPACED_JOIN_SQL),
    (records.join_raw_keys, records.RAW_KEY_JOIN_SQL),
    (records.department_headcount, records.HEADCOUNT_SQL),
    (records.employees_per_department, records.PAIRS_PER_DEPARTMENT_SQL),
    (records.scan_employees_typed, records.TYPED_EMPLOYEES_SQL),
    (records.mean_by_key, records.MEAN_BY_KEY_SQL),
    (records.average_by_key_job, records.AVERAGE_JOB_SQL),
    (landing.validate_matrix_lines, landing.VALIDATED_LINES_SQL),
    (landing.scan_matrix_lenient, landing.LENIENT_LINES_SQL),
    (landing.lines_delivery_report, landing.DELIVERY_REPORT_SQL),
    (landing.load_matrix_tables, landing.LOADED_ENTRIES_SQL),
    (landing.upsert_matrix_deliveries, landing.LOADED_ENTRIES_SQL),
    (landing.multiply_text_files, landing.STRICT_FILES_PRODUCT_SQL),
    (landing.multiply_lenient_script, landing.LENIENT_FILES_PRODUCT_SQL),
    (gram.gram_matrix, gram.GRAM_SQL),
    (streams.stream_cell_sums, streams.CELL_SUMS_SQL),
    (streams.stream_running_mean, streams.RUNNING_MEAN_SQL),
    (streams.stream_employee_join, streams.EMPLOYEE_JOIN_SQL),
    (streams.stream_multiply_left, streams.LEFT_STREAM_PRODUCT_SQL),
    (streams.stream_ingest_matrix_lines, streams.INGESTED_LINES_SQL),
    (streams.stream_lines_product, streams.LINES_STREAM_PRODUCT_SQL),
]

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job, sql", JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_job_matches_sql(spark, data_dir, folder, job, sql):
    tables = os.path.join(data_dir, folder)
    got = as_multiset(job(spark, tables).collect())
    want = as_multiset(duckdb_rows(sql, tables))
    assert got == want


def test_estimates_within_five_percent(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    est = {r["i"]: r["n_cols"] for r in gram.estimate_row_nnz(spark, tables).collect()}
    exact = {r[0]: r[1] for r in duckdb_rows(gram.EXACT_ROW_NNZ_SQL, tables)}
    assert est.keys() == exact.keys()
    assert all(abs(est[i] - exact[i]) <= 0.05 * exact[i] for i in exact)
    (total,) = gram.estimate_product_nnz(spark, tables).collect()
    (exact_total,) = duckdb_rows(gram.EXACT_PRODUCT_NNZ_SQL, tables)
    assert abs(total["n_cells"] - exact_total[0]) <= 0.05 * exact_total[0]


def test_power_iteration_against_numpy(spark, data_dir):
    import numpy as np

    tables = os.path.join(data_dir, "sf0.001")
    got = {r["j"]: r["value"] for r in gram.gram_power_iteration(spark, tables).collect()}
    g = np.zeros((512, 512))
    gram_nulls_as_zero = """
        SELECT a.j, b.j, SUM(COALESCE(a.value, 0) * COALESCE(b.value, 0))
        FROM right_cells a JOIN right_cells b ON a.i = b.i
        WHERE a.j IS NOT NULL AND b.j IS NOT NULL GROUP BY a.j, b.j
    """
    for p, q, v in duckdb_rows(gram_nulls_as_zero, tables):
        if 0 <= p < 512 and 0 <= q < 512:
            g[p, q] = v
    x = np.ones(512)
    for _ in range(30):
        y = g @ x
        norm = np.linalg.norm(y)
        if norm == 0:
            x = y
            break
        x = y / norm
    assert sorted(got) == list(range(512))
    assert max(abs(got[p] - x[p]) for p in range(512)) < 1e-9


def test_gram_fourth_power(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    got = {(r["i"], r["j"]): r["value"] for r in gram.gram_matrix_power(spark, tables).collect()}
    want = {(r[0], r[1]): r[2] for r in duckdb_rows(gram.GRAM_FOURTH_POWER_SQL, tables)}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) <= 1e-9 * max(1.0, abs(want[k])) for k in want)
