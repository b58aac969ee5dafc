"""Physical plan checks: the hot paths stay in the JVM and never form a Cartesian product."""

import os

from tessella.plans import landing, products, records


def physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_product_plan_has_no_python_and_no_cartesian(spark, data_dir):
    plan = physical(products.multiply_sparse(spark, os.path.join(data_dir, "sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan
    assert "HashAggregate" in plan


def test_filters_and_columns_reach_the_scan(spark, data_dir):
    plan = physical(products.clip_to_bounds(spark, os.path.join(data_dir, "sf0.001")))
    assert "PushedFilters: [IsNotNull(i), IsNotNull(j), GreaterThanOrEqual(i,0)" in plan
    rows = physical(records.mean_by_key(spark, os.path.join(data_dir, "sf0.001")))
    assert "ReadSchema: struct<k:int,v:double>" in rows


def test_line_parsing_stays_in_the_jvm(spark, data_dir):
    plan = physical(landing.scan_matrix_lenient(spark, os.path.join(data_dir, "sf0.001")))
    assert "Python" not in plan


def test_no_cartesian_or_python_in_the_other_products(spark, data_dir):
    from tessella.operators import matrix as mx
    from tessella.sources.tables import left_matrix, right_matrix

    tables = os.path.join(data_dir, "sf0.001")
    m, n = left_matrix(spark, tables), right_matrix(spark, tables)
    plans = [
        physical(products.multiply_sql_views(spark, tables)),
        physical(products.dot_cells(spark, tables)),
        physical(mx.multiply_filled(m, n, 2000, 512)),
        physical(mx.row_totals(m, n)),
    ]
    for plan in plans:
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan
