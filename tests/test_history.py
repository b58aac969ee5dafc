"""The product's change history against SQL and against whole products day by day."""

import datetime
import math

import pytest
from helpers import as_multiset, duckdb_rows

from tessella.operators import history
from tessella.plans import landing


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_changes_match_their_sql(spark, data_dir, tables):
    folder = f"{data_dir}/{tables}"
    got = landing.product_change_history(spark, folder).collect()
    assert got and as_multiset(got) == as_multiset(duckdb_rows(landing.PRODUCT_CHANGES_SQL, folder))


def _landed(spark, deliveries):
    rows = [
        (path, n, line, datetime.datetime(2026, 1, day, hour, tzinfo=datetime.timezone.utc))
        for path, day, hour, lines in deliveries for n, line in enumerate(lines)
    ]
    return spark.createDataFrame(rows, "path string, line_no long, line string, landed_at timestamp")


def _changes(spark, deliveries):
    return sorted((r.day.day, r.i, r.j, r.value_before, r.value_after) for r in landing.product_changes_job(_landed(spark, deliveries)).collect())


def test_cells_appear_change_vanish_and_return(spark):
    got = _changes(spark, [
        ("n/a", 1, 3, ["1,5,2", "2,6,1"]), ("m/a", 2, 3, ["0,1,3", "bad"]), ("m/a", 3, 1, ["0,1,99"]), ("m/a", 3, 2, ["0,1,4", "0,2,1"]),
        # The same lines again, then none that fits, then the first ones.
        ("m/a", 4, 1, ["0,1,4", "0,2,1"]), ("m/a", 5, 1, ["0,9,4"]), ("m/a", 7, 1, ["0,1,3"]),
    ])
    assert got == [(2, 0, 5, None, 6.0), (3, 0, 5, 6.0, 8.0), (3, 0, 6, None, 1.0), (5, 0, 5, 8.0, None), (5, 0, 6, 1.0, None), (7, 0, 5, None, 6.0)]


def test_rounding_is_no_change_and_old_values_leave_no_trace(spark):
    got = _changes(spark, [
        ("n/a", 1, 1, ["1,1,1"]), ("m/big", 1, 1, ["0,1,1e300", "7,1,NaN"]), ("m/a", 1, 1, ["0,1,0.1", "0,1,0.2", "0,1,0.3"]),
        ("m/big", 2, 1, ["7,1,NaN"]), ("m/a", 3, 1, ["0,1,0.3", "0,1,0.2", "0,1,0.1"]), ("m/a", 4, 1, ["0,1,0.7"]),
    ])
    assert [(day, i) for day, i, *_ in got] == [(1, 0), (1, 7), (2, 0), (4, 0)]
    assert math.isnan(got[1][4]) and got[2][4] == pytest.approx(0.6) and got[3][3] == got[2][4]


def test_unchanged_versions_become_one_entry(spark):
    day = [datetime.date(2026, 1, d) for d in range(1, 6)]
    rows = [("a", 1, 1, 2.0, day[0], day[1]), ("a", 1, 1, 2.0, day[1], day[2]), ("a", 1, 1, 2.0, day[3], None), ("b", 1, 1, 2.0, day[1], None)]
    spans = history.lasting_entries(spark.createDataFrame(rows, "path string, i long, j long, value double, since date, until date"), "path")
    assert sorted((r.since, str(r.until)) for r in spans.collect()) == [(day[0], str(day[2])), (day[1], history.OPEN), (day[3], history.OPEN)]


def test_no_lines_no_changes(spark):
    assert _changes(spark, [("m/a", 1, 1, ["0,1,1"])]) == []
