import os

import pytest

from tessella.operators import relational as rel
from tessella.plans import records as jobs

EMPLOYEES = [("Smith", "1", "23 Park Ave"), ("Jones", "2", "100 Main St"), ("Mary", "1", "35 S. Center Str")]
DEPARTMENTS = [("CSE", "1"), ("EE", "2")]


@pytest.fixture()
def records(spark):
    emp = spark.createDataFrame(EMPLOYEES, "ename string, dno string, address string")
    dept = spark.createDataFrame(DEPARTMENTS, "dname string, dno string")
    return emp, dept


def test_typed_join_of_the_small_example(records):
    emp, dept = records
    rows = sorted(map(tuple, rel.join_records(emp, dept).select("dno", "ename", "dname").collect()))
    assert rows == [(1, "Mary", "CSE"), (1, "Smith", "CSE"), (2, "Jones", "EE")]


def test_typed_keys_trim_spaces_and_read_padded_numbers(spark):
    # Department numbers as they may be written by hand; made up for the test.
    emp = spark.createDataFrame(
        [("A", " 7", "x"), ("B", "007", None), ("C", "7 ", "y"), ("D", "", "z"), ("E", None, "w"),
         ("F", "tbd", "v"), ("G", "99999999999", "u"), ("H", "3", "t")],
        "ename string, dno string, address string",
    )
    dept = spark.createDataFrame([("Seven", "7"), ("Seven again", "07"), ("Nine", "9")], "dname string, dno string")
    joined = rel.join_records(emp, dept)
    assert joined.count() == 3 * 2
    typed, rest = rel.typed_records(emp, "dno")
    assert sorted(r["ename"] for r in rest.collect()) == ["D", "E", "F", "G"]
    assert {r["dno"] for r in typed.collect()} == {7, 3}
    counts = {r["dno"]: (r["n_employees"], r["n_departments"]) for r in rel.key_headcount(emp, dept).collect()}
    assert counts == {7: (3, 2), 3: (1, 0), 9: (0, 1)}
    pairs = {(r["dno"], r["dname"]): r["n_pairs"] for r in rel.pairs_per_group(emp, dept).collect()}
    assert pairs == {(7, "Seven"): 3, (7, "Seven again"): 3}


def test_raw_keys_compare_stored_text(spark):
    emp = spark.createDataFrame(
        [("A", "007", "x"), ("B", "7", "y"), ("C", " 12", None), ("D", "", "z")],
        "ename string, dno string, address string",
    )
    dept = spark.createDataFrame([("Seven", "7"), ("Twelve", " 12"), ("Empty", "")], "dname string, dno string")
    rows = sorted((r["ename"], r["dname"]) for r in rel.join_raw_keys(emp, dept).collect())
    assert rows == [("B", "Seven"), ("C", "Twelve")]


def test_means_per_key(spark):
    df = spark.createDataFrame(
        [(1, 2.3), (2, 3.4), (1, 4.5), (3, 6.6), (2, 3.0), (None, 1.0), (4, None)], "k int, v double"
    )
    got = {r["k"]: (r["mean"], r["cnt"]) for r in rel.mean_by_key(df).collect()}
    assert got[1][0] == pytest.approx(3.4) and got[1][1] == 2
    assert got[2][0] == pytest.approx(3.2)
    assert got[3] == (6.6, 1)
    assert got[None] == (1.0, 1)
    assert got[4] == (None, 0)


def test_a_line_break_is_no_part_of_a_number(spark):
    # Made-up fields with the line ends that files from other systems leave behind.
    rows = spark.createDataFrame([("7\r",), ("7\n",), ("7\r\n",), (" 007 ",)], "dno string")
    assert [r.dno_number for r in rel.with_typed_key(rows).collect()] == [None, None, None, 7]


def _written_lines(spark, path):
    return sorted(r.value for r in spark.read.text(path).collect())


def test_join_jobs_write_the_lines_they_return(spark, records, scratch):
    emp, dept = records
    # A made-up employee without a usable department number.
    emp = emp.unionByName(spark.createDataFrame([("Lee", "tbd", None)], emp.schema))
    keyed = jobs.key_value_join_job(emp, dept, f"{scratch}/keyed", f"{scratch}/keyed-rest")
    spaced = jobs.spaced_join_job(emp, dept, f"{scratch}/spaced", f"{scratch}/spaced-rest")
    raw = jobs.raw_key_join_job(emp, dept, f"{scratch}/raw")
    assert _written_lines(spark, f"{scratch}/keyed") == ["1\tMary CSE", "1\tSmith CSE", "2\tJones EE"]
    assert _written_lines(spark, f"{scratch}/spaced") == ["Jones EE", "Mary CSE", "Smith CSE"]
    assert _written_lines(spark, f"{scratch}/raw") == [
        "Jones,EE,100 Main St", "Mary,CSE,35 S. Center Str", "Smith,CSE,23 Park Ave",
    ]
    for name, rows in (("keyed", keyed), ("spaced", spaced), ("raw", raw)):
        assert sorted(r.line for r in rows.collect()) == _written_lines(spark, f"{scratch}/{name}")
    for name in ("keyed", "spaced"):
        assert [tuple(r) for r in spark.read.parquet(f"{scratch}/{name}-rest/employees").collect()] == [("Lee", "tbd", None)]
        assert spark.read.parquet(f"{scratch}/{name}-rest/departments").isEmpty()


def test_average_job_writes_means_and_sets_null_keys_aside(spark, scratch):
    rows = spark.createDataFrame([(1, 2.0), (1, 4.0), (2, None), (None, 9.0)], "k int, v double")
    means = jobs.average_job(rows, f"{scratch}/means", f"{scratch}/rest")
    assert sorted(map(tuple, means.collect())) == [(1, 3.0), (2, None)]
    assert _written_lines(spark, f"{scratch}/means")[0] == "1\t3.0"
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/rest").collect()] == [(None, 9.0)]


@pytest.mark.parametrize("job", [jobs.key_value_join_job, jobs.spaced_join_job])
def test_an_existing_output_stops_a_job_before_it_writes(records, scratch, job):
    with pytest.raises(FileExistsError):
        job(*records, scratch, f"{scratch}/set-aside")
    assert os.listdir(scratch) == []
