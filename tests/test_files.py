import glob
import os

import pytest

from tessella.plans import files

M_LINES = ["0,0,5.0", "0,1,-3.0", "0,2,-1.0", "1,0,3.0", "1,1,-2.0", "1,2,4.0",
           "2,2,6.0", "2,0,1.0", "3,0,-4.0", "3,1,2.0", "3,2,7.0"]
N_LINES = ["0,0,5.0", "0,1,-3.0", "0,2,-1.0", "1,0,3.0", "1,1,8.0", "1,2,-2.0", "2,0,9.0", "2,1,4.0"]
EMPLOYEES = ["Smith,1,23 Park Ave", "Jones,2,100 Main St", "Mary,1,35 S. Center Str"]
DEPARTMENTS = ["CSE,1", "EE,2"]
MEASUREMENTS = ["1,2.3", "2,3.4", "1,4.5", "3,6.6", "2,3.0"]


def write_text(path, lines):
    os.makedirs(path, exist_ok=True)
    with open(f"{path}/part-0.txt", "w") as f:
        f.write("\n".join(lines) + "\n")


def lines_of(path):
    parts = sorted(p for p in glob.glob(f"{path}/part-*") if not p.endswith(".crc"))
    return [line for p in parts for line in open(p).read().splitlines()]


def test_multiply_files_writes_ordered_lines(spark, scratch):
    write_text(f"{scratch}/m", M_LINES)
    write_text(f"{scratch}/n", N_LINES + ["2,2,0.0"])
    cells = files.multiply_files(spark, f"{scratch}/m", f"{scratch}/n", f"{scratch}/out")
    written = lines_of(f"{scratch}/out")
    keys = [tuple(int(x) for x in line.split(",")[:2]) for line in written]
    assert keys == sorted(keys) and len(keys) == 12
    assert "2,2,-1.0" in written and "3,2,0.0" in written
    assert cells.count() == 12


def test_multiply_files_strict_fails_on_a_bad_line(spark, scratch):
    write_text(f"{scratch}/m", M_LINES + ["0,0"])  # a short line, made up for the test
    write_text(f"{scratch}/n", N_LINES)
    with pytest.raises(Exception, match="malformed line"):
        files.multiply_files(spark, f"{scratch}/m", f"{scratch}/n", f"{scratch}/out")


@pytest.mark.parametrize(
    "layout, expected",
    [
        ("key_value", ["1\tMary CSE", "1\tSmith CSE", "2\tJones EE"]),
        ("spaced", ["Jones EE", "Mary CSE", "Smith CSE"]),
        ("raw", ["Jones,EE,100 Main St", "Mary,CSE,35 S. Center Str", "Smith,CSE,23 Park Ave"]),
    ],
)
def test_join_files_layouts(spark, scratch, layout, expected):
    write_text(f"{scratch}/e", EMPLOYEES)
    write_text(f"{scratch}/d", DEPARTMENTS)
    out = files.join_files(spark, f"{scratch}/e", f"{scratch}/d", f"{scratch}/out", layout)
    assert sorted(lines_of(f"{scratch}/out")) == expected
    assert sorted(r["line"] for r in out.collect()) == expected


def test_average_file(spark, scratch):
    write_text(f"{scratch}/in", MEASUREMENTS)
    means = {r["k"]: r["mean"] for r in files.average_file(spark, f"{scratch}/in", f"{scratch}/out").collect()}
    assert means == {1: pytest.approx(3.4), 2: pytest.approx(3.2), 3: pytest.approx(6.6)}
    written = lines_of(f"{scratch}/out")
    assert sorted(line.split("\t")[0] for line in written) == ["1", "2", "3"]
