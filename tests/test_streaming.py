import datetime

from helpers import as_multiset

from tessella.operators import matrix as mx
from tessella.plans import streams
from tessella.streaming import jobs
from tessella.streaming.epochs import EpochTable, newest_per_key

ENTRY_SCHEMA = "i bigint, j bigint, value double"


def land(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}")


def test_epoch_table_reads_a_replayed_epoch_once(spark, scratch):
    table = EpochTable(spark, f"{scratch}/t")
    batch = spark.createDataFrame([(1, 2.0)], "k int, v double")
    table.write(batch, 0)
    table.write(batch, 0)  # the same epoch again, as after a restart
    table.write_uncommitted(batch, 1, "r-never-committed")
    assert table.rows().count() == 1
    later = spark.createDataFrame([(1, 5.0)], "k int, v double")
    table.write(later, 2)
    assert [tuple(r) for r in table.latest(["k"]).collect()] == [(1, 5.0)]


def test_cell_sums_survive_a_restart_without_repeating_input(spark, scratch):
    source = f"{scratch}/source"
    land(spark, source, "a", [(0, 0, 1.0), (0, 0, 2.0), (1, 1, None)], ENTRY_SCHEMA)
    stream = jobs.parquet_stream(spark, f"{source}/*", schema=ENTRY_SCHEMA)
    first = jobs.run_cell_sums(stream, f"{scratch}/table", f"{scratch}/ck")
    assert {(r["i"], r["j"]): r["value"] for r in first.collect()} == {(0, 0): 3.0, (1, 1): None}
    land(spark, source, "b", [(0, 0, 4.0), (1, 1, 1.0), (None, 1, 9.0)], ENTRY_SCHEMA)
    stream = jobs.parquet_stream(spark, f"{source}/*", schema=ENTRY_SCHEMA)
    second = jobs.run_cell_sums(stream, f"{scratch}/table", f"{scratch}/ck")
    assert {(r["i"], r["j"]): r["value"] for r in second.collect()} == {(0, 0): 7.0, (1, 1): 1.0}


def test_cell_sums_take_large_input_in_several_triggers(spark, scratch, monkeypatch):
    monkeypatch.setattr(streams, "TRIGGER_BYTES", 1)
    entries = spark.range(600).selectExpr("id % 7 AS i", "id % 3 AS j", "CAST(id AS DOUBLE) AS value")
    entries.repartition(2).write.parquet(f"{scratch}/left_cells.parquet")
    monkeypatch.setattr(streams, "_folders", lambda *_: (f"{scratch}/table", f"{scratch}/checkpoint"))
    got = streams.stream_cell_sums(spark, scratch).collect()
    assert as_multiset(got) == as_multiset(mx.sum_cells(entries).collect())
    assert EpochTable(spark, f"{scratch}/table").rows().select("epoch").distinct().count() > 1


def test_incremental_product_equals_batch_product(spark, scratch):
    source = f"{scratch}/source"
    n = mx.from_entries(spark, [(0, 0, 2.0), (0, 1, 3.0), (1, 0, -1.0)])
    land(spark, source, "a", [(0, 0, 1.0), (1, 1, 2.0)], ENTRY_SCHEMA)
    stream = jobs.parquet_stream(spark, f"{source}/*", schema=ENTRY_SCHEMA, max_files_per_trigger=1)
    jobs.run_product_against(stream, n, f"{scratch}/table", f"{scratch}/ck")
    land(spark, source, "b", [(0, 1, 5.0), (1, 0, 1.0)], ENTRY_SCHEMA)
    stream = jobs.parquet_stream(spark, f"{source}/*", schema=ENTRY_SCHEMA, max_files_per_trigger=1)
    got = jobs.run_product_against(stream, n, f"{scratch}/table", f"{scratch}/ck")
    m = mx.from_entries(spark, [(0, 0, 1.0), (1, 1, 2.0), (0, 1, 5.0), (1, 0, 1.0)])
    want = {(r["i"], r["j"]): r["value"] for r in mx.multiply(m, n).collect()}
    assert {(r["i"], r["j"]): r["value"] for r in got.collect()} == want


def test_stored_parts_are_merged_by_as_many_tasks_as_they_need(spark, scratch):
    m = spark.range(400).selectExpr("id AS i", "0L AS j", "2.0D AS value")
    n = spark.range(10).selectExpr("0L AS i", "id AS j", "0.5D AS value")
    mx.product_parts(m, n).write.parquet(f"{scratch}/parts")
    stored = spark.read.parquet(f"{scratch}/parts")
    merged = mx.merge_stored_parts(stored.unionByName(stored), parts_per_task=200)
    assert merged.rdd.getNumPartitions() == 40
    assert [r["value"] for r in mx.finish_parts(merged).collect()] == [2.0] * 4000


def test_lines_product_processes_each_path_once(spark, scratch):
    source = f"{scratch}/source"
    schema = "path string, line_no bigint, line string, landed_at timestamp"
    t1 = datetime.datetime(2026, 3, 1, 10, 0)
    t2 = datetime.datetime(2026, 3, 2, 10, 0)
    # Landed lines made up for the test; n/z holds a deliberately malformed line.
    land(spark, source, "a", [("m/x", 1, "0,0,1.0", t1), ("n/y", 1, "0,3,2.0", t1),
                              ("n/z", 1, "0,4,oops", t1)], schema)
    stream = jobs.parquet_stream(spark, f"{source}/*", schema=schema, max_files_per_trigger=1)
    first = jobs.run_lines_product(stream, f"{scratch}/table", f"{scratch}/ck")
    assert {(r["i"], r["j"], r["value"]) for r in first.collect()} == {(0, 3, 2.0)}
    # A second delivery of m/x is ignored; a new file adds to both sides.
    land(spark, source, "b", [("m/x", 1, "0,0,100.0", t2), ("m/w", 1, "7,0,3.0", t2),
                              ("n/v", 1, "0,3,1.0", t2)], schema)
    stream = jobs.parquet_stream(spark, f"{source}/*", schema=schema, max_files_per_trigger=1)
    second = jobs.run_lines_product(stream, f"{scratch}/table", f"{scratch}/ck")
    assert {(r["i"], r["j"], r["value"]) for r in second.collect()} == {(0, 3, 3.0), (7, 3, 9.0)}
    rejected = spark.read.parquet(f"{scratch}/table/rejected/data").collect()
    assert [r["path"] for r in rejected] == ["n/z"]
    # Triggers without any accepted line: a repeated delivery, then a made-up malformed file.
    for name, lines in (("c", [("m/w", 1, "7,0,3.0", t2)]), ("d", [("m/bad", 1, "7,0", t2)])):
        land(spark, source, name, lines, schema)
        stream = jobs.parquet_stream(spark, f"{source}/*", schema=schema, max_files_per_trigger=1)
        again = jobs.run_lines_product(stream, f"{scratch}/table", f"{scratch}/ck")
        assert {(r["i"], r["j"], r["value"]) for r in again.collect()} == {(0, 3, 3.0), (7, 3, 9.0)}


def test_windowed_mean_drops_rows_behind_the_watermark(spark, scratch):
    source = f"{scratch}/source"
    schema = "k int, v double, recorded_at timestamp"
    base = datetime.datetime(2026, 3, 1, 0, 0)
    land(spark, source, "a", [(1, 1.0, base), (1, 3.0, base + datetime.timedelta(minutes=5)),
                              (1, 5.0, base + datetime.timedelta(hours=5))], schema)
    stream = jobs.parquet_stream(spark, f"{source}/*", schema=schema)
    jobs.run_windowed_mean(stream, f"{scratch}/table", f"{scratch}/ck")
    # Arrives after the watermark (5h - 1h) passed the end of the first hour: dropped.
    land(spark, source, "b", [(1, 100.0, base + datetime.timedelta(minutes=30))], schema)
    stream = jobs.parquet_stream(spark, f"{source}/*", schema=schema)
    got = jobs.run_windowed_mean(stream, f"{scratch}/table", f"{scratch}/ck")
    means = {r["window_start"]: (r["mean"], r["cnt"]) for r in got.collect()}
    assert means[base] == (2.0, 2)
    assert means[base + datetime.timedelta(hours=5)] == (5.0, 1)


def test_compacted_epoch_table_reads_the_same(spark, scratch):
    table = EpochTable(spark, f"{scratch}/t")
    schema = "k int, v double"
    table.write(spark.createDataFrame([(1, 1.0), (2, 2.0), (None, 0.5)], schema), 0)
    table.write(spark.createDataFrame([(1, 10.0)], schema), 1)
    before = sorted(map(tuple, table.latest(["k"]).collect()), key=repr)
    table.compact(newest_per_key(["k"]), before_epoch=2)
    table.compact(newest_per_key(["k"]), before_epoch=2)  # again, as after a replay
    table.write(spark.createDataFrame([(2, 20.0)], schema), 2)
    after = sorted(map(tuple, table.latest(["k"]).collect()), key=repr)
    assert before == sorted([(1, 10.0), (2, 2.0), (None, 0.5)], key=repr)
    assert after == sorted([(1, 10.0), (2, 20.0), (None, 0.5)], key=repr)


def test_streaming_aggregate_with_compaction_every_epoch(spark, scratch):
    source = f"{scratch}/source"
    for n, rows in enumerate([[(0, 0, 1.0)], [(0, 0, 2.0), (1, 1, 5.0)], [(1, 1, 1.0)]]):
        land(spark, source, f"f{n}", rows, ENTRY_SCHEMA)
    stream = jobs.parquet_stream(spark, f"{source}/*", schema=ENTRY_SCHEMA, max_files_per_trigger=1)
    table = EpochTable(spark, f"{scratch}/table")
    jobs.run_batches(jobs.cell_sums(stream), jobs._updates_to(table, ["i", "j"], 1), f"{scratch}/ck", "update")
    assert {(r["i"], r["j"]): r["value"] for r in table.latest(["i", "j"]).collect()} == {(0, 0): 3.0, (1, 1): 6.0}


def test_stream_product_compacts_parts(spark, scratch):
    source = f"{scratch}/source"
    n = mx.from_entries(spark, [(0, 0, 2.0), (0, 1, 3.0), (1, 0, -1.0)])
    batches = [[(0, 0, 1.0)], [(1, 1, 2.0), (0, 0, 1.0)], [(2, 0, None)], [(0, 1, 5.0)]]
    for k, rows in enumerate(batches):
        land(spark, source, f"f{k}", rows, ENTRY_SCHEMA)
    stream = jobs.parquet_stream(spark, f"{source}/*", schema=ENTRY_SCHEMA, max_files_per_trigger=1)
    got = jobs.run_product_against(stream, n, f"{scratch}/table", f"{scratch}/ck", compact_every=2)
    m = mx.from_entries(spark, [r for rows in batches for r in rows])
    want = {(r["i"], r["j"]): r["value"] for r in mx.multiply(m, n).collect()}
    assert {(r["i"], r["j"]): r["value"] for r in got.collect()} == want


def test_row_totals_after_a_restart_equal_the_batch(spark, scratch):
    n = mx.from_entries(spark, [(1, 0, 2.0), (1, 1, 3.0), (2, 5, None), (3, 0, float("inf"))])
    arriving = [[(0, 1, 1.0), (0, 1, 1.0), (7, 2, 4.0)], [(0, 1, -2.0), (8, 3, 1.0), (9, 4, 1.0)], [(None, 1, 1.0), (7, 1, None), (5, 1, 0.5)]]
    for k, entries in enumerate(arriving):
        spark.createDataFrame(entries, mx.MATRIX_SCHEMA).coalesce(1).write.parquet(f"{scratch}/landed/{k}")
        stream = jobs.parquet_stream(spark, f"{scratch}/landed/*", schema=mx.MATRIX_SCHEMA)
        totals = jobs.run_row_totals(stream, n, f"{scratch}/table", f"{scratch}/checkpoint", compact_every=2)
        so_far = spark.createDataFrame(sum(arriving[: k + 1], []), mx.MATRIX_SCHEMA)
        assert as_multiset(totals.collect()) == as_multiset(mx.row_totals(so_far, n).collect())
