"""Sharding, mixing, archives and neighbour search against brute force, odd rows included."""

import base64
import hashlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessella.llm import cross_polytope, mixing, sharding, warc


@pytest.mark.parametrize("n", [1, 2, 5, 17, 100, 1001])
def test_permutation_and_its_inverse(spark, n):
    at = sharding.permute(F.col("id"), n, 5)
    rows = spark.range(n).select("id", at.alias("at")).select("*", sharding.permute(F.col("at"), n, 5, inverse=True).alias("back"))
    rows = rows.collect()
    assert sorted(r["at"] for r in rows) == list(range(n))
    assert all(r.back == r.id for r in rows)


def test_shards_are_even_and_slots_gapless(spark, make_docs):
    docs = make_docs([None, "", "x", "x"] * 25).withColumn("shard", F.lit("clash"))
    slots = defaultdict(list)
    for row in sharding.assign_shards(docs.union(docs.limit(3)), shards=8).collect():
        slots[row.shard].append(row.slot)
    assert sum(map(len, slots.values())) == 103
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {len(s) for s in slots.values()} == {12, 13}
    assert sharding.assign_shards(docs.limit(0)).count() == 0


def test_mix_meets_its_targets(spark, make_docs):
    docs = make_docs(["w " * (k % 40) for k in range(400)]).withColumn(
        "source", F.when(F.col("doc_id") < 300, "big").when(F.col("doc_id") < 390, "small")
    )
    rows = mixing.mix(docs, [5.0, 2.0, 1.0]).collect()
    taken, target, size = defaultdict(int), {}, {}
    for row in rows:
        taken[row.source_size] += row.taken
        target[row.source_size], size[row.source_size] = row.target, row.source_size
        assert row.taken <= 2 * row.size
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    assert all(abs(taken[s] - target[s]) <= 1 and target[s] <= 2 * size[s] for s in target)
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mixing.mix(docs, [5.0, 2.0, 1.0]).collect()))
    assert mixing.mix(docs.limit(0), [1.0]).count() == 0
    assert mixing.mixed_documents(docs, [5.0, 2.0, 1.0]).columns == docs.columns


@pytest.mark.parametrize("split, later", [("128m", "128m"), ("2000", "2000"), ("2000", "700")])
def test_archives_survive_records_inside_payloads(spark, scratch, monkeypatch, split, later):
    # A made-up record inside a page must not be taken for one.
    fake = warc.MAGIC + "WARC-Type: response\r\nWARC-Record-ID: <urn:page:777>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    html = [None, "", "é" * 900, f"a{fake}b", fake, fake[:-4], fake * 2, fake + warc.MAGIC, "x\r\n\r\nWARC/1.1\r", "same", "same"] + ["p" * k for k in range(40)]
    pages = spark.createDataFrame([(k, None if k % 3 else "http://x/é", h) for k, h in enumerate(html)], "page_id long, url string, html string")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    read, reads = warc._candidates, []

    def candidates(*args):
        # Files may be split in another way when they are read again.
        if reads:
            spark.conf.set("spark.sql.files.maxPartitionBytes", later)
        reads.append(args)
        return read(*args)

    monkeypatch.setattr(warc, "_candidates", candidates)
    try:
        warc.write_archive(pages.coalesce(2), f"{scratch}/archive")
        rows = {r.page_id: r for r in warc.read_archive(spark, f"{scratch}/archive").collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(rows) == len(html) and len(reads) == 2
    content = [(h or "").encode() for h in html]
    for k, raw in enumerate(content):
        last = max(i for i, other in enumerate(content) if other == raw)
        digest = base64.b32encode(hashlib.sha1(raw).digest()).decode()
        assert (rows[k].payload_bytes, rows[k].payload_digest) == (len(raw), digest)
        assert (rows[k].record_type, rows[k].refers_to) == (("response", None) if last == k else ("revisit", last))


def test_an_archive_that_changes_between_reads_fails_the_job(spark, scratch, monkeypatch):
    pages = spark.createDataFrame([(1, f"a{warc.MAGIC}b"), (2, "c")], "page_id long, html string").withColumn("url", F.lit("http://x/"))
    warc.write_archive(pages.coalesce(1), f"{scratch}/archive")
    read, reads = warc._candidates, []

    def candidates(*args):
        reads.append(args)
        return read(*args).where(F.lit(len(reads) == 1) | ~F.startswith("text", F.lit("b")))

    monkeypatch.setattr(warc, "_candidates", candidates)
    with pytest.raises(Exception, match="an archive changed while it was read"):
        warc.read_archive(spark, f"{scratch}/archive").collect()


def test_neighbours_reach_most_of_the_exact_ones(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(1500, 24)).astype("f4")
    vectors[100:400] = vectors[100]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(9000, None), (9020, [0.0] * 24), (9040, [float("nan")] + [1.0] * 23), (9060, [None] + [1.0] * 23), (None, [1.0] * 24)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = defaultdict(list)
    for r in cross_polytope.nearest(table, F.col("vec_id") % 20 == 0, k=10).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
        assert r.score == pytest.approx(float(vectors[r.query_id].astype(float) @ vectors[r.vec_id]))
    assert set(found) == set(range(0, 1500, 20))
    hits = 0
    for query, got in found.items():
        scores = (vectors.astype(float) * vectors[query]).sum(axis=1)
        order = [int(k) for k in np.lexsort((np.arange(1500), -scores)) if k != query][:10]
        hits += len(set(order) & set(got))
    assert hits >= 0.9 * 10 * len(found)
    assert found[100] == list(range(101, 111))


@pytest.mark.parametrize("n, spread", [(20, 0.0), (2000, 0.5), (2000, 1.0)])
def test_neighbours_of_few_and_of_uneven_vectors(spark, n, spread):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(n, 64))
    vectors *= (np.exp(spread * rng.normal(size=n)) / np.linalg.norm(vectors, axis=1))[:, None]
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = defaultdict(set)
    for r in cross_polytope.nearest(table, F.col("vec_id") % 20 == 0).collect():
        found[r.query_id].add(r.vec_id)
    hits = 0
    for query in range(0, n, 20):
        order = [int(k) for k in np.argsort(-vectors @ vectors[query]) if k != query][:20]
        assert len(found[query]) == len(order)
        hits += len(found[query] & set(order))
    assert hits >= (0.9 if n > 20 else 1) * sum(map(len, found.values()))


def test_empty_tables_and_clashing_columns_in_neighbours_and_archives(spark, scratch):
    table = spark.createDataFrame([(20, [1.0, 0.0]), (1, [2.0, 1.0]), (1, [2.0, 1.0])], "vec_id long, embedding array<float>")
    for name in ("id", "vector", "_query", "block", "axes", "rank"):
        table = table.withColumn(name, F.lit("clash"))
    asks = F.col("vec_id") % 20 == 0
    assert [tuple(r) for r in cross_polytope.nearest(table, asks).collect()] == [(20, 1, 1, 2.0)]
    assert cross_polytope.nearest(table.limit(0), asks).count() == 0
    assert cross_polytope.nearest(table, F.lit(False)).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_archive(pages, f"{scratch}/none")
    assert warc.read_archive(spark, f"{scratch}/none").count() == 0
