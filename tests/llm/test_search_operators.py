"""Lexical search, exact top-k and hard negatives against brute force, odd rows included."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tessella.llm import rtree, signatures, threshold_topk, vectors

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def _terms(text):
    return TERM.findall((text or "").translate(UPPER))


def _ranked(texts, items, k):
    """Brute force over all documents."""
    docs = {i: Counter(_terms(t)) for i, t in texts.items()}
    n_docs, n_terms = sum(map(bool, docs.values())), sum(c.total() for c in docs.values())
    df, out = Counter(t for c in docs.values() for t in c), []
    for item, text in items.items():
        scores = []
        for i, c in docs.items():
            m = 75 + 25 * c.total() * n_docs // n_terms
            score = sum(
                n * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                for t, n in Counter(_terms(text)).items() if t in c
            )
            scores += [(-score, i)] if score else []
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return out


@pytest.mark.parametrize("pass_terms", [signatures.PASS_TERMS, 5])
def test_search_equals_brute_force(spark, make_docs, pass_terms):
    rng = random.Random(5)
    vocabulary = [*"abcdefghij", "É", "é", "straße", "x1"]
    texts = [None, "", " .,!", "a" * 100_000, "a b " * 20_000, "É é É", "\x1cA\x1c"] + ["same copy of a"] * 9
    texts += [" ".join(rng.choices(vocabulary, range(14, 0, -1), k=rng.choice([1, 3, 9, 40]))) for _ in range(150)]
    docs = make_docs(texts).withColumn("terms", F.lit("clash"))
    items = {7: "a A b straße", 8: None, 9: "", 10: "nowhere", 11: "É j j j", 12: "same copy", -1: " ".join(vocabulary)}
    queries = spark.createDataFrame([*items.items(), (None, "a"), (7, "a A b straße")], "item_id long, text string")
    index = signatures.build_index(docs.repartition(3))
    got = signatures.search(index, queries, k=4, pass_terms=pass_terms).collect()
    assert sorted(map(tuple, got)) == sorted(_ranked(dict(enumerate(texts)), items, 4))


def test_index_rows_are_written_out_by_size(spark, make_docs, monkeypatch):
    monkeypatch.setattr(signatures, "ROW_GROUP_BYTES", 2_000)
    docs = make_docs([" ".join(f"w{n}x{k}" for k in range(2**size)) for n in range(8) for size in range(10)])
    files = signatures.build_index(docs.coalesce(1)).inputFiles()
    footers = [pq.ParquetFile(f.removeprefix("file://")).metadata for f in files]
    assert [f.num_rows for f in footers] == [10]
    # The largest rows exceed the size alone, so none of them shares its group with a later row.
    assert footers[0].num_row_groups >= 3


def test_search_without_documents_or_queries(spark, make_docs):
    queries = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert signatures.search(signatures.build_index(make_docs([]).limit(0)), queries).count() == 0
    assert signatures.search(signatures.build_index(make_docs(["a"])), queries.limit(0)).count() == 0


@pytest.fixture(scope="module")
def embeddings(spark):
    """Vectors with ties, copies, long and short ones, and rows that take no part."""
    rng = np.random.default_rng(3)
    vecs = rng.normal(size=(400, 6)) * rng.lognormal(size=(400, 1))
    vecs[100:160] = vecs[3]  # a common vector
    rows = [(k, v.tolist(), int(rng.integers(3))) for k, v in enumerate(vecs)]
    rows += [(900, None, 1), (901, [1.0] * 5 + [None], 1), (902, [1.0] * 5 + [math.nan], 1), (903, [math.inf] * 6, 1), (None, [9.0] * 6, 1)]
    rows += [(904, [0.0] * 6, 2), (905, [2.0] * 6, None), (906, [1.0] * 3, 0)]
    return rows, spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("rank", F.lit("clash")).withColumn("id", F.lit("clash"))


def _vectors(rows, factor):
    good = {i: (v, kind) for i, v, kind in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    ids = np.array(sorted(good))
    return ids, np.array([np.floor(np.array([*good[i][0], 0, 0, 0][:6]) * factor) for i in ids.tolist()]).astype(int), [good[i][1] for i in ids.tolist()]


@pytest.mark.parametrize("slices, blocks", [(2, 4096), (3, 50), (1, 50)])
def test_top_k_equals_brute_force(embeddings, monkeypatch, slices, blocks):
    monkeypatch.setattr(threshold_topk, "BLOCK_VECTORS", blocks)
    rows, table = embeddings
    ids, vecs, _ = _vectors(rows, 100)
    want = []
    for a in np.flatnonzero(ids % 20 == 0):
        scores = vecs @ vecs[a]
        order = [b for b in np.lexsort((ids, -scores)) if b != a][:7]
        want += [(ids[a], rank, ids[b], scores[b]) for rank, b in enumerate(order, 1)]
    got = threshold_topk.top_k(table, F.col("vec_id") % 20 == 0, k=7, factor=100, slices=slices)
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_top_k_of_few_vectors(spark):
    table = spark.createDataFrame([(1, [1.0]), (2, [-1.0]), (3, [0.0])], "vec_id long, embedding array<float>")
    got = threshold_topk.top_k(table, F.col("vec_id") < 3, factor=1).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in got] == [(1, 1, 3, 0), (1, 2, 2, -1), (2, 1, 3, 0), (2, 2, 1, -1)]
    assert threshold_topk.top_k(table.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("sizes", [(128, 8192), (4, 60)])
def test_hard_negatives_equal_brute_force(embeddings, monkeypatch, sizes):
    for name, size in zip(("PAGE", "TREE_VECTORS"), sizes):
        monkeypatch.setattr(rtree, name, size)
    rows, table = embeddings
    ids, vecs, kinds = _vectors([r for r in rows if r[2] is not None], 100)
    kinds, want = np.array(kinds), []
    for a in np.flatnonzero(ids % 20 == 0):
        scores = vecs @ vecs[a]
        order = np.lexsort((ids, -scores))
        for p in [b for b in order if b != a and kinds[b] == kinds[a]][:3]:
            hard = [b for b in order if kinds[b] != kinds[a] and 30 * scores[p] <= 100 * scores[b] <= 90 * scores[p]][:4]
            want += [(ids[a], ids[p], rank, ids[b], scores[p], scores[b]) for rank, b in enumerate(hard, 1)]
    got = rtree.hard_negatives(table, F.col("vec_id") % 20 == 0, F.col("label"), positives=3, k=4, factor=100)
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert rtree.hard_negatives(table.limit(0), F.lit(True), F.col("label")).count() == 0


@pytest.mark.parametrize("sent", [16, 2])
@pytest.mark.parametrize("on", [(), ("slice",)])
def test_blocks_meet_without_gathering_copies(spark, monkeypatch, sent, on):
    monkeypatch.setattr(vectors, "SENT_BLOCKS", sent)
    data = spark.range(80).selectExpr("id div 2 AS block", "id % 2 AS slice", "id AS a")
    queries = spark.range(6).selectExpr("id div 2 AS query_block", "id % 2 AS slice", "id AS b")
    if not on:
        data, queries = data.where("slice = 0").drop("slice"), queries.where("slice = 0").drop("slice")
    met = vectors.meet(data, queries, 40, 3, on)
    rows = {(r.block, r.query_block, r.a, r.b) for r in met.collect()}
    assert len(rows) == met.count() == 40 * 3 * (2 if on else 1)
    assert all(a // 2 == block and b // 2 == query and a % 2 == b % 2 for block, query, a, b in rows)
    # What is sent to all tasks must not hold a copy for every block of data.
    plan = met._jdf.queryExecution().optimizedPlan().toString()
    assert ("Generate" in plan) == (sent == 2) and ("strategy=merge" in plan) == (sent == 2) and ("strategy=broadcast" in plan) == (sent == 16)


def test_products_beyond_exact_doubles_stay_exact():
    big = np.array([[2**31 - 1, 1], [2**31 - 3, -1]])
    assert vectors.inner(big, big)[0, 1] == (2**31 - 1) * (2**31 - 3) - 1


@pytest.mark.parametrize("same", [True, False])
def test_trees_of_several_levels_find_the_best(monkeypatch, same):
    monkeypatch.setattr(rtree, "PAGE", 4)
    monkeypatch.setattr(rtree, "FANOUT", 3)
    rng = np.random.default_rng(8)
    vecs, kinds, ids = rng.integers(-9, 10, (300, 3)), rng.integers(0, 4, 300), rng.permutation(300)
    order = rtree._tiled(vecs, np.arange(300), np.arange(3))
    assert sorted(order) == list(range(300)) and len(rtree._levels(vecs)) > 3
    vecs, kinds, ids = vecs[order], kinds[order], ids[order]
    windows = [(np.array([-(2**62), 5]), np.array([2**62, 40]))] * 20
    got = {(a, w): (i.tolist(), s.tolist()) for a, w, i, s in rtree._search((ids[:20], vecs[:20]), kinds[:20], windows, ids, kinds, vecs, 6, same)}
    for a in range(20):
        scores = vecs @ vecs[a]
        for w, (low, high) in enumerate(zip(*windows[a])):
            fits = [b for b in np.lexsort((ids, -scores)) if b != a and (kinds[b] == kinds[a]) == same and low <= scores[b] <= high][:6]
            assert got.get((ids[a], w), ([], [])) == (ids[fits].tolist(), scores[fits].tolist())
