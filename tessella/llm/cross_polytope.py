"""Approximate nearest neighbours with cross-polytope hashing.

A table rotates unit vectors pseudo-randomly (three rounds of sign flips and a fast
Hadamard transform) and hashes each to its nearest signed axis. A query probes the
axes nearest to it in every table, and all vectors found there are ranked by their exact
inner product in double precision. As long vectors have large inner products at wider
angles too, buckets are split by length and probed by closeness times length. A query that
finds too few vectors is ranked against all.

Vectors and queries are packed into blocks of bounded size, and each pair of blocks is
one unit of work, so no bucket, however full, ends in one task. Vectors are hashed once,
before their blocks meet any queries. Equal vectors and ties need no special case.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessella.llm.vectors import meet, rows_of

BLOCK_VECTORS = 4096
BLOCK_QUERIES = 2048
TURNS = 3
# Lengths in one band differ by less than the fourth root of 2; the last band holds all shorter vectors.
BANDS = 32


def _rotate(vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Sign flips and a fast Hadamard transform, once for each row of ``signs``."""
    for flip in signs:
        vectors, width = vectors * flip, 1
        while width < vectors.shape[1]:
            pairs = vectors.reshape(len(vectors), -1, 2, width)
            a, b = pairs[:, :, 0], pairs[:, :, 1]
            vectors, width = np.stack([a + b, a - b], axis=2).reshape(len(vectors), -1), 2 * width
    return vectors


def _axes(vectors: np.ndarray, table: int, seed: int) -> np.ndarray:
    """How close each rotated unit vector is to every signed axis of a table."""
    size = 1 << max(0, (vectors.shape[1] - 1).bit_length())
    padded = np.zeros((len(vectors), size))
    padded[:, : vectors.shape[1]] = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    signs = np.random.default_rng([seed, table]).choice([-1.0, 1.0], (TURNS, size))
    rotated = _rotate(padded, signs)
    return np.concatenate([rotated, -rotated], axis=1)


def _search(
    ids: np.ndarray, vectors: np.ndarray, axes: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int, probes: int, seed: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The best ``k`` candidates of one block for each query: query ids, vector ids, scores.

    ``axes`` has the axis nearest to each vector, one row per table.
    """
    scores = np.full((len(queries), len(vectors)), -np.inf)
    lengths = np.linalg.norm(vectors, axis=1)
    # Counted from the longest, so that rounding does not part equal lengths.
    steps = np.minimum(4 * np.log2(lengths.max() / lengths), BANDS - 1).astype(int)
    bands, band = np.unique(steps, return_inverse=True)
    for table, axis in enumerate(axes):
        closeness = _axes(queries, table, seed)
        nearest_axes = np.argpartition(-closeness, min(probes, closeness.shape[1]) - 1, axis=1)[:, :probes]
        # As many vectors as the nearest axes hold are taken, from the most promising buckets on.
        enough = np.bincount(axis, minlength=closeness.shape[1])[nearest_axes].sum(axis=1)
        bucket = axis * len(bands) + band
        held = np.bincount(bucket, minlength=closeness.shape[1] * len(bands))
        promise = (closeness[:, :, None] * 2.0 ** (-bands / 4)).reshape(len(queries), -1)
        ranked = np.argsort(-promise, axis=1)
        before = np.cumsum(held[ranked], axis=1) - held[ranked]
        wanted = np.zeros(promise.shape, bool)
        np.put_along_axis(wanted, ranked, before < enough[:, None], axis=1)
        order = np.argsort(bucket, kind="stable")
        for here in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
            asking = np.flatnonzero(wanted[:, bucket[here[0]]])
            scores[np.ix_(asking, here)] = queries[asking] @ vectors[here].T
    itself = query_ids[:, None] == ids
    scores[itself] = -np.inf
    few = np.flatnonzero((scores > -np.inf).sum(axis=1) < k)
    scores[few] = np.where(itself[few], -np.inf, queries[few] @ vectors.T)
    out = []
    for query, row in enumerate(scores):
        found = np.flatnonzero(row > -np.inf)
        if len(found) > k:
            # Sums in another order differ in the last digits, so ties at the edge all stay until the exact ranking.
            edge = np.partition(row[found], len(found) - k)[len(found) - k]
            found = found[row[found] >= edge - 1e-9 * max(1.0, abs(edge))]
        exact = (vectors[found] * queries[query]).sum(axis=1)
        best = np.lexsort((ids[found], -exact))[:k]
        out.append((np.full(len(best), query_ids[query]), ids[found[best]], exact[best]))
    return tuple(map(np.concatenate, zip(*out)))


def _packed(vectors: DataFrame, per_block: int, block: str, ids: str, values: str) -> tuple[DataFrame, int]:
    """Rows of about ``per_block`` vectors under the given column names, and their number."""
    # Ids are spread by hash, so blocks have near equal sizes whatever the ids are.
    blocks = max(1, -(-vectors.count() // per_block))
    at = F.pmod(F.xxhash64("id", "vector"), F.lit(blocks)).cast("int")
    rows = vectors.groupBy(at.alias(block)).agg(F.collect_list(F.struct("id", "vector")).alias("_rows"))
    return rows.select(block, F.col("_rows.id").alias(ids), F.flatten("_rows.vector").alias(values)), blocks


def _hashed(blocks: DataFrame, tables: int, seed: int) -> DataFrame:
    """Blocks of vectors with ``axes``: the axis nearest to each vector, table after table."""

    def run(batches):
        for batch in batches:
            for at in range(batch.num_rows):
                _, vectors = rows_of(batch, at, "ids", "values")
                axes = np.concatenate([_axes(vectors.astype(float), table, seed).argmax(axis=1) for table in range(tables)])
                row = batch.slice(at, 1)
                yield pa.RecordBatch.from_arrays([*row.columns, pa.array([axes.astype(np.int32)])], [*row.schema.names, "axes"])

    return blocks.mapInArrow(run, T.StructType([*blocks.schema.fields, T.StructField("axes", T.ArrayType(T.IntegerType()))]))


def nearest(
    table: DataFrame,
    is_query: Column,
    k: int = 20,
    tables: int = 8,
    probes: int = 12,
    seed: int = 11,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest rows found for each query row.

    Nearest is the largest inner product, ties go to the smaller id, ranks start at 1, and a
    query's own id is no candidate. Null or zero vectors, those with null, NaN or infinite
    components and rows without an id take no part. All vectors must have
    one length. Rows repeated under one id count once.
    """
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col(id_col).isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists(vector, lambda x: x != 0)
    # Single precision is moved as such; scores are computed in double precision.
    single = table.select(vector_col).schema[0].dataType == T.ArrayType(T.FloatType())
    kept = F.col(vector_col) if single else vector
    chosen = table.where(usable).select(F.col(id_col).cast("bigint").alias("id"), kept.alias("vector"), is_query.alias("_query"))
    chosen = chosen.dropDuplicates(["id"])
    data, n_data = _packed(chosen.select("id", "vector"), BLOCK_VECTORS, "block", "ids", "values")
    asked, n_asked = _packed(chosen.where("_query").select("id", "vector"), BLOCK_QUERIES, "query_block", "query_ids", "query_values")

    def run(batches):
        for batch in batches:
            for at in range(batch.num_rows):
                (ids, vectors), (query_ids, queries) = rows_of(batch, at, "ids", "values"), rows_of(batch, at, "query_ids", "query_values")
                axes = batch["axes"][at].values.to_numpy().reshape(tables, -1)
                found = _search(ids, vectors.astype(float), axes, query_ids, queries.astype(float), k, probes, seed)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["query_id", "vec_id", "score"])

    pairs = meet(_hashed(data, tables, seed), asked, n_data, n_asked)
    found = pairs.mapInArrow(run, "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
