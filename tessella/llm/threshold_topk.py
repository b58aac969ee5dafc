"""Exact top-k search by inner product in three phases with one uniform threshold.

Vectors are cut into slices of their components, and a vector's score is the sum of its
partial scores in all slices. Each slice is searched on its own:

1. Every slice gives a short list of its best partial scores. The vectors on them are scored in full, and
   the k-th best is a *cutoff* that the true k-th best reaches at least.
2. The cutoff goes to all slices. Of m slices, one must hold a partial score of at least cutoff / m if the sum
   is to reach the cutoff, so every slice gives all entries from there on, and no other vector can be among the k best.
3. What these vectors score in the other slices is looked up, and the sums are ranked.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessella.llm.vectors import inner, meet, rows_of, whole_vectors, without_late_copies
from tessella.operators.top import top_per_key
from tessella.session import fresh_folder
from tessella.sources.sinks import stage

SLICES = 2
BLOCK_VECTORS = 4096
BLOCK_QUERIES = 512
# The first lists are this many times longer than the result, which brings the cutoff close to the true one.
# Blocks hold random vectors, so each gives about its share of twice that; any k vectors make a safe cutoff.
DEPTH = 10
NO_CUTOFF = -(2**62)

PARTS = "query_id bigint, id bigint, slice int, block int, query_block int, part bigint"


def _sliced(vectors: DataFrame, blocks: int, slices: int, names: tuple[str, str, str]) -> DataFrame:
    """``(slice, block, ids, values)`` under the given names: the vectors of a block, ids ascending, cut to one slice."""
    block, ids, values = names
    width = F.ceil(F.size("vector") / slices).cast("int")
    cut = F.array(*[F.slice("vector", s * width + 1, width) for s in range(slices)])
    parts = vectors.select("id", "block", F.posexplode(cut).alias("slice", "part"))
    packed = parts.groupBy("slice", F.col("block").alias(block)).agg(F.array_sort(F.collect_list(F.struct("id", "part"))).alias("_rows"))
    return packed.select("slice", block, F.col("_rows.id").alias(ids), F.flatten("_rows.part").alias(values))


def _emit(batch, at: int, query_ids, ids, parts) -> pa.RecordBatch:
    same = [pa.array(np.full(len(ids), batch[c][at].as_py(), np.int32)) for c in ("slice", "block", "query_block")]
    return pa.RecordBatch.from_arrays([pa.array(query_ids), pa.array(ids), *same, pa.array(parts)], [x.split()[0] for x in PARTS.split(", ")])


def _entries(batches, depth: int | None):
    """Partial scores of each pair of blocks: the ``depth`` best of every query, or all from the query's threshold on."""
    for batch in batches:
        for at in range(batch.num_rows):
            (ids, values), (query_ids, queries) = rows_of(batch, at, "ids", "values"), rows_of(batch, at, "query_ids", "query_values")
            scores = inner(queries, values)
            if depth is None:
                wanted = scores >= batch["least"][at].values.to_numpy()[:, None]
            else:
                edge = np.partition(scores, max(0, len(ids) - depth - 1), axis=1)[:, max(0, len(ids) - depth - 1)]
                wanted = scores >= edge[:, None]
            wanted &= query_ids[:, None] != ids
            q, v = np.nonzero(wanted)
            yield _emit(batch, at, query_ids[q], ids[v], scores[q, v])


def _looked_up(batches):
    """Partial scores of the pairs that are asked for in each pair of blocks."""
    for batch in batches:
        for at in range(batch.num_rows):
            (ids, values), (query_ids, queries) = rows_of(batch, at, "ids", "values"), rows_of(batch, at, "query_ids", "query_values")
            asked, of = (batch[c][at].values.to_numpy() for c in ("asked_queries", "asked_ids"))
            parts = (queries[np.searchsorted(query_ids, asked)] * values[np.searchsorted(ids, of)]).sum(axis=1)
            yield _emit(batch, at, asked, of, parts)


def _totals(entries: DataFrame, cells: DataFrame, slices: int) -> DataFrame:
    """``(query_id, id, score)`` of all pairs in ``entries``, with the slices that are missing there looked up."""
    seen = entries.groupBy("query_id", "id", "block", "query_block").agg(F.collect_set("slice").alias("slices"), F.sum("part").alias("part"))
    seen = stage(seen, fresh_folder(entries.sparkSession, "partial-scores"))
    every = F.array(*[F.lit(s) for s in range(slices)])
    missing = seen.select("query_id", "id", "block", "query_block", F.explode(F.array_except(every, "slices")).alias("slice"))
    # At most as many pairs as two blocks have.
    asked = missing.groupBy("slice", "block", "query_block").agg(F.collect_list(F.struct("query_id", "id")).alias("_pairs"))
    asked = asked.select("slice", "block", "query_block", F.col("_pairs.query_id").alias("asked_queries"), F.col("_pairs.id").alias("asked_ids"))
    more = cells.join(asked, ["slice", "block", "query_block"]).mapInArrow(_looked_up, PARTS)
    return seen.select("query_id", "id", "part").unionByName(more.select("query_id", "id", "part")).groupBy("query_id", "id").agg(F.sum("part").alias("score"))


def top_k(
    table: DataFrame, is_query: Column, k: int = 10, factor: float = 1024, slices: int = SLICES,
    id_col: str = "vec_id", vector_col: str = "embedding",
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` other rows with the highest inner product for each query row.

    Components are multiplied by ``factor`` and rounded down, so scores are whole numbers and exact. Equal
    scores rank by ascending id. :func:`tessella.llm.vectors.whole_vectors` says which rows take part. The entries
    that the second phase moves grow like the square root of the number of vectors, not in proportion.
    """
    spark = table.sparkSession
    vectors = stage(whole_vectors(table, factor, id_col, vector_col, asks=F.coalesce(is_query, F.lit(False))), fresh_folder(spark, "whole-vectors"))
    ranked = stage(without_late_copies(vectors, k + 1), fresh_folder(spark, "ranked-vectors"))
    n, n_asking = ranked.count(), vectors.where("asks").count()
    blocks, query_blocks = max(1, -(-n // BLOCK_VECTORS)), max(1, -(-n_asking // BLOCK_QUERIES))

    def dealt(rows: DataFrame, into: int) -> DataFrame:
        return rows.select("id", "vector", F.pmod(F.xxhash64("id"), F.lit(into)).cast("int").alias("block"))

    data = stage(_sliced(dealt(ranked, blocks), blocks, slices, ("block", "ids", "values")), fresh_folder(spark, "slices"))
    asking = dealt(vectors.where("asks"), query_blocks)
    queries = stage(_sliced(asking, query_blocks, slices, ("query_block", "query_ids", "query_values")), fresh_folder(spark, "query-slices"))
    cells = meet(data, queries, blocks, query_blocks, ("slice",))

    share = 2 * DEPTH * k // blocks + 1
    lists = cells.mapInArrow(lambda batches: _entries(batches, share), PARTS)
    lists = top_per_key(lists, ["query_id", "slice"], [F.desc("part"), "id"], DEPTH * k).drop("rank")
    firsts = top_per_key(_totals(lists, cells, slices), ["query_id"], [F.desc("score"), "id"], k)
    cutoffs = firsts.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("cutoff"))

    # The share of a slice, rounded down: a vector below it everywhere stays below the cutoff.
    least = F.coalesce(F.floor(F.col("cutoff") / slices), F.lit(NO_CUTOFF))
    thresholds = asking.select("id", "block").join(cutoffs, "id", "left").groupBy(F.col("block").alias("query_block")).agg(
        F.array_sort(F.collect_list(F.struct("id", least.alias("least")))).alias("_rows")
    )
    thresholds = stage(thresholds.select("query_block", F.col("_rows.least").alias("least")), fresh_folder(spark, "thresholds"))
    told = meet(data, queries.join(thresholds, "query_block"), blocks, query_blocks, ("slice",))
    entries = told.mapInArrow(lambda batches: _entries(batches, None), PARTS)
    best = top_per_key(_totals(entries, cells, slices), ["query_id"], [F.desc("score"), "id"], k)
    return best.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
