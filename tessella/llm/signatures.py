"""Ranked lexical search with bit-sliced Bloom signatures.

The index holds documents in groups of similar size. In a group, every document has a Bloom filter of
its terms, and the filters are stored crosswise: one bitmap over the documents for each bit. The bitmaps of a term's
bits, intersected, mark all documents that may hold it. A term that occurs 2, 4 or 8 times is entered again for each,
so the marks also bound how often it occurs. Sums of the marks, weighted by the query's terms, bound every document's score
from above. Documents are then scored exactly from the best bound down, until no bound reaches the k-th best score.

Term counts are kept beside the signatures, so texts are read once and never moved.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessella.operators.top import top_per_key
from tessella.session import fresh_folder
from tessella.sources.sinks import stage

# Letters, digits and all bytes beyond ASCII make terms; A-Z become lower case, other bytes part terms.
_FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).replace(bytes(range(65, 91)), bytes(range(97, 123)))
# A term is entered again where it occurs this often.
LEVELS = (1, 2, 4, 8)
HASHES = 3
BITS_PER_ENTRY = 8
# Bits of all documents in one group, before they are packed.
GROUP_BITS = 1 << 26
# Index rows, of several megabytes each, are written out and read together up to this size.
ROW_GROUP_BYTES = 16 << 20
# Terms of the queries that are searched for in one pass.
PASS_TERMS = 200_000
# The score of a term is its weight times 10^9 f / (1000 f + 12 m), which stays below this however often it occurs.
TERM_LIMIT = 1_000_000

INDEX_SCHEMA = (
    "ids array<bigint>, named array<boolean>, lengths array<bigint>, bits int, signature binary, "
    "terms array<binary>, documents array<bigint>, starts array<bigint>, numbers array<int>, counts array<int>"
)


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a text in UTF-8, in order."""
    return text.translate(_FOLD).split()


def _seeds(terms: list[bytes]) -> np.ndarray:
    return np.array([xxhash.xxh3_64_intdigest(t) for t in terms], np.uint64).reshape(-1, 1)


def _places(seeds: np.ndarray, bits: int) -> np.ndarray:
    """Places of each term's bits, by term, level and hash."""
    steps = np.arange(len(LEVELS) * HASHES, dtype=np.uint64)
    places = (seeds + steps * ((seeds >> np.uint64(32)) | np.uint64(1))) % np.uint64(bits)
    return places.astype(np.int64).reshape(len(seeds), len(LEVELS), HASHES)


def _group(docs: list[tuple], words: list[bytes], bits: int) -> dict:
    """The index row of documents ``(id, length, numbers, counts)``, whose numbers refer to ``words``."""
    sizes = [len(d[2]) for d in docs]
    used, numbers = np.unique(np.concatenate([d[2] for d in docs]), return_inverse=True)
    counts, terms = np.concatenate([d[3] for d in docs]), [words[k] for k in used]
    places, owner = _places(_seeds(terms), bits), np.repeat(np.arange(len(docs)), sizes)
    marks = np.zeros((bits, len(docs)), bool)
    for level, least in enumerate(LEVELS):
        often = counts >= least
        for h in range(HASHES):
            marks[places[numbers[often], level, h], owner[often]] = True
    return {
        "ids": [d[0] or 0 for d in docs], "named": [d[0] is not None for d in docs], "lengths": [d[1] for d in docs], "bits": bits,
        "signature": np.packbits(marks, axis=1).tobytes(), "terms": terms, "documents": np.bincount(numbers, minlength=len(terms)),
        "starts": np.cumsum([0, *sizes]), "numbers": numbers.astype(np.int32), "counts": counts,
    }


class _Numbers(dict):
    """Numbers terms in the order in which they are first asked for."""

    def __missing__(self, term: bytes) -> int:
        number = self[term] = len(self)
        return number


def _index_batches(batches):
    """Index rows of each batch, its documents grouped by the number of their entries."""
    schema = None
    for batch in batches:
        words, groups = _Numbers(), {}
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            count = Counter(terms_of(text.as_py()))
            numbers = np.fromiter(map(words.__getitem__, count), np.int64, len(count))
            counts = np.fromiter(count.values(), np.int32, len(count))
            entries = sum(int((counts >= least).sum()) for least in LEVELS)
            if entries:
                groups.setdefault(entries.bit_length(), []).append((doc_id.as_py(), int(counts.sum()), numbers, counts))
        known = list(words)
        for size, docs in groups.items():
            bits = BITS_PER_ENTRY << size
            step = max(1, GROUP_BITS // bits)
            for at in range(0, len(docs), step):
                row = _group(docs[at : at + step], known, bits)
                schema = schema or pa.schema([
                    ("ids", pa.list_(pa.int64())), ("named", pa.list_(pa.bool_())), ("lengths", pa.list_(pa.int64())), ("bits", pa.int32()),
                    ("signature", pa.binary()), ("terms", pa.list_(pa.binary())), ("documents", pa.list_(pa.int64())),
                    ("starts", pa.list_(pa.int64())), ("numbers", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32())),
                ])
                yield pa.RecordBatch.from_arrays([pa.array([row[f.name]], f.type) for f in schema], schema=schema)


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The search index over all whole texts, written to the shared folder. Documents without terms are left out."""
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text")
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), text)
    return stage(rows.mapInArrow(_index_batches, INDEX_SCHEMA), fresh_folder(docs.sparkSession, "search-index"), ROW_GROUP_BYTES)


def _best(group: dict, queries: list[tuple], k: int, n_docs: int, n_terms: int):
    """``(query id, document ids, scores)`` of each query's ``k`` best documents of one group."""
    ids, lengths, starts, numbers, counts = (group[c] for c in ("ids", "lengths", "starts", "numbers", "counts"))
    bits = group["bits"]
    slices = np.frombuffer(group["signature"], np.uint8).reshape(bits, -1)
    known = {t: k for k, t in enumerate(group["terms"])}
    norm = 12 * (75 + 25 * lengths * n_docs // n_terms)

    def impact(times, norm):
        return 1_000_000_000 * times // (1000 * times + norm)

    # The most that a term can add at each level, as steps from the level below.
    most = np.stack([impact(2 * least - 1, norm) for least in LEVELS[:-1]] + [np.full(len(ids), TERM_LIMIT)])
    steps = np.diff(most, axis=0, prepend=0).astype(float)
    scores_of = impact(counts.astype(np.int64), np.repeat(norm, np.diff(starts)))
    for query, terms, seeds, weights in queries:
        marked = np.unpackbits(np.bitwise_and.reduce(slices[_places(seeds, bits)], axis=2), axis=2, count=len(ids))
        held = weights.astype(float) @ marked.reshape(len(terms), -1).astype(float)
        bound = (steps * held.reshape(steps.shape)).sum(axis=0)
        order = np.argsort(-np.where(group["named"], bound, 0.0), kind="stable")
        own = [(known[t], w) for t, w in zip(terms, weights.tolist()) if t in known]
        if not own:
            continue
        weight_of = np.zeros(len(known), np.int64)
        weight_of[[n for n, _ in own]] = [w for _, w in own]
        found, scores, least = [], [], 1
        for at in range(0, len(order), 2 * k):
            next_docs = order[at : at + 2 * k]
            next_docs = next_docs[bound[next_docs] >= least]
            next_docs = next_docs[group["named"][next_docs]]
            if not len(next_docs):
                break
            for d in next_docs.tolist():
                span = slice(starts[d], starts[d + 1])
                found.append(d)
                scores.append(int(weight_of[numbers[span]] @ scores_of[span]))
            if len(scores) >= k:
                least = max(1, sorted(scores, reverse=True)[k - 1])
        scores, found = np.array(scores, np.int64), ids[np.array(found, np.int64)]
        first = np.lexsort((found, -scores))[:k]
        first = first[scores[first] > 0]
        yield query, found[first], scores[first]


def _queries(items: DataFrame, index: DataFrame, n_docs: int, id_col: str, text_col: str) -> DataFrame:
    """``(item_id, terms, weights)``: each query's terms that occur in the documents, weighted by rarity and repeats."""

    def listed(batches):
        for batch in batches:
            rows = [(i, t, n) for i, text in zip(batch["item_id"].to_pylist(), batch["text"].to_pylist()) for t, n in Counter(terms_of(text)).items()]
            columns = [pa.array(c, kind) for c, kind in zip(zip(*rows) if rows else ([],) * 3, (pa.int64(), pa.binary(), pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["item_id", "term", "times"])

    texts = items.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).cast("bigint").alias("item_id")).agg(
        F.coalesce(F.min(text_col), F.lit("")).cast("binary").alias("text")
    )
    asked = stage(texts.mapInArrow(listed, "item_id bigint, term binary, times bigint"), fresh_folder(items.sparkSession, "query-terms"))
    held = index.select(F.explode(F.arrays_zip("terms", "documents")).alias("t")).select(F.col("t.terms").alias("term"), "t.documents")
    held = held.join(asked.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.sum("documents").alias("df"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * n_docs + 2) / (2 * F.col("df") + 1))) * F.col("times")
    pairs = asked.join(held, "term").groupBy("item_id").agg(F.collect_list(F.struct("term", weight.alias("weight"))).alias("t"))
    return pairs.select("item_id", F.col("t.term").alias("terms"), F.col("t.weight").alias("weights"))


def search(
    index: DataFrame, items: DataFrame, k: int = 20, id_col: str = "item_id", text_col: str = "text", pass_terms: int = PASS_TERMS
) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``k`` documents that score highest for each query text.

    Only scores above 0 count, and equal scores rank by ascending ``doc_id``. Queries reach the driver and the tasks in
    passes of about ``pass_terms`` terms, so their number is not limited. Documents without an id count in the statistics but are not
    found; those that share an id are found one by one. Queries without an id or terms find nothing; of several texts
    under one id the first in code-point order is searched for.
    """
    spark = index.sparkSession
    n_docs, n_terms = index.agg(F.sum(F.size("lengths")), F.sum(F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, b: a + b))).first()
    schema = "item_id bigint, doc_id bigint, score bigint"
    found = spark.createDataFrame([], schema)

    def one_pass(queries: list[tuple]) -> DataFrame:
        def run(batches):
            for batch in batches:
                for row in range(batch.num_rows):
                    group = {c: batch[c][row].values.to_numpy(zero_copy_only=False) for c in ("ids", "named", "lengths", "starts", "numbers", "counts")}
                    group |= {c: batch[c][row].as_py() for c in ("bits", "signature", "terms")}
                    for query, ids, scores in _best(group, queries, k, n_docs, n_terms):
                        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), query)), pa.array(ids), pa.array(scores)], ["item_id", "doc_id", "score"])

        return index.drop("documents").mapInArrow(run, schema)

    waiting, size = [], 0
    for item in _queries(items, index, n_docs or 0, id_col, text_col).toLocalIterator():
        terms = [bytes(t) for t in item.terms]
        waiting.append((item.item_id, terms, _seeds(terms), np.array(item.weights, np.int64)))
        size += len(item.terms)
        if size >= pass_terms:
            found, waiting, size = found.unionByName(one_pass(waiting)), [], 0
    if waiting:
        found = found.unionByName(one_pass(waiting))
    return top_per_key(found, ["item_id"], [F.desc("score"), "doc_id"], k).select("item_id", "rank", "doc_id", "score")
