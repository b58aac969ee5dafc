"""Token ids in compressed files, coded with a range asymmetric numeral system.

A file holds segments of whole documents in ascending id order. Each segment has one
static frequency table, shared by its blocks, and each block is coded on its own by
many interleaved coders, so blocks decode in parallel and NumPy works on all coders
at once. A checkpoint per block gives its first token, its place in the payload and
a checksum of its bytes; reading may start at any of them.

The files are Parquet with one segment per row, written and committed by Spark:
``doc_ids`` and ``lengths`` (token counts), ``symbols`` and ``frequencies`` (the
table, with a total of 2^20), ``checkpoints`` and ``payload``. A block is the final
states of its coders (64-bit) followed by the 32-bit words that they shifted out, in
the order in which a decoder takes them back.
"""

from __future__ import annotations

import os
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessella.llm.text import ChunkCache, id_and_text

TABLE_BITS = 20
CODERS = 1024
BLOCK_TOKENS = 1 << 18
SEGMENT_TOKENS = 1 << 20
# Chunks of text that the tokenizer gets as one string.
CHUNKS_AT_ONCE = 2000
# Few enough for their chunks to stay in a core's own memory cache.
DOCUMENTS_AT_ONCE = 64
# Remembered chunks; bounds a worker's memory to about 200 MB.
MAX_CHUNKS = 800_000
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)

FILE_SCHEMA = (
    "part int, segment int, doc_ids array<bigint>, lengths array<bigint>, symbols array<int>, frequencies array<int>, "
    "checkpoints array<struct<token: bigint, byte: bigint, crc32: bigint>>, payload binary"
)


def frequency_table(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct tokens and their frequencies, scaled to a total of 2^20 with none at zero.

    Ids are those of a vocabulary: memory grows with the largest.
    """
    counts = np.bincount(tokens)
    symbols = np.flatnonzero(counts)
    counts = counts[symbols]
    total = 1 << TABLE_BITS
    if len(symbols) > total:
        raise ValueError("more distinct tokens than places in the table")
    scaled = 1 + counts * (total - len(symbols)) // max(1, counts.sum())
    if len(symbols):
        scaled[counts.argmax()] += total - scaled.sum()
    return symbols, scaled


def encode_block(places: np.ndarray, frequencies: np.ndarray) -> bytes:
    """Code the table places of a block's tokens; coder ``k`` takes every 1024th from ``k`` on."""
    starts = (np.cumsum(frequencies) - frequencies).astype("u8")
    frequencies = frequencies.astype("u8")
    states, words = np.full(CODERS, _LOW, "u8"), []
    for first in range((len(places) - 1) // CODERS * CODERS, -1, -CODERS):
        now = places[first : first + CODERS]
        state, f = states[: len(now)], frequencies[now]
        full = state >= f << np.uint64(63 - TABLE_BITS)
        words.append((state[full] & np.uint64(0xFFFFFFFF)).astype("<u4"))
        state = np.where(full, state >> _WORD, state)
        quotient = state // f
        states[: len(now)] = (quotient << np.uint64(TABLE_BITS)) + (state - quotient * f) + starts[now]
    return states.astype("<u8").tobytes() + b"".join(w.tobytes() for w in reversed(words))


def decode_block(block: bytes, n_tokens: int, frequencies: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The table places of a block's tokens; ``places`` maps each of the 2^20 slots to its place."""
    starts = (np.cumsum(frequencies) - frequencies).astype("u8")
    frequencies = frequencies.astype("u8")
    states = np.frombuffer(block, "<u8", CODERS).copy()
    words, at = np.frombuffer(block, "<u4", offset=8 * CODERS).astype("u8"), 0
    out = np.empty(n_tokens, "i8")
    for first in range(0, n_tokens, CODERS):
        state = states[: min(CODERS, n_tokens - first)]
        slot = state & np.uint64((1 << TABLE_BITS) - 1)
        now = places[slot]
        out[first : first + len(now)] = now
        state = frequencies[now] * (state >> np.uint64(TABLE_BITS)) + slot - starts[now]
        low = np.flatnonzero(state < _LOW)
        state[low] = state[low] << _WORD | words[at : at + len(low)]
        at += len(low)
        states[: len(state)] = state
    return out


def encode_segment(tokens: np.ndarray) -> dict:
    """The table, checkpoints and payload of a segment."""
    symbols, frequencies = frequency_table(tokens)
    place = np.zeros(symbols.max(initial=0) + 1, "i8")
    place[symbols] = np.arange(len(symbols))
    places = place[tokens]
    payload, checkpoints = b"", []
    for first in range(0, len(tokens), BLOCK_TOKENS):
        block = encode_block(places[first : first + BLOCK_TOKENS], frequencies)
        checkpoints.append({"token": first, "byte": len(payload), "crc32": zlib.crc32(block)})
        payload += block
    return {"symbols": symbols, "frequencies": frequencies, "checkpoints": checkpoints, "payload": payload}


def decode_segment(segment: dict, first: int = 0, last: int | None = None) -> np.ndarray:
    """The tokens ``first`` to ``last`` of a segment, reading only the blocks that hold them.

    A block whose checksum does not match raises an error.
    """
    n_tokens, points = int(sum(segment["lengths"])), segment["checkpoints"]
    last = n_tokens if last is None else min(last, n_tokens)
    symbols, frequencies = (np.array(segment[c], "i8") for c in ("symbols", "frequencies"))
    places = np.repeat(np.arange(len(symbols)), frequencies)
    ends = [*(p["token"] for p in points[1:]), n_tokens]
    bounds = [*(p["byte"] for p in points[1:]), len(segment["payload"])]
    out, start = [np.empty(0, "i8")], 0
    for point, end, bound in zip(points, ends, bounds):
        if end <= first or point["token"] >= last:
            continue
        block = segment["payload"][point["byte"] : bound]
        if zlib.crc32(block) != point["crc32"]:
            raise ValueError("a block of token ids is damaged")
        start = start if len(out) > 1 else point["token"]
        out.append(symbols[decode_block(block, end - point["token"], frequencies, places)])
    return np.concatenate(out)[first - start : last - start].astype("<u4")


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> ChunkCache:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # tasks are parallel already
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
    # In a byte-level vocabulary, one character stands for one byte.
    vocabulary = tokenizer.get_vocab()
    width = np.zeros(max(vocabulary.values()) + 1, "i8")
    width[list(vocabulary.values())] = [len(token) for token in vocabulary]

    def encode(chunks: set[str]) -> dict[str, bytes]:
        # A chunk that starts with white space and ends in a word keeps its ids among others of
        # its kind, so the library gets many at once, and their byte lengths tell them apart.
        joined = [c for c in chunks if c[0].isspace() and not c[-1].isspace()]
        single = list(chunks.difference(joined))
        groups = [joined[at : at + CHUNKS_AT_ONCE] for at in range(0, len(joined), CHUNKS_AT_ONCE)]
        found = tokenizer.encode_batch_fast([*map("".join, groups), *single], add_special_tokens=False)
        coded = {chunk: np.array(e.ids, "<u4").tobytes() for chunk, e in zip(single, found[len(groups) :])}
        for group, e in zip(groups, found):
            ids = np.array(e.ids, "<u4")
            ends = np.searchsorted(np.cumsum(width[ids]), np.cumsum([len(c.encode()) for c in group])) + 1
            ends, ids = (4 * ends).tolist(), ids.tobytes()
            coded |= {c: ids[a:b] for c, a, b in zip(group, [0, *ends], ends)}
        return coded

    return ChunkCache(encode, MAX_CHUNKS)


def write_tokens(docs: DataFrame, path: str, definition: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Tokenise every whole text, append ``end_id`` to each, and write segment files to ``path``.

    ``definition`` is the JSON of a byte-level BPE tokenizer. Documents are
    range-partitioned by id and sorted, so parts, segments and documents ascend. Null
    texts count as empty, null ids come first, repeated rows are kept. Fails if ``path`` exists.
    """

    def run(batches):
        cache, part, segment = _tokenizer(definition), None, 0
        ids, tokens, size = [], [], 0

        def packed():
            row = encode_segment(np.frombuffer(b"".join(tokens), "<u4"))
            row |= {"part": part, "segment": segment, "doc_ids": ids, "lengths": [len(t) // 4 for t in tokens]}
            return pa.RecordBatch.from_pylist([row], schema=_ARROW)

        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            part = batch["part"][0].as_py() if batch.num_rows else part
            for at in range(0, batch.num_rows, DOCUMENTS_AT_ONCE):
                some = batch.slice(at, DOCUMENTS_AT_ONCE)
                for doc_id, coded in zip(some["doc_id"].to_pylist(), cache.encode(some["text"].to_pylist())):
                    ids.append(doc_id)
                    tokens.append(coded + end)
                    size += len(tokens[-1]) // 4
                    if size >= SEGMENT_TOKENS:
                        yield packed()
                        ids, tokens, size, segment = [], [], 0, segment + 1
        if ids:
            yield packed()

    rows = id_and_text(docs, id_col, text_col)
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").withColumn("part", F.spark_partition_id())
    ordered.mapInArrow(run, FILE_SCHEMA).write.mode("errorifexists").parquet(path)


_ARROW = pa.schema([
    ("part", pa.int32()), ("segment", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
    ("symbols", pa.list_(pa.int32())), ("frequencies", pa.list_(pa.int32())),
    ("checkpoints", pa.list_(pa.struct([("token", pa.int64()), ("byte", pa.int64()), ("crc32", pa.int64())]))),
    ("payload", pa.binary()),
])


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` for every document of the files at ``path``.

    ``ids`` are little-endian unsigned 32-bit integers; ``start`` counts the tokens of
    all documents before it. Segments are decoded in parallel; the starts come
    from the token counts, of which one total per part passes through a single task.
    """
    segments = spark.read.schema(FILE_SCHEMA).parquet(path)
    size = F.aggregate("lengths", F.lit(0).cast("bigint"), lambda total, n: total + n)
    before = (Window.unboundedPreceding, -1)
    sizes = segments.select("part", "segment", size.alias("size"))
    parts = sizes.groupBy("part").agg(F.sum("size").alias("size")).select(
        "part", F.coalesce(F.sum("size").over(Window.orderBy("part").rowsBetween(*before)), F.lit(0)).alias("part_start")
    )
    within = F.sum("size").over(Window.partitionBy("part").orderBy("segment").rowsBetween(*before))
    starts = sizes.withColumn("within", F.coalesce(within, F.lit(0))).join(parts, "part")
    starts = starts.select("part", "segment", (F.col("part_start") + F.col("within")).alias("segment_start"))
    # Segments meet their starts while they are still compressed.
    placed = segments.join(starts, ["part", "segment"]).select(*segments.columns, "segment_start")

    def run(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                segment = batch.slice(row, 1).to_pylist()[0]
                tokens, ends = decode_segment(segment), np.cumsum(segment["lengths"])
                begins = ends - segment["lengths"]
                yield pa.RecordBatch.from_arrays([
                    pa.array(segment["doc_ids"], pa.int64()), pa.array(begins + segment["segment_start"], pa.int64()),
                    pa.array(segment["lengths"], pa.int64()),
                    pa.array([tokens[a:b].tobytes() for a, b in zip(begins, ends)], pa.binary()),
                ], ["doc_id", "start", "n_tokens", "ids"])

    return placed.mapInArrow(run, "doc_id bigint, start bigint, n_tokens bigint, ids binary")
