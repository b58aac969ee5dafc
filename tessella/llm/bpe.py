"""Byte-level BPE encoding by dynamic programming over prefixes.

Every byte prefix of a piece has exactly one BPE encoding, so it is enough to
store the last token of each prefix: the token ``t`` that ends there and that
keeps its boundary to the last token of the prefix before it. Appending bytes
only adds entries, and following the entries back from the end gives the ids.
The result equals merging the lowest-ranked pair again and again.

A boundary between two neighbouring tokens holds when no merge would have
crossed it. The check walks back in time: it undoes whichever of the two tokens
was merged last and asks whether the tokens then adjacent would have merged
earlier.
"""

from __future__ import annotations

import base64
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessella.llm.text import ChunkCache, id_and_text

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Rows turned into one output batch; bounds the ids held at once.
ROWS_PER_BATCH = 1000
# Remembered answers on token pairs; bounds a worker's memory.
MAX_HELD = 1_000_000


class Vocabulary:
    """Tokens and ranks, with the two parts from which each token is merged."""

    def __init__(self, rank_file: bytes):
        pairs = (line.split() for line in rank_file.splitlines() if line.strip())
        self.rank = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.token = {rank: token for token, rank in self.rank.items()}
        self.head: dict[int, int] = {}
        self.tail: dict[int, int] = {}
        self.merged: dict[tuple[int, int], int] = {}
        self.formed = {rank: -1 for token, rank in self.rank.items() if len(token) == 1}
        for token, rank in sorted(self.rank.items(), key=lambda item: item[1]):
            if len(token) > 1:
                parts = self._last_merge(token)
                self.head[rank], self.tail[rank] = parts
                self.merged[parts] = self.formed[rank] = rank
        self.by_end = self._lengths_by_end()
        self._held: dict[int, bool] = {}
        self.chunks = ChunkCache(self._encode_chunks)
        self._split = regex.compile(SPLIT_PATTERN)

    def _last_merge(self, token: bytes) -> tuple[int, int]:
        """The two ids whose merge completes ``token``."""
        parts = [token[k : k + 1] for k in range(len(token))]
        while len(parts) > 2:
            ranks = [self.rank.get(a + b) for a, b in zip(parts, parts[1:])]
            known = [r for r in ranks if r is not None]
            if not known:
                raise ValueError(f"merging never forms the token {token!r}")
            at = ranks.index(min(known))
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return self.rank[parts[0]], self.rank[parts[1]]

    def _lengths_by_end(self) -> dict[bytes, list[int]]:
        """For the last three (else two) bytes of a prefix, the lengths that tokens
        with this end have, longest first."""
        lengths: dict[bytes, set[int]] = {}
        for token in self.rank:
            for end in {token[-2:], token[-3:]} if len(token) > 1 else ():
                lengths.setdefault(end, set()).add(len(token))
        for end in lengths:
            if len(end) == 3 and end[1:] in self.rank:
                lengths[end].add(2)
        return {end: sorted(known, reverse=True) for end, known in lengths.items()}

    def boundary_holds(self, left: int, right: int) -> bool:
        """Whether BPE leaves ``left`` and ``right`` as neighbours; answers are remembered."""
        pair = left << 32 | right
        held = self._held.get(pair)
        if held is None:
            if len(self._held) >= MAX_HELD:
                self._held.clear()
            held = self._held[pair] = self._boundary(left, right)
        return held

    def _boundary(self, left: int, right: int) -> bool:
        limit = len(self.token) + 1
        while True:
            if self.merged.get((left, right), limit) < limit:
                return False
            left_at, right_at = self.formed[left], self.formed[right]
            if left_at > right_at:
                limit, left = left_at, self.tail[left]
            elif right_at >= 0:
                # Of equal merges the left one comes first, so an equal rank crosses too.
                limit, right = right_at + 1, self.head[right]
            else:
                return True

    def _encode_chunks(self, chunks: set[str]) -> dict[str, bytes]:
        split = {chunk: [piece.encode() for piece in self._split.findall(chunk)] for chunk in chunks}
        ids = self.encode_pieces({piece for pieces in split.values() for piece in pieces})
        return {chunk: b"".join([ids[piece] for piece in pieces]) for chunk, pieces in split.items()}

    def encode_pieces(self, pieces: set[bytes]) -> dict[bytes, bytes]:
        """The ids of pieces of the split pattern, each as little-endian 32-bit integers.

        Pieces are taken in byte order, so the prefix that a piece shares with
        the one before it is not encoded again. A piece that is itself a token
        stands for that token.
        """
        out, table = {}, PrefixTable(self)
        for piece in sorted(pieces):
            known = self.rank.get(piece)
            ids = [known] if known is not None else table.become(piece).ids()
            out[piece] = array("i", ids).tobytes()
        return out

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text, each match of the split pattern encoded separately."""
        return np.frombuffer(self.chunks.encode([text])[0], "<i4")

    def edit(self, text: str, ids: np.ndarray, start: int, stop: int, new: str) -> tuple[str, np.ndarray]:
        """Replace ``text[start:stop]`` by ``new`` and encode anew only what lies around it.

        ``ids`` are the ids of ``text``. Encoding resumes at the last place
        before the edit, and ends at the first place behind it, where a word
        meets white space: pieces never cross there, before or after the edit.
        An append is an edit at the end.
        """
        first = 0
        for place in _WORD_END.finditer(text, 0, start, overlapped=True):
            first = place.start() + 1
        behind = _WORD_END.search(text, stop)
        last = behind.start() + 1 if behind else len(text)
        ends = np.cumsum([len(self.token[i]) for i in ids.tolist()], dtype=np.int64)
        keep = int(np.searchsorted(ends, len(text[:first].encode()), "right"))
        resume = int(np.searchsorted(ends, len(text[:last].encode()), "right"))
        between = self.encode(text[first:start] + new + text[stop:last])
        return text[:start] + new + text[stop:], np.concatenate([ids[:keep], between, ids[resume:]])


_WORD_END = regex.compile(r"\S\s")


class PrefixTable:
    """The last token of every byte prefix of one piece."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._bytes = b""
        self._last: list[int] = [-1]

    def become(self, piece: bytes) -> PrefixTable:
        """Turn into the table of ``piece``, keeping the entries of the common prefix."""
        same = 0
        for a, b in zip(self._bytes, piece):
            if a != b:
                break
            same += 1
        self._bytes = piece[:same]
        del self._last[same + 1 :]
        return self.append(piece[same:])

    def append(self, more: bytes) -> PrefixTable:
        """Extend the piece; entries of earlier prefixes stay as they are."""
        v, last = self._vocabulary, self._last
        done, self._bytes = len(self._bytes), self._bytes + more
        text, rank, by_end, none = self._bytes, v.rank, v.by_end, ()
        for end in range(done + 1, len(text) + 1):
            for length in by_end.get(text[end - 3 : end]) or by_end.get(text[end - 2 : end], none):
                start = end - length
                if start >= 0 and (token := rank.get(text[start:end])) is not None:
                    if start == 0 or v.boundary_holds(last[start], token):
                        last.append(token)
                        break
            else:
                last.append(rank[text[end - 1 : end]])
        return self

    def ids(self) -> list[int]:
        """The encoding of everything appended so far."""
        out, end = [], len(self._bytes)
        while end:
            out.append(self._last[end])
            end -= len(self._vocabulary.token[self._last[end]])
        return out[::-1]


@lru_cache(maxsize=2)
def vocabulary(rank_file: bytes) -> Vocabulary:
    """The vocabulary of a rank file's content, built once per Python worker."""
    return Vocabulary(rank_file)


def read_ranks(path: str) -> bytes:
    """The content of a rank file (``base64-token rank`` per line), to be sent to the tasks."""
    with open(path, "rb") as file:
        return file.read()


def _lists(rows: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(r) for r in rows])]).astype("int32")
    return pa.ListArray.from_arrays(offsets, np.concatenate([*rows, np.empty(0, "int32")]).astype("int32"))


def encode(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, ids)`` for every row: the ids of its whole text.

    Null and empty texts have no ids; repeated rows stay repeated; other
    columns are ignored. Each text is encoded inside its own task, nothing is
    shuffled.
    """

    def run(batches):
        encoder = vocabulary(ranks)
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_PER_BATCH):
                batch = whole.slice(at, ROWS_PER_BATCH)
                ids = [np.frombuffer(b, "<i4") for b in encoder.chunks.encode(batch["text"].to_pylist())]
                yield pa.RecordBatch.from_arrays([batch["doc_id"], _lists(ids)], ["doc_id", "ids"])

    return id_and_text(docs, id_col, text_col).mapInArrow(run, "doc_id bigint, ids array<int>")


def decode(encoded: DataFrame, ranks: bytes, ids_col: str = "ids") -> DataFrame:
    """Replace the ids by ``decoded``, the bytes that they stand for.

    Other columns are passed on; null ids give empty bytes. Unknown ids fail.
    """
    kept = [c for c in encoded.columns if c not in (ids_col, "decoded")]
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema if f.name in kept]

    def run(batches):
        known = vocabulary(ranks).token
        table = pa.array([known.get(i) for i in range(max(known) + 1)], pa.large_binary())
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_PER_BATCH):
                batch = whole.slice(at, ROWS_PER_BATCH)
                ids = pc.fill_null(batch[ids_col], pa.scalar([], batch[ids_col].type))
                tokens = table.take(ids.flatten())
                if tokens.null_count:
                    raise ValueError("an id is not in the vocabulary")
                offsets = np.concatenate([[0], np.cumsum(pc.list_value_length(ids).to_numpy())])
                joined = pc.binary_join(pa.LargeListArray.from_arrays(offsets, tokens), pa.scalar(b"", pa.large_binary()))
                yield pa.RecordBatch.from_arrays(
                    [*(batch[c] for c in kept), joined.cast(pa.binary())], [*kept, "decoded"]
                )

    return encoded.select(*kept, ids_col).mapInArrow(run, ", ".join([*fields, "decoded binary"]))


def reencode_edits(edited: DataFrame, ranks: bytes) -> DataFrame:
    """Apply one edit per row and update its ids without encoding the whole text again.

    Rows hold ``doc_id, text, ids`` and the edit: characters ``start`` to
    ``stop`` are replaced by ``replacement``. Returns ``(doc_id, text, ids)``.
    Null texts, ids and replacements count as empty; null ends mean the text's end,
    so an edit with only a replacement appends.
    """

    def run(batches):
        encoder = vocabulary(ranks)
        for batch in batches:
            texts, lists = [], []
            for row in batch.to_pylist():
                text = row["text"] or ""
                start, stop = (len(text) if row[c] is None else row[c] for c in ("start", "stop"))
                ids = np.array(row["ids"] or [], "<i4")
                text, ids = encoder.edit(text, ids, start, max(start, stop), row["replacement"] or "")
                texts.append(text)
                lists.append(ids)
            columns = [batch["doc_id"], pa.array(texts, pa.string()), _lists(lists)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "ids"])

    wanted = edited.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), "text", "ids",
        F.col("start").cast("int").alias("start"), F.col("stop").cast("int").alias("stop"), "replacement",
    )
    return wanted.mapInArrow(run, "doc_id bigint, text string, ids array<int>")
