"""Text helpers shared by the training-data operators.

A *word* is a run of bytes other than the space and the control characters
tab to carriage return; all word counts and windows use this one definition.
A *chunk* is a run of white space together with the word behind it. No piece
of the byte-level split pattern reaches from a word into the white space after
it, so chunks can be tokenised one by one and remembered.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from itertools import chain, filterfalse

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
WORD_BREAK = r"[\x20\x09-\x0D]+"

# The characters that Unicode calls white space, as the split pattern sees them.
_SPACE = "".join(
    map(chr, [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
)
_CHUNK = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")


def words(text: Column) -> Column:
    """The words of a text as an array; null or blank text gives an empty array."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), WORD_BREAK), lambda w: w != "")


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row.

    The optimiser may copy a column's expression to where it is used. Inside
    a lambda it would then run again for every element; a bound value does not.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


def word_count(text: Column) -> Column:
    """Number of words as a long; 0 for null."""
    return F.size(words(text)).cast("bigint")


def id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only the id and the text, as ``doc_id`` and ``text``; null text becomes empty.

    Every operator starts here, so other columns of the input, whatever their
    names, never meet the columns an operator adds.
    """
    return docs.select(
        F.col(id_col).cast("bigint").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    )


class ChunkCache(dict):
    """Token ids of chunks, as little-endian 32-bit integers in bytes.

    ``encode`` maps a set of new chunks to such bytes. The cache starts anew
    once it holds ``limit`` chunks, which bounds a worker's memory.
    """

    def __init__(self, encode: Callable[[set[str]], dict[str, bytes]], limit: int = 400_000):
        super().__init__()
        self._encode = encode
        self._limit = limit

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text; chunks not met before are encoded together first."""
        found = [_CHUNK.findall(text) for text in texts]
        if len(self) >= self._limit:
            self.clear()
        new = set(filterfalse(self.__contains__, chain.from_iterable(found)))
        self.update(self._encode(new))
        return [b"".join(map(self.__getitem__, chunks)) for chunks in found]
