"""Block-dense product for matrices whose non-zero pattern is mostly full.

A dense ``n x n`` product makes ``n**3`` entry pairs, and pushing each pair
through a join and an aggregation costs far more than multiplying dense
blocks. Here Spark groups the per-coordinate sums into square blocks of side
``block`` (so one block holds at most ``block**2`` entries), joins block
``(bi, bk)`` of M with block ``(bk, bj)`` of N, and each task multiplies its
block pairs with NumPy. The partial cells of all block pairs are merged by a
Spark aggregation, exactly as the sparse product merges its pairs.

Cell existence and the NaN and infinity outcomes follow the sparse product:
a cell exists when a stored entry of M meets a stored entry of N on the inner
index, and the value classes present on each side (see
:mod:`tessella.operators.matrix`) are multiplied as 0/1 indicator matrices.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessella.operators import matrix as mx

DEFAULT_BLOCK = 128
# Output blocks one task sums locally before emitting (about 1 MiB each at the default block).
DEFAULT_OPEN_BLOCKS = 64

PARTS_SCHEMA = (
    "i bigint, j bigint, _finite double, _nan boolean, _pinf boolean, _ninf boolean, _nonnull boolean"
)
_POS, _NEG, _ZERO, _PINF, _NINF, _NAN = (
    mx.POSITIVE, mx.NEGATIVE, mx.ZERO, mx.PLUS_INFINITY, mx.MINUS_INFINITY, mx.NAN
)

# The block kernel runs in Python workers. Its module is shipped by value, so
# executors need NumPy and pandas but not this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _blocked(df: DataFrame, row: str, col: str, total: str, classes: str, block: int, names) -> DataFrame:
    """Group per-coordinate sums into blocks: one row per block with its entry arrays."""
    local_row = F.pmod(F.col(row), F.lit(block))
    local_col = F.pmod(F.col(col), F.lit(block))
    keyed = df.select(
        F.expr(f"(`{row}` - pmod(`{row}`, {block})) div {block}").alias(names[0]),
        F.expr(f"(`{col}` - pmod(`{col}`, {block})) div {block}").alias(names[1]),
        F.struct(
            local_row.cast("int").alias("r"),
            local_col.cast("int").alias("c"),
            F.coalesce(F.col(total), F.lit(0.0)).alias("t"),
            F.col(classes).alias("m"),
        ).alias("e"),
    )
    grouped = keyed.groupBy(*names[:2]).agg(F.collect_list("e").alias("e"))
    prefix = names[2]
    return grouped.select(
        *names[:2],
        F.transform("e", lambda x: x["r"]).alias(f"{prefix}_r"),
        F.transform("e", lambda x: x["c"]).alias(f"{prefix}_c"),
        F.transform("e", lambda x: x["t"]).alias(f"{prefix}_t"),
        F.transform("e", lambda x: x["m"]).alias(f"{prefix}_m"),
    )


def _dense(rows, cols, values, block, dtype=np.float64):
    out = np.zeros((block, block), dtype=dtype)
    out[np.asarray(rows, dtype=np.int64), np.asarray(cols, dtype=np.int64)] = values
    return out


def _has(mask: np.ndarray, bits: int) -> np.ndarray:
    return ((mask & bits) != 0).astype(np.float64)


def _block_flags(mask_a: np.ndarray, mask_b: np.ndarray, some_a: np.ndarray, some_b: np.ndarray):
    """NaN, +Infinity and -Infinity reach of every cell of one block pair."""
    inf_a, inf_b = _has(mask_a, _PINF | _NINF), _has(mask_b, _PINF | _NINF)
    nan = (
        _has(mask_a, _NAN) @ some_b + some_a @ _has(mask_b, _NAN)
        + inf_a @ _has(mask_b, _ZERO) + _has(mask_a, _ZERO) @ inf_b
    ) > 0
    pos_b, neg_b = _has(mask_b, _POS | _PINF), _has(mask_b, _NEG | _NINF)
    pinf = (
        _has(mask_a, _PINF) @ pos_b + _has(mask_a, _NINF) @ neg_b
        + _has(mask_a, _POS) @ _has(mask_b, _PINF) + _has(mask_a, _NEG) @ _has(mask_b, _NINF)
    ) > 0
    ninf = (
        _has(mask_a, _PINF) @ neg_b + _has(mask_a, _NINF) @ pos_b
        + _has(mask_a, _POS) @ _has(mask_b, _NINF) + _has(mask_a, _NEG) @ _has(mask_b, _PINF)
    ) > 0
    return nan, pinf, ninf


def _block_parts(block: int, max_open_blocks: int):
    """Kernel multiplying block pairs; pairs with the same output block are summed
    in the task, holding at most ``max_open_blocks`` output blocks at a time
    (beyond that the open sums are emitted and Spark merges the rest)."""
    special = _PINF | _NINF | _NAN

    def emit(key, acc):
        exists, finite, nan, pinf, ninf, nonnull = acc
        li, lj = np.nonzero(exists)
        return pd.DataFrame({
            "i": key[0] * block + li,
            "j": key[1] * block + lj,
            "_finite": finite[li, lj],
            "_nan": nan[li, lj],
            "_pinf": pinf[li, lj],
            "_ninf": ninf[li, lj],
            "_nonnull": nonnull[li, lj],
        })

    def multiply_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        open_blocks: dict = {}
        for batch in batches:
            for row in batch.itertuples(index=False):
                stored_a = _dense(row.a_r, row.a_c, 1.0, block)
                stored_b = _dense(row.b_r, row.b_c, 1.0, block)
                exists = (stored_a @ stored_b) > 0
                if not exists.any():
                    continue
                mask_a = _dense(row.a_r, row.a_c, row.a_m, block, np.int64)
                mask_b = _dense(row.b_r, row.b_c, row.b_m, block, np.int64)
                finite = _dense(row.a_r, row.a_c, row.a_t, block) @ _dense(row.b_r, row.b_c, row.b_t, block)
                some_a, some_b = (mask_a != 0).astype(np.float64), (mask_b != 0).astype(np.float64)
                nonnull = (some_a @ some_b) > 0
                if ((mask_a & special) != 0).any() or ((mask_b & special) != 0).any():
                    nan, pinf, ninf = _block_flags(mask_a, mask_b, some_a, some_b)
                else:
                    nan = pinf = ninf = np.zeros((block, block), dtype=bool)
                key = (row.bi, row.bj)
                acc = open_blocks.get(key)
                if acc is None:
                    if len(open_blocks) >= max_open_blocks:
                        for done in open_blocks.items():
                            yield emit(*done)
                        open_blocks.clear()
                    open_blocks[key] = [exists, finite, nan, pinf, ninf, nonnull]
                else:
                    acc[0] = acc[0] | exists
                    acc[1] = acc[1] + finite
                    acc[2] = acc[2] | nan
                    acc[3] = acc[3] | pinf
                    acc[4] = acc[4] | ninf
                    acc[5] = acc[5] | nonnull
        for done in open_blocks.items():
            yield emit(*done)

    return multiply_blocks


def product_parts_blocked(m: DataFrame, n: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Mergeable parts of ``M x N`` computed block by block (see the module notes)."""
    a = _blocked(mx.left_coordinate_sums(m), "i", "k", "ta", "ma", block, ("bi", "bk", "a"))
    b = _blocked(mx.right_coordinate_sums(n), "k", "j", "tb", "mb", block, ("bk", "bj", "b"))
    pairs = a.join(b, "bk")
    # Block pairs are few but each is a dense multiply: spread them over a
    # fixed number of tasks (adaptive execution would pack these small
    # shuffles into one partition and run every multiply in one task), keeping
    # the pairs of one output block together so the task can sum them.
    pairs = pairs.repartition(m.sparkSession.sparkContext.defaultParallelism, "bi", "bj")
    return pairs.mapInPandas(_block_parts(block, DEFAULT_OPEN_BLOCKS), PARTS_SCHEMA)


def multiply_blocked(m: DataFrame, n: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    """``M x N`` with the sparse product's semantics, computed on dense blocks."""
    return mx.finish_parts(mx.merge_parts(product_parts_blocked(m, n, block)))
