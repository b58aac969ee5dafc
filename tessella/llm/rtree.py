"""Hard negatives for contrastive training, found in packed R-trees.

For an anchor and each of its positives, hard negatives are the best scoring vectors of other labels whose
score lies in a window below the positive's. Vectors are packed by sort-tile-recurse: sorted by one coordinate,
cut into slabs, each slab by the next coordinate, until a page is full. A page's smallest and largest coordinates
make its box, boxes of neighbouring pages make larger boxes, and a box gives an interval that holds the inner product of
the anchor with everything inside. A queue opens the most promising box first and drops those whose interval
misses all windows or stays strictly below the k-th best found.

One tree holds a bounded number of vectors, near each other in label and first coordinate. Every block of anchors
meets every tree once, and their findings are merged.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessella.llm.vectors import inner, meet, rows_of, whole_vectors, without_late_copies
from tessella.operators.top import top_per_key
from tessella.session import fresh_folder
from tessella.sources.sinks import stage

PAGE = 128
FANOUT = 8
TREE_VECTORS = 8192
BLOCK_ANCHORS = 512
FOUND = "anchor_id bigint, window int, id bigint, score bigint"


def _tiled(vectors: np.ndarray, rows: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """``rows`` in packing order: every ``PAGE`` of them in turn make a page."""
    pages = -(-len(rows) // PAGE)
    if pages <= 1 or not len(axes):
        return rows
    slabs = int(np.ceil(pages ** (1 / len(axes))))
    step = PAGE * -(-pages // slabs)
    rows = rows[np.argsort(vectors[rows, axes[0]], kind="stable")]
    return np.concatenate([_tiled(vectors, rows[at : at + step], axes[1:]) for at in range(0, len(rows), step)])


def _packed(batches):
    """Trees of up to ``TREE_VECTORS`` vectors from the rows of a task."""

    def tree(ids, labels, vectors):
        # Coordinates that tell vectors apart best come first.
        order = _tiled(vectors, np.arange(len(ids)), np.argsort(-np.ptp(vectors, axis=0), kind="stable"))
        return pa.RecordBatch.from_arrays(
            [pa.array([x]) for x in (ids[order], labels[order], vectors[order].ravel())], ["ids", "labels", "values"]
        )

    waiting, size = [], 0
    for batch in batches:
        columns = [batch[c].to_numpy(zero_copy_only=False) for c in ("id", "label")]
        waiting.append([*columns, batch["vector"].flatten().to_numpy().reshape(batch.num_rows, -1)])
        size += batch.num_rows
        while size >= TREE_VECTORS:
            ids, labels, vectors = map(np.concatenate, zip(*waiting))
            yield tree(ids[:TREE_VECTORS], labels[:TREE_VECTORS], vectors[:TREE_VECTORS])
            waiting, size = [[x[TREE_VECTORS:] for x in (ids, labels, vectors)]], size - TREE_VECTORS
    if size:
        yield tree(*map(np.concatenate, zip(*waiting)))


@dataclass
class Boxes:
    """The boxes of one level: lower and upper corners; the last two coordinates are the smallest and largest label."""

    low: np.ndarray
    high: np.ndarray

    def merged(self, size: int) -> Boxes:
        at = np.arange(0, len(self.low), size)
        return Boxes(np.minimum.reduceat(self.low, at), np.maximum.reduceat(self.high, at))


def _levels(points: np.ndarray) -> list[tuple[int, Boxes]]:
    """Boxes from the pages up to a level of at most ``FANOUT``, each with the number of children in a box."""
    levels = [(PAGE, Boxes(points, points).merged(PAGE))]
    while len(levels[-1][1].low) > FANOUT:
        levels.append((FANOUT, levels[-1][1].merged(FANOUT)))
    return levels


def _search(anchors, labels, windows, ids, kinds, vectors, k: int, same: bool):
    """``(anchor id, window, ids, scores)``: the ``k`` best of one tree in every window of every anchor.

    ``windows`` has the lowest and highest scores of each anchor's windows; ``same`` asks for the anchor's label,
    otherwise for all others.
    """
    names, queries = anchors
    levels = _levels(np.column_stack([vectors, kinds]))
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)
    bounds = [
        (inner(up, box.low[:, :-1]) + inner(down, box.high[:, :-1]), inner(up, box.high[:, :-1]) + inner(down, box.low[:, :-1]), box.low[:, -1], box.high[:, -1])
        for _, box in levels
    ]
    for a, name in enumerate(names.tolist()):
        lows, highs = windows[a]
        if not len(lows):
            continue
        least, label = lows.copy(), labels[a]
        found = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in lows]
        queue = []

        def offer(level: int, boxes: range) -> None:
            lowest, highest, first, last = bounds[level]
            for box in boxes:
                fits = first[box] <= label <= last[box] if same else not first[box] == last[box] == label
                if fits and ((highest[a, box] >= least) & (lowest[a, box] <= highs)).any():
                    heapq.heappush(queue, (-highest[a, box], level, box))

        offer(len(levels) - 1, range(len(levels[-1][1].low)))
        while queue and -queue[0][0] >= least.min():
            best, level, box = heapq.heappop(queue)
            if level:
                size = levels[level][0]
                offer(level - 1, range(box * size, min((box + 1) * size, len(levels[level - 1][1].low))))
                continue
            if not ((-best >= least) & (bounds[0][0][a, box] <= highs)).any():
                continue
            page = slice(box * PAGE, (box + 1) * PAGE)
            scores = inner(vectors[page], queries[a : a + 1])[:, 0]
            fitting = ((kinds[page] == label) == same) & (ids[page] != name) & (scores >= least.min())
            if not fitting.any():
                continue
            scores, here = scores[fitting], ids[page][fitting]
            for w in range(len(lows)):
                inside = (scores >= least[w]) & (scores <= highs[w])
                if inside.any():
                    s, i = np.concatenate([found[w][0], scores[inside]]), np.concatenate([found[w][1], here[inside]])
                    first = np.lexsort((i, -s))[:k]
                    found[w] = s[first], i[first]
                    if len(first) == k:
                        least[w] = s[first[-1]]
        for w, (scores, here) in enumerate(found):
            if len(here):
                yield name, w, here, scores


def _finder(k: int, same: bool):
    """The search as a function of Arrow batches whose rows are pairs of a tree and a block of anchors."""

    def run(batches):
        for batch in batches:
            for at in range(batch.num_rows):
                ids, vectors = rows_of(batch, at, "ids", "values")
                anchors = rows_of(batch, at, "anchor_ids", "anchor_values")
                labels, kinds = (batch[c][at].values.to_numpy() for c in ("anchor_labels", "labels"))
                windows = [tuple(np.array(side, np.int64) for side in pair) for pair in zip(batch["lows"][at].as_py(), batch["highs"][at].as_py())]
                columns = [
                    (np.full(len(found), name), np.full(len(found), window, np.int32), found, scores)
                    for name, window, found, scores in _search(anchors, labels, windows, ids, kinds, vectors, k, same)
                ]
                if columns:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*columns)], [x.split()[0] for x in FOUND.split(", ")])

    return run


def _percent(share: int, score: Column, up: bool) -> Column:
    """``share`` percent of a score as a whole number, rounded up or down without leaving whole numbers."""
    product = F.lit(share) * score
    rest = F.pmod(product, F.lit(100))
    down = F.floor((product - rest) / 100)
    return down + F.when(rest > 0, 1).otherwise(0) if up else down


def hard_negatives(
    table: DataFrame, is_anchor: Column, label: Column, positives: int = 5, k: int = 10, window: tuple[int, int] = (30, 90),
    factor: float = 256, id_col: str = "vec_id", vector_col: str = "embedding",
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    An anchor's positives are the ``positives`` other rows of its label with the highest inner products. For each, the ``k``
    best rows of other labels are returned whose score is between ``window`` percent of the positive's. Higher scores come
    first, then smaller ids. Components are multiplied by ``factor`` and rounded down, so scores are whole numbers.
    Rows without a label take no part, nor do those that :func:`tessella.llm.vectors.whole_vectors` leaves out.
    """
    spark = table.sparkSession
    labelled = table.where(label.isNotNull())
    rows = whole_vectors(labelled, factor, id_col, vector_col, label=label.cast("bigint"), asks=F.coalesce(is_anchor, F.lit(False)))
    rows = stage(rows, fresh_folder(spark, "labelled-vectors"))
    ranked = stage(without_late_copies(rows, max(positives, k) + 1, "label"), fresh_folder(spark, "ranked-vectors"))
    shards = max(1, -(-ranked.count() // TREE_VECTORS))
    near = ranked.repartitionByRange(shards, F.col("label"), F.get("vector", F.lit(0)), F.col("id"))
    trees = near.select("id", "label", "vector").mapInArrow(_packed, "ids array<bigint>, labels array<bigint>, values array<bigint>")
    # Trees are numbered by their first id, which is in no other tree.
    trees = stage(trees.withColumn("tree", F.get("ids", F.lit(0))), fresh_folder(spark, "trees"))
    anchors = rows.where("asks").select("id", "label", "vector")
    blocks = max(1, -(-anchors.count() // BLOCK_ANCHORS))
    groups = max(1, trees.count())

    def find(asked: DataFrame, k: int, same: bool) -> DataFrame:
        """The ``k`` best rows in every window (arrays ``lows`` and ``highs``) of the anchors."""
        columns = {"anchor_ids": "id", "anchor_labels": "label", "lows": "lows", "highs": "highs"}
        packed = asked.groupBy(F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("query_block")).agg(F.collect_list(F.struct("*")).alias("_rows"))
        packed = packed.select(
            "query_block", F.flatten("_rows.vector").alias("anchor_values"), *[F.col(f"_rows.{c}").alias(name) for name, c in columns.items()]
        )
        spread = trees.withColumn("block", F.pmod(F.xxhash64("tree"), F.lit(groups)).cast("int"))
        found = meet(spread, packed, groups, blocks).mapInArrow(_finder(k, same), FOUND)
        return top_per_key(found, ["anchor_id", "window"], [F.desc("score"), "id"], k)

    everything = anchors.withColumn("lows", F.array(F.lit(-(2**62)))).withColumn("highs", F.array(F.lit(2**62)))
    best = stage(find(everything, positives, True).withColumn("place", F.col("rank") - 1), fresh_folder(spark, "positives"))
    low, high = _percent(window[0], F.col("score"), up=True), _percent(window[1], F.col("score"), up=False)
    windows = best.groupBy(F.col("anchor_id").alias("id")).agg(F.array_sort(F.collect_list(F.struct("place", low.alias("low"), high.alias("high")))).alias("_w"))
    asked = anchors.join(windows, "id").select("id", "label", "vector", F.col("_w.low").alias("lows"), F.col("_w.high").alias("highs"))
    negatives = find(asked, k, False).select("anchor_id", F.col("window").alias("place"), "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    known = best.select("anchor_id", "place", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return negatives.join(known, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
