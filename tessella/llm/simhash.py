"""Near-duplicate detection with SimHash fingerprints and BK-trees.

A fingerprint has one bit per hash bit, set when more than half of the text's
shingle hashes have it, so texts that share most shingles differ in few bits.
Documents are linked when their fingerprints differ in at most ``radius`` bits,
and links are followed to connected components.

Links are searched in BK-trees: a node's children are keyed by their Hamming
distance to it, and by the triangle inequality a search within ``radius`` only
follows keys within ``radius`` of the query's own distance. The distinct
fingerprints are dealt into shards first: cut into ``radius + 1`` blocks of
bits, two linked fingerprints agree in at least one block, so a fingerprint goes
into one shard for each of its blocks and every link lies inside a shard. A tree
holds about ``tree_size`` fingerprints; a larger shard has several trees, and each
is searched for all fingerprints of its shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessella.llm.components import connected_components
from tessella.llm.text import id_and_text
from tessella.session import fresh_folder
from tessella.sources.sinks import stage

SEED = 42


def fingerprint(text: str, shingle: int) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed integer.

    A-Z count as lower case; repeated shingles count each time. A text with
    fewer words than a shingle is one shingle; one without words gives 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[k : k + shingle]), SEED) for k in range(n)]
    bits = np.unpackbits(np.array(hashes, ">u8").view("u1")).reshape(n, 64).sum(axis=0, dtype="i8")
    return int(np.packbits(2 * bits > n).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, print)`` for every row; null text counts as empty, other columns are ignored."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = pa.array([fingerprint(t.as_py(), shingle) for t in batch["text"]], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], prints], ["doc_id", "print"])

    return id_and_text(docs, id_col, text_col).mapInArrow(run, "doc_id bigint, print bigint")


class BKTree:
    """Fingerprints below each other by Hamming distance."""

    def __init__(self):
        self._root: tuple[int, dict] | None = None

    def within(self, key: int, radius: int) -> list[int]:
        """The tree's fingerprints that differ from ``key`` in at most ``radius`` bits."""
        found, open_nodes = [], [self._root] if self._root else []
        while open_nodes:
            node, children = open_nodes.pop()
            distance = (node ^ key).bit_count()
            if distance <= radius:
                found.append(node)
            for edge, child in children.items():
                if -radius <= edge - distance <= radius:
                    open_nodes.append(child)
        return found

    def add(self, key: int) -> None:
        if self._root is None:
            self._root = (key, {})
            return
        node, children = self._root
        while distance := (node ^ key).bit_count():
            if distance not in children:
                children[distance] = (key, {})
                return
            node, children = children[distance]


class _Links:
    """Links found in one tree, kept as stars around the smallest document."""

    def __init__(self):
        self.tree = BKTree()
        self._node: dict[int, int] = {}
        self._parent: dict[int, int] = {}

    def _root(self, node: int) -> int:
        while (above := self._parent.setdefault(node, node)) != node:
            self._parent[node] = self._parent[above]
            node = above
        return node

    def meet(self, key: int, node: int, member: bool, radius: int) -> None:
        for other in self.tree.within(key, radius):
            a, b = self._root(node), self._root(self._node[other])
            self._parent[max(a, b)] = min(a, b)
        if member:
            self.tree.add(key)
            self._node[key] = node

    def edges(self) -> list[tuple[int, int]]:
        return [(node, root) for node in list(self._parent) if (root := self._root(node)) != node]


def linked_prints(nodes: DataFrame, radius: int, tree_size: int) -> DataFrame:
    """Edges ``(a, b)`` that connect all fingerprints within ``radius`` of each other.

    ``nodes`` has distinct fingerprints ``print`` and the number ``node`` that
    stands for each. Of the links inside one tree only a spanning forest is returned.
    """
    ends = [64 * k // (radius + 1) for k in range(radius + 2)]
    blocks = F.array(*[
        F.struct(
            F.lit(k).alias("block"),
            F.shiftrightunsigned("print", low).bitwiseAND(F.lit((1 << (high - low)) - 1)).alias("bits"),
        )
        for k, (low, high) in enumerate(zip(ends, ends[1:]))
    ])
    keyed = nodes.select("print", "node", F.explode(blocks).alias("shard")).select("print", "node", "shard.*")
    sizes = keyed.groupBy("block", "bits").agg(F.ceil(F.count("node") / tree_size).alias("trees"), F.count("node").alias("n"))
    trees = F.sequence(F.lit(0).cast("bigint"), F.col("trees") - 1)
    dealt = (
        keyed.join(sizes.where("n > 1"), ["block", "bits"])
        .withColumn("tree", F.explode(trees))
        .withColumn("member", F.col("tree") == F.pmod(F.xxhash64("print"), F.col("trees")))
        .select("block", "bits", "tree", "member", "print", "node")
        .repartition("block", "bits", "tree")
        .sortWithinPartitions("block", "bits", "tree", F.desc("member"), "print")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(edges):
            return pa.RecordBatch.from_arrays([pa.array(side, pa.int64()) for side in zip(*edges)], ["a", "b"])

        at, links, edges = None, _Links(), []
        for batch in batches:
            for *tree, member, key, node in zip(*(column.to_pylist() for column in batch.columns)):
                if tree != at:
                    edges += links.edges()
                    at, links = tree, _Links()
                links.meet(key & 0xFFFFFFFFFFFFFFFF, node, member, radius)
            if edges:
                yield packed(edges)
                edges = []
        if edges := edges + links.edges():
            yield packed(edges)

    return dealt.mapInArrow(run, "a bigint, b bigint")


def near_duplicates(
    docs: DataFrame,
    shingle: int = 3,
    radius: int = 3,
    tree_size: int = 4096,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``(doc_id, print, component_id)`` for every row: its fingerprint and the
    smallest id that links lead to, its own included.

    Documents with equal fingerprints meet as one node, however many there
    are. Texts without words share fingerprint 0. Rows without an id keep their
    fingerprint but neither link nor get a component.
    """
    spark = docs.sparkSession
    prints = stage(fingerprints(docs, shingle, id_col, text_col), fresh_folder(spark, "fingerprints"))
    nodes = stage(
        prints.where("doc_id is not null").groupBy("print").agg(F.min("doc_id").alias("node")),
        fresh_folder(spark, "distinct-fingerprints"),
    )
    components = connected_components(linked_prints(nodes, radius, tree_size))
    groups = nodes.join(components, "node", "left").select("print", F.coalesce("component", "node").alias("component_id"))
    component = F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")
    return prints.join(groups, "print", "left").select("doc_id", "print", component)


def fingerprint_text(column: str = "print"):
    """A fingerprint as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(column), 16, "0"))


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """The documents that have the smallest id of their group; rows repeated under one id stay once.

    ``docs`` has ``doc_id`` and ``text``; all its columns are kept. Rows without an id are left out.
    """
    kept = near_duplicates(docs, shingle, radius).where("doc_id = component_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns)
