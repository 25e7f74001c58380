"""Near-duplicates by SimHash, linked through vantage-point trees.

A fingerprint has 64 bits: bit b is set when more than half of the document's
word shingles have bit b set in their 64-bit hash. Two documents are linked
when their fingerprints differ in at most ``max_bits`` bits.

Links are found with vantage-point trees. A node holds a vantage point and a
distance; fingerprints up to that distance go to the inner branch, the others
to the outer one. Two fingerprints at most r apart have distances to any
vantage point that differ by at most r (triangle bound), so a fingerprint
needs to look for partners beyond its own branch only if it lies within r of
the boundary. The leaves are the shards of the search.

Over all 64 bits distances gather so closely around 32 that two thirds of all
fingerprints lie within four bits of any boundary, and hardly a branch can be
pruned. The trees here therefore measure distance on a segment of the bits
each, with radii whose sum (one added for each) exceeds ``max_bits``: if two
fingerprints are farther apart than the radius on every segment, they are
farther apart than ``max_bits`` in all. So each linked pair meets in the leaf
of at least one tree, where the full distance is checked.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.llm.batches import map_texts
from crease.llm.components import connected_components
from crease.tables import reliable_checkpoint

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42

# (bits of the segment, radius) of each tree; for another MAX_BITS see segments_for
SEGMENTS = ((14, 0), (14, 0), (14, 0), (22, 1))
# fingerprints that a leaf should hold, and sampled fingerprints behind each leaf
LEAF_ROWS = 4096
SAMPLE_PER_LEAF = 16
MAX_SAMPLE = 1_000_000


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text as an unsigned number; a text without words has 0."""
    words = (text or "").encode("utf-8", "replace").lower().split()  # both touch ASCII only
    if not words:
        return 0
    total = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, total, 65536):
        hashes = np.fromiter(
            (
                xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle_words]), HASH_SEED)
                for i in range(start, min(total, start + 65536))
            ),
            dtype="<u8",
        )
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """(doc_id, bits): the fingerprint of every whole text, as a signed 64-bit number."""

    def compute(texts: list[str | None]) -> list[np.ndarray]:
        return [np.array([fingerprint(text, shingle_words) for text in texts], dtype=np.uint64).view(np.int64)]

    return map_texts(docs, compute, "bits bigint", id_column, text_column)


def segments_for(max_bits: int) -> tuple[tuple[int, int], ...]:
    """Segments and radii for a bit distance: ``max_bits`` + 1 even segments of radius 0."""
    if max_bits == MAX_BITS:
        return SEGMENTS
    parts = max_bits + 1
    return tuple((64 * (i + 1) // parts - 64 * i // parts, 0) for i in range(parts))


@dataclass
class Node:
    """A boundary around a vantage point, or a leaf when ``leaf`` is set."""

    leaf: int = -1
    vantage: np.uint64 = np.uint64(0)
    distance: int = 0
    inner: Node | None = None
    outer: Node | None = None


@dataclass
class Tree:
    mask: np.uint64
    radius: int
    root: Node


def plant_trees(sample: np.ndarray, segments: tuple[tuple[int, int], ...], leaf_sample: int) -> list[Tree]:
    """One tree per segment, split at the median distance until a leaf has at most ``leaf_sample`` of the sample.

    The sample decides only how even the shards are, never which pairs are found.
    """
    rng = np.random.default_rng(7)
    leaves = 0

    def grow(points: np.ndarray, mask: np.uint64) -> Node:
        nonlocal leaves
        if len(points) > leaf_sample:
            for vantage in rng.choice(points, 4):
                away = np.bitwise_count((points ^ vantage) & mask)
                distance = int(np.median(away))
                inside = away <= distance
                if inside.all():
                    distance -= 1
                    inside = away <= distance
                if 0.1 < inside.mean() < 0.9:
                    return Node(-1, vantage, distance, grow(points[inside], mask), grow(points[~inside], mask))
        leaves += 1
        return Node(leaves - 1)

    trees, at = [], 0
    for width, radius in segments:
        mask = np.uint64(((1 << width) - 1) << at)
        trees.append(Tree(mask, radius, grow(sample, mask)))
        at += width
    return trees


def route(tree: Tree, points: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(leaf, positions, home) for every leaf that points belong to or must visit."""

    def down(node: Node, at: np.ndarray, home: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        if not len(at):
            return
        if node.leaf >= 0:
            yield node.leaf, at, home
            return
        away = np.bitwise_count((points[at] ^ node.vantage) & tree.mask).astype(np.int64)
        inside = away <= node.distance
        near_inner, near_outer = away - tree.radius <= node.distance, away + tree.radius > node.distance
        yield from down(node.inner, at[near_inner], (home & inside)[near_inner])
        yield from down(node.outer, at[near_outer], (home & ~inside)[near_outer])

    yield from down(tree.root, np.arange(len(points)), np.ones(len(points), dtype=bool))


def link_within(home: np.ndarray, others: np.ndarray, max_bits: int) -> np.ndarray:
    """Labels that join the points of ``home`` and ``others`` over all close pairs with a point of ``home``.

    Two points have equal labels exactly if a chain of such pairs ties them;
    the pairs themselves are never kept.
    """
    points = np.concatenate([home, others])
    label = np.arange(len(points))
    block = max(1, 4_000_000 // max(1, len(points)))
    for start in range(0, len(home), block):
        close = np.bitwise_count(home[start : start + block, None] ^ points[None, start:]) <= max_bits
        i, j = np.nonzero(close)
        i, j = i + start, j + start
        while True:
            a, b = label[i], label[j]
            apart = a != b
            if not apart.any():
                break
            i, j, a, b = i[apart], j[apart], a[apart], b[apart]
            np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
            while (label[label] != label).any():
                label = label[label]
    return label


def _shards(bits: DataFrame, trees: list[Tree]) -> DataFrame:
    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            points = batch["bits"].to_numpy().view(np.uint64)
            for tree in trees:
                for leaf, at, home in route(tree, points):
                    yield pd.DataFrame({"leaf": leaf, "bits": points[at].view(np.int64), "home": home})

    return bits.mapInPandas(deal, "leaf int, bits bigint, home boolean")


def close_fingerprints(bits: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that tie all distinct fingerprints at most ``max_bits`` apart, directly or through others.

    ``bits`` is a column of distinct fingerprints. Within a leaf each
    fingerprint is tied to one of its group, so there are never more links
    than fingerprints in the leaves.
    """
    count = bits.count()
    leaves = max(1, count // LEAF_ROWS)
    # a bounded sample in hash order: the same rows whenever it is drawn
    size = min(MAX_SAMPLE, max(1024, leaves * SAMPLE_PER_LEAF))
    drawn = bits.orderBy(F.xxhash64("bits"), "bits").limit(size).toPandas()["bits"].to_numpy(dtype=np.int64)
    leaf_sample = max(8, -(-len(drawn) * LEAF_ROWS // max(1, count)))
    trees = plant_trees(drawn.view(np.uint64), segments_for(max_bits), leaf_sample)

    def tie(shard: pd.DataFrame) -> pd.DataFrame:
        points, home = shard["bits"].to_numpy().view(np.uint64), shard["home"].to_numpy()
        label = link_within(points[home], points[~home], max_bits)
        points = np.concatenate([points[home], points[~home]]).view(np.int64)
        tied = label != np.arange(len(label))
        return pd.DataFrame({"a": points[tied], "b": points[label[tied]]})

    return _shards(bits, trees).groupBy("leaf").applyInPandas(tie, "a bigint, b bigint")


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """The near-duplicate group of every document.

    Returns ``doc_id``, ``bits`` and ``component_id``: the smallest id that can
    be reached over links. Documents without words (null text included) have
    fingerprint 0 and are linked like any other; null ids sort after all
    others; repeated rows give repeated results; no documents give no rows.
    """
    prints = reliable_checkpoint(fingerprints(docs, shingle_words, id_column, text_column))
    classes = reliable_checkpoint(prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(close_fingerprints(classes.select("bits"), max_bits))
    rooted = classes.join(roots, classes["bits"] == roots["node"], "left").select(
        "bits", "first_id", F.coalesce("root", "bits").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    # saved, so that the join below may split a fingerprint that very many documents share
    named = reliable_checkpoint(rooted.join(smallest, "root").select("bits", "component_id"))
    return prints.join(named, "bits").select("doc_id", "bits", "component_id")
