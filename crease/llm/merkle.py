"""A Merkle manifest: one digest for a whole corpus, and a proof for every document.

Every row becomes a leaf. The leaves of a part of the corpus (a language, say)
stand in the order of their ids; level by level, every two neighbours become
one node, and a last one without a neighbour becomes a node alone. The parts'
own roots are joined in the same way to the root of the corpus. A document's
witness lists its sibling at every level, so that its leaf can be followed up
to the root without any other document.

The tree is built by appending. Leaves are dealt into aligned blocks of
``BLOCK`` places, each appended on its own: a leaf joins the subtrees that are
still open with the witness it has so far, and whenever a subtree completes
beside another, the witnesses of both grow by the other's root. The roots of
the blocks are then appended as leaves of the next level, and what they
learn about their siblings extends the witnesses of the leaves below them.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crease.tables import broadcast_if_small, reliable_checkpoint

# places of a block: a power of two
BLOCK = 1024


def field_text(column: str | F.Column) -> F.Column:
    """A field as it enters a leaf: ``-`` if null, else its length in UTF-8 bytes, a colon and its value."""
    text = (F.col(column) if isinstance(column, str) else column).cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_digest(*columns: str | F.Column) -> F.Column:
    """SHA-256 of a row's fields, as lower-case hex digits."""
    return F.sha2(F.concat(*map(field_text, columns)), 256)


def _join(left: str, right: str = "") -> str:
    return hashlib.sha256((left + right).encode()).hexdigest()


class OpenSubtrees:
    """Appends nodes in order and keeps the witnesses of all of them.

    A witness has an entry per level: ``L`` or ``R``, for the side where the
    sibling stands, and the sibling's digest; nothing for a node without one.
    """

    def __init__(self) -> None:
        self.witnesses: list[list[bytes]] = []
        # subtrees without a sibling so far, from large to small: (height, root, first place)
        self._open: list[tuple[int, str, int]] = []

    def _extend(self, first: int, stop: int, entry: bytes) -> None:
        for witness in self.witnesses[first:stop]:
            witness.append(entry)

    def _join_last(self, root: str, first: int) -> tuple[str, int]:
        """Join the subtree from ``first`` on, which reaches to the end, to the open one before it."""
        _, left, before = self._open.pop()
        self._extend(before, first, b"R" + bytes.fromhex(root))
        self._extend(first, len(self.witnesses), b"L" + bytes.fromhex(left))
        return _join(left, root), before

    def append(self, node: str) -> None:
        """Add a node at the next place and join every subtree that it completes."""
        height, root, first = 0, node, len(self.witnesses)
        self.witnesses.append([])
        while self._open and self._open[-1][0] == height:
            root, first = self._join_last(root, first)
            height += 1
        self._open.append((height, root, first))

    def close(self, height: int = 0) -> str:
        """Join all that is open to one root, at least ``height`` levels above the nodes."""
        level, root, first = self._open.pop()
        while self._open or level < height:
            if self._open and self._open[-1][0] == level:
                root, first = self._join_last(root, first)
            else:
                self._extend(first, len(self.witnesses), b"")
                root = _join(root)
            level += 1
        return root


def _number_rows(rows: DataFrame, part: str, order: list[str]) -> DataFrame:
    """``rows`` with their place in each part, from 0: tasks count their rows, and prefix sums say where each task starts."""
    # the rows' own numbers part those that are equal in all else
    dealt = reliable_checkpoint(rows).repartitionByRange(part, *order, F.monotonically_increasing_id())
    held = reliable_checkpoint(
        dealt.sortWithinPartitions(part, *order).select("*", F.spark_partition_id().alias("task"), F.monotonically_increasing_id().alias("at"))
    )
    counts = held.groupBy("task", part).agg(F.count(F.lit(1)).alias("rows"), F.min("at").alias("first_row"))
    before = F.sum("rows").over(Window.partitionBy(part).orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    # a row for each part that a task holds; tasks hold ranges, so these are few
    starts = counts.select(
        F.col("task").alias("at_task"), F.col(part).alias("at_part"), (F.coalesce(before, F.lit(0)) - F.col("first_row")).alias("shift")
    )
    same = (held["task"] == F.col("at_task")) & held[part].eqNullSafe(F.col("at_part"))
    return held.join(broadcast_if_small(starts), same).select(*rows.columns, (F.col("at") + F.col("shift")).alias("place"))


def _append_blocks(nodes: DataFrame, block: int) -> DataFrame:
    """``nodes`` with their witness within their block and the block's root.

    They have ``part``, ``place``, ``node`` and ``last``, the last place in the part.
    """
    height = block.bit_length() - 1

    def append(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        tree = OpenSubtrees()
        for node in table["node"].to_pylist():
            tree.append(node)
        # beside other blocks a block has full height, however few its nodes
        root = tree.close(height if table["last"][0].as_py() >= block else 0)
        table = table.append_column("witness", pa.array(tree.witnesses, pa.list_(pa.binary())))
        return table.append_column("block_root", pa.array([root] * table.num_rows))

    schema = T.StructType([*nodes.schema, *T.StructType.fromDDL("witness array<binary>, block_root string").fields])
    return reliable_checkpoint(nodes.groupBy("part", F.expr(f"place div {block}")).applyInArrow(append, schema))


def _witnessed(nodes: DataFrame, block: int) -> DataFrame:
    """``nodes`` (see ``_append_blocks``) with ``witness``, up to the root of their part, and ``part_root``."""
    found = _append_blocks(nodes, block)
    roots = found.where(F.col("place") % block == 0).select(
        "part", F.expr(f"place div {block}").alias("place"), F.col("block_root").alias("node"), F.expr(f"last div {block}").alias("last")
    )
    if roots.where("last > 0").isEmpty():
        return found.withColumnRenamed("block_root", "part_root")
    above = _witnessed(roots, block).select(
        F.col("part").alias("block_part"), F.col("place").alias("block_place"), F.col("witness").alias("more"), "part_root"
    )
    joined = found.join(above, (F.col("part") == F.col("block_part")) & (F.expr(f"place div {block}") == F.col("block_place")))
    return joined.select(*nodes.columns, F.concat("witness", "more").alias("witness"), "part_root")


def build_manifest(leaves: DataFrame, part: str, order: list[str], leaf: str = "leaf", block: int = BLOCK) -> DataFrame:
    """The rows of ``leaves`` with ``subroot`` (of their part), ``root`` (of all parts) and ``witness``.

    ``leaf`` names the column of the rows' digests, see ``leaf_digest``; other
    columns are carried along. In each part the leaves stand by ``order``, nulls first, those
    equal in it by their digest; the parts stand by their value, null first.
    Repeated rows are leaves of their own. An empty table gives no rows.
    """
    rows = leaves.select(F.col(part).alias("part_value"), F.struct(*order).alias("order"), F.col(leaf).alias("node"), F.struct("*").alias("row"))
    numbered = _number_rows(rows, "part_value", ["order", "node"])
    sizes = reliable_checkpoint(numbered.groupBy("part_value").agg(F.max("place").alias("last")))
    parts = _number_rows(sizes.withColumn("all", F.lit(0)), "all", ["part_value"])
    known = broadcast_if_small(parts.select(F.col("part_value").alias("known_part"), F.col("place").alias("part"), "last"))
    placed = numbered.join(known, numbered["part_value"].eqNullSafe(known["known_part"]))
    found = reliable_checkpoint(_witnessed(placed.select("part", "place", "node", "last", "row"), block))

    subroots = found.where("place = 0").select(F.lit(0).cast("bigint").alias("part"), F.col("part").alias("place"), F.col("part_root").alias("node"))
    tops = _witnessed(subroots.withColumn("last", F.lit(sizes.count() - 1)), block).select(
        F.col("place").alias("top_part"), F.col("witness").alias("more"), F.col("part_root").alias("root")
    )
    joined = found.join(broadcast_if_small(tops), F.col("part") == F.col("top_part"))
    return joined.select("row.*", F.col("part_root").alias("subroot"), "root", F.concat("witness", "more").alias("witness"))


def _digest_text(entry: F.Column) -> F.Column:
    return F.lower(F.hex(F.substring(entry, 2, 32)))


def follow_witness(leaf: str | F.Column, witness: str | F.Column) -> F.Column:
    """The root that a leaf leads to by its witness; the corpus holds the leaf unchanged if it is the manifest's root."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf

    def climb(node: F.Column, entry: F.Column) -> F.Column:
        left = F.substring(entry, 1, 1) == F.lit(b"L")
        sibling = _digest_text(entry)
        return F.sha2(F.when(left, F.concat(sibling, node)).otherwise(F.concat(node, sibling)), 256)

    return F.aggregate(witness, start, climb)


def witness_digest(witness: str | F.Column) -> F.Column:
    """SHA-256 of the siblings in a witness, from the leaf's to the topmost."""
    return F.sha2(F.array_join(F.transform(witness, _digest_text), ""), 256)
