"""Connected components of a large graph, computed with joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.tables import reliable_checkpoint


def _hook(edges: DataFrame, keep: F.Column) -> DataFrame:
    """Tie every chosen neighbour of a node to the smallest node next to it."""
    lowest = edges.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
    tied = edges.where(keep).join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return tied.where("a != b")


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node that has an edge: (node, root), root being its smallest node.

    ``edges`` holds two columns of numbers or strings, one row per link in
    either direction; loops and repeated links are ignored. Each pass ties the
    larger neighbours of a node, and then the smaller ones, to the smallest
    node next to it, so that components shrink to stars in a number of passes
    that grows with the logarithm of their size. Passes are saved in the
    shared checkpoint folder; no links are gathered on the driver.
    """
    left, right = edges.columns
    links = edges.where(F.col(left) != F.col(right)).select(
        F.greatest(left, right).alias("a"), F.least(left, right).alias("b")
    )
    links = reliable_checkpoint(links.distinct())
    mark = F.sum(F.hash("a", "b").cast("long")).alias("mark")
    state = links.agg(F.count(F.lit(1)), mark).first()
    while state[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        outward = _hook(both, F.col("b") > F.col("a")).distinct()
        lowest = outward.groupBy("a").agg(F.min("b").alias("b"))
        inward = _hook(outward, F.lit(True)).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        links = reliable_checkpoint(inward.unionByName(lowest).distinct())
        now = links.agg(F.count(F.lit(1)), mark).first()
        if now == state:
            break
        state = now
    roots = links.select(F.col("b").alias("node")).distinct().withColumn("root", F.col("node"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
