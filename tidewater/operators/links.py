"""Groups of keys that belong together, however long the chain of links between them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _stars(links: DataFrame) -> DataFrame:
    """Each link with the lowest neighbour of its node."""
    lowest = links.groupBy("node").agg(F.min("lower").alias("lowest"))
    return links.join(lowest, "node")


def linked_groups(links: DataFrame) -> DataFrame:
    """(node, group_id) for each node that ``links`` (columns a and b) links to another; the group's id is its lowest node.

    Each round hangs every node's higher neighbours, then its lower ones, under the lowest node next to
    it, which shortens a chain by a constant factor at least. No round gathers a node's links in one
    row or task: minima are aggregated before the shuffle, and Spark splits the join of a hot node.
    """
    pairs = links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("lower")).distinct().checkpoint()
    while True:
        both = pairs.union(pairs.select(F.col("lower").alias("node"), F.col("node").alias("lower")))
        higher = _stars(both).where("lower > node").select(F.col("lower").alias("node"), F.least("node", "lowest").alias("lower")).distinct()
        stars = _stars(higher)
        below = stars.where("lower != lowest").select(F.col("lower").alias("node"), F.col("lowest").alias("lower"))
        pairs = stars.select("node", F.col("lowest").alias("lower")).union(below).distinct().checkpoint()
        # Done when every node hangs under one other, which hangs under none.
        between = pairs.join(pairs.select(F.col("node").alias("lower")), "lower", "left_semi")
        if between.isEmpty() and pairs.groupBy("node").count().where("count > 1").isEmpty():
            return pairs.select("node", F.col("lower").alias("group_id"))
