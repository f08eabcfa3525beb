"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """`node`, `component`: the smallest node that can be reached, for every node of `links` (two columns, whole numbers).

    Alternates two steps until the links no longer change: every node links its larger neighbours,
    then its smaller ones, to the smallest node near it. Paths halve each time, so rounds grow with
    the logarithm of the longest path. Neighbours are never gathered: each step is an aggregation
    and a join. Results of both are checkpointed: Spark splits the links of a node that has very
    many only where a join reads both sides straight from a shuffle.

    Links with a null end are left out; a link of a node to itself gives a component of one.
    """
    links = links.toDF("a", "b").where("a is not null and b is not null").distinct().checkpoint()
    alone = links.where("a = b").select("a")
    down = links.where("a != b").selectExpr("greatest(a, b) as a", "least(a, b) as b").distinct()
    state = None
    while state != (now := _fingerprint(down)):
        state = now
        near = down.union(down.select("b", "a"))
        least = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low")).checkpoint()
        down = near.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct().checkpoint()
        least = down.groupBy("a").agg(F.min("b").alias("low")).checkpoint()
        down = (
            down.join(least, "a")
            .select(F.explode(F.array(F.struct("a", "low"), F.struct(F.col("b").alias("a"), "low"))).alias("link"))
            .select("link.a", F.col("link.low").alias("b"))
            .where("a != b")
            .distinct()
            .checkpoint()
        )
    nodes = down.union(down.select("b", "b")).union(alone.select("a", "a")).toDF("node", "component")
    return nodes.groupBy("node").agg(F.min("component").alias("component")).checkpoint()


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
