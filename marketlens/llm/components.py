"""Connected components of a large graph, from its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import stored


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of `edges` (a, b), both of one integer type.

    The component is its smallest node. Alternating star steps: each node links
    its larger neighbours, then its smaller ones, to the smallest node it knows,
    until nothing changes. That takes a number of rounds that grows with the
    logarithm of the longest path, and the edges never become more. Each round
    is an aggregate and a join, both split by node; nothing is collected.
    An edge from a node to itself or a repeated edge changes nothing.
    """
    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "edges")
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(low, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
                 .where("a <> b").distinct())
        edges = stored(small, "edges")
        now = edges.agg(F.count("*"), F.sum(F.hash("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            break
        before = now
    found = edges.groupBy("a").agg(F.min("b").alias("component"))
    return (nodes.join(found, nodes["node"] == found["a"], "left")
            .select("node", F.coalesce("component", "node").alias("component")))
