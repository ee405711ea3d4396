"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litsearch.operators.joins import materialise


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns a, b of one type that has an order);
    the component is its smallest node.

    Alternates two steps until nothing changes: every node hands its larger neighbours to its
    smallest neighbour, then its smaller ones. Each step keeps the components and the number of
    edges does not grow, so a node with very many neighbours costs partial minima and a join on
    narrow rows, never one task with a whole neighbourhood. Loops and repeated edges are allowed.
    """
    low, high = F.least("a", "b").alias("b"), F.greatest("a", "b").alias("a")
    current = materialise(edges.select(high, low).where("a <> b").distinct())
    state = None
    while True:
        both = current.union(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        current = materialise(small.union(least.select("a", F.col("m").alias("b"))).distinct())
        now = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = current.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
