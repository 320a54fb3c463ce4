"""Connected components of a graph that only exists as a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.storage import store


def _star(links: DataFrame) -> DataFrame:
    """Link every neighbour of a node that is above it, and the node, to the lowest of them all."""
    low = store(links.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low")), "low")
    return links.join(low, "a").select("a", "b", "low")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges (a, b)`` to the smallest node it is connected with.

    Returns ``node, component``, one row per node that has an edge to another; loops,
    repeated edges and edges with a null end add nothing. Nodes may be of any type
    that sorts. Each round links nodes to smaller ones, first from the view of the
    larger end and then of the smaller, until every component is a star; that takes
    a number of rounds that grows with the logarithm of the largest component. A
    node's neighbours are only ever reduced to their minimum, never gathered.
    """
    up = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links, seen = store(up.distinct(), "links"), None
    while True:
        mark = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if mark == seen or not mark[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        seen = mark
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _star(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = store(large.distinct(), "links")
        small = _star(large)
        small = small.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(small.select("a", F.col("low").alias("b")))
        links = store(small.where("a <> b").distinct(), "links")
