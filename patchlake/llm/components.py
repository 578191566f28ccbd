"""Connected components by alternating large and small stars.

Each step moves edges towards the smallest id in reach; a logarithmic number
of steps joins every component to its smallest id. All rows of a step are
aggregated before they are joined, so a node with very many edges is no
bottleneck.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patchlake.llm.staging import stage, staged


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link the larger (or smaller) neighbours of every node to the smallest one."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    joined = both.join(least, "a")
    moved = joined.where("b > a") if larger else joined.where("b != m")
    new = moved.select(F.col("b").alias("a"), F.col("m").alias("b"))
    return (new if larger else new.unionByName(least.select("a", F.col("m").alias("b")))).where("a != b").distinct()


@staged("components")
def components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node in edges (a, b); the component is its smallest node."""
    edges, before = stage(edges.where("a != b").distinct(), "edges"), None
    while True:
        edges = stage(_star(_star(edges, larger=True), larger=False), "edges")
        state = tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()
