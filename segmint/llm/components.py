"""Connected components of a graph that is larger than any one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _towards_least(edges: DataFrame, both_ways: bool) -> DataFrame:
    """One star step over edges ``node`` > ``other``. Both ways: each node hands its larger
    neighbours the least node it knows. One way: its smaller neighbours and itself."""
    if both_ways:
        edges = edges.union(edges.select("other", "node"))
    # Stored, so that Spark can split the edges of a node with very many neighbours over tasks.
    least = edges.groupBy("node").agg(F.min("other").alias("least")).checkpoint()
    joined = edges.join(least, "node").withColumn("least", F.least("node", "least"))
    if both_ways:
        moved = joined.where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
    else:
        moved = joined.select(F.col("other").alias("node"), F.col("least").alias("other")).union(least.select("node", F.col("least").alias("other")))
    return moved.where("node > other").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of ``edges`` (two long columns, any order) with the least node it reaches.

    Returns ``node`` and ``root`` for every node that has an edge to another and isn't the root
    itself. Large-star and small-star steps alternate until every node points at its root, about as
    often as the logarithm of the longest chain; no node's neighbours are ever gathered in one place.
    """
    a, b = (F.col(c) for c in edges.columns)
    edges = edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).where("node > other").distinct()
    edges, before = edges.checkpoint(), None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first()
        if state == before or not state[0]:
            return edges.select("node", F.col("other").alias("root"))
        before = state
        edges = _towards_least(_towards_least(edges, True), False).checkpoint()
