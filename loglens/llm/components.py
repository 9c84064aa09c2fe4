"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.common import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.union(edges.select("b", "a")).toDF("u", "v")
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.toDF("a", "b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node of an undirected edge table (two long columns) to its smallest peer.

    Returns ``node`` and ``component`` for nodes that have an edge to another
    node, the component's smallest node included.  Every round is stored, and
    only a count and a checksum reach the driver.
    """
    a, b = edges.columns
    now = stored(edges.where(F.col(a) != F.col(b))
                 .select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "edges")
    sum_of = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    last = now.agg(F.count("*"), sum_of).first()
    while last[0]:
        now = stored(_small_star(_large_star(now)), "edges")
        seen = now.agg(F.count("*"), sum_of).first()
        if seen == last:
            break
        last = seen
    return now.union(now.select("b", "b").distinct()).toDF("node", "component")
