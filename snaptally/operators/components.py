"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaptally.operators.joins import join_to_unique


def connected_components(links: DataFrame, stored: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """``node`` and ``least``, the smallest node it is linked with over any number of links.

    ``links`` has columns ``a`` and ``b`` of any type that can be ordered, without
    direction; ``stored`` writes a table and reads it back. Every round points
    each node's neighbours to the smallest node among them, first the larger
    neighbours and then the smaller ones, until all of a component point to one.
    Rounds grow with the logarithm of a chain's length, no neighbourhood is
    gathered in one place, and nodes with many links are joined without a shuffle.
    """
    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges_0"
    )
    before, step = None, 0
    while True:
        step += 1
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        larger = join_to_unique(both.where("b > a"), least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = stored(larger.distinct(), f"larger_{step}")
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        others = join_to_unique(larger, least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = stored(others.unionByName(least.select("a", F.col("least").alias("b"))).distinct(), f"edges_{step}")
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            break
        before = now
    tops = edges.select(F.col("b").alias("node"), F.col("b").alias("least")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("least")).unionByName(tops)
