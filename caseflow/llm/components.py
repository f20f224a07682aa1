"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.llm.shared import Scratch


def _large_star(links: DataFrame) -> DataFrame:
    """Every larger neighbour of a node is linked to the node's smallest neighbour."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("low"))
    return (
        both.where("b > a").join(least, "a")
        .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).where("a > b").distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Every smaller neighbour of a node, and the node itself, is linked to the smallest one."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("low"))
    return (
        down.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        .union(least.select("a", F.col("low").alias("b"))).where("a > b").distinct()
    )


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """``(node, component)`` for every node of ``links (a, b)``: the smallest node it can reach.

    Each pair of steps at least halves the longest way to the smallest node,
    so the number of passes grows with the logarithm of the graph's diameter.
    Links go in any direction and may repeat; a link of a node to itself says
    nothing.  A node without another neighbour has no row.
    """
    now = scratch.save(_small_star(links.where("a <> b")), "stars")
    seen = None
    while True:
        new = scratch.save(_small_star(_large_star(now)), "stars")
        scratch.drop(now)
        now = new
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
