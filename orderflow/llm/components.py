"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.frames import checkpointed


def _hang(edges: DataFrame) -> DataFrame:
    """Point every node's neighbours with larger ids at its smallest neighbour, then its own."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    large = (both.join(least, "a").where(F.col("b") > F.col("a"))
             .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
    least = large.groupBy("a").agg(F.min("b").alias("least"))
    small = large.join(least, "a")
    return (small.where(F.col("b") != F.col("least")).select(F.col("b").alias("a"), "least")
            .unionByName(small.select("a", "least"))
            .select("a", F.col("least").alias("b")).distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """node and root (the smallest id of its component) of every node with an edge.

    ``edges`` has two columns of ids; direction, repeats and loops don't matter.
    Each round is a few joins and grouped minima, and the number of rounds grows
    with the logarithm of the graph's size.
    """
    first, second = edges.columns
    known = checkpointed(
        edges.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"))
        .where(F.col("a") != F.col("b")).distinct())
    state = None
    while True:
        now = known.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state or now[0] == 0:
            break
        state, known = now, checkpointed(_hang(known))
    return known.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        known.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
