"""Connected components over edge lists of any size.

Components are found with alternating star operations: every round points each
node's neighbours at the smallest node known to it, first among its larger
neighbours, then among its smaller ones.  Long paths shrink by about half each
time, so the number of rounds grows with the logarithm of the longest path, and
the loop ends only when the edges no longer change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinmill.staging import Scratch


def _linked_to_smallest(neighbours: DataFrame, larger_only: bool) -> DataFrame:
    """Point neighbours ``b`` of each ``a`` at the smallest node next to ``a``."""
    smallest = neighbours.groupBy(F.col("a").alias("k")).agg(F.least(
        F.min("a"), F.min("b")).alias("m"))
    joined = neighbours.join(smallest, F.col("a") == F.col("k"))
    if larger_only:
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    own = smallest.select(F.col("k").alias("a"), F.col("m").alias("b"))
    return (joined.select(F.col("b").alias("a"), F.col("m").alias("b")).union(own)
            .where("a != b").distinct())


def _state(edges: DataFrame) -> tuple:
    """Count and order-free checksum of an edge set."""
    return tuple(edges.agg(
        F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def component_roots(edges: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """``node, root`` for every node that has an edge to another node.

    ``root`` is the smallest node reachable.  Null ends and self-loops are
    ignored; a node without links does not appear (it is its own component).
    """
    spark = edges.sparkSession
    scratch = Scratch(spark, "components")
    pairs = edges.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a != b")
    # Each edge once, from its larger end to its smaller one.
    current = scratch.save(pairs.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = _state(current)
    while before[0]:
        both = current.union(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = scratch.save(_linked_to_smallest(both, larger_only=True))
        current = scratch.save(_linked_to_smallest(large, larger_only=False))
        after = _state(current)
        scratch.drop(keep=1)
        if after == before:
            break
        before = after
    return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
