"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.staging import Staging


def connected_components(links: DataFrame, staging: Staging) -> DataFrame:
    """``node, component`` for every node of the links ``a, b``; a component is its least node.

    Every round points each node and its neighbours to the least node among them, first
    for greater and then for smaller neighbours. The links turn into stars in a number of
    rounds that grows with the logarithm of the longest chain. No node's links are ever
    gathered in one place: a round aggregates and joins.
    """
    links = staging.write(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    before = _state(links)
    while before[0]:
        rounds = staging.write(_smaller(_greater(links)))
        staging.drop(links)
        links, after = rounds, _state(rounds)
        if after == before:
            break
        before = after
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(links.select("b", "b").distinct())


def _greater(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _smaller(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").where("b <> least").select("b", "least")
    return moved.union(least).toDF("a", "b").distinct()


def _state(links: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.hash("a", "b"))).first())
