"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormlens.llm.tables import written


def connected_components(links: DataFrame, written: Callable[[DataFrame], DataFrame] = written) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for links of columns ``a`` and ``b``.

    Alternates large-star and small-star steps until every node hangs on the smallest of
    its component.  Each step only joins nodes with the minimum of their neighbours, so a
    node with very many links is no larger a task than others.  Nodes without a link to
    another node are not returned.  Null ends are dropped.  ``written`` keeps each step's table.
    """
    edges = written(links.where("a <> b")
                    .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state
        edges = written(_small_star(_large_star(edges)))


def _large_star(edges: DataFrame) -> DataFrame:
    """Links each neighbour larger than a node to the smallest around that node."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m"))
    return (both.where("b > a").join(least, "a")
            .select(F.col("b").alias("a"), F.least("m", "a").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Links a node and its smaller neighbours to the smallest of these."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).distinct()
