"""Connected components of a graph of links, by repeated shortcuts to smaller nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node in ``links (a, b)``; a component is named by its smallest node.

    Each step ties every node's neighbours to the smallest of them, first the larger
    ones and then the smaller ones, until each component is a star.  That takes a few
    steps even for long chains, and a node with many links is never gathered in one
    place: minima are taken before the shuffle, and joins may split it.
    """
    edges = staged(_ordered(links.select("a", "b")), "links")
    mark = None
    while True:
        larger = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = larger.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        tied = _ordered(larger.join(least, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b")))
        smallest = tied.groupBy("b").agg(F.min("a").alias("least"))
        again = tied.join(smallest, "b")
        edges = staged(_ordered(again.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))), "links")
        last, mark = mark, edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if mark == last:
            return edges.select(F.col("b").alias("node"), F.col("a").alias("component")).unionByName(
                edges.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct())


def _ordered(links: DataFrame) -> DataFrame:
    """Each link once, the smaller node as ``a``."""
    return links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where(F.col("a") < F.col("b")).distinct()
