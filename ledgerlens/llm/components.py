"""Connected components of very large graphs, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.scratch import written


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of ``links`` (``a, b``) can reach, as ``node, component``.

    Alternates "large star" and "small star" steps (Kiveris et al., SoCC 2014):
    links move towards the smallest neighbour until every component is a star.
    Nodes without links don't appear.
    """
    links = written(_oriented(links), "links")
    state = None
    while True:
        links = written(_small_star(_large_star(links)), "links")
        before, state = state, links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            break
    return links.select(F.col("b").alias("node"), F.col("a").alias("component")).unionByName(
        links.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
    )


def _oriented(links: DataFrame) -> DataFrame:
    return links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _large_star(links: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to the smallest one around it."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return _oriented(links.join(least, "a").select(F.col("least").alias("a"), "b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link the smaller neighbours of each node, and the node itself, to the smallest of them."""
    least = links.groupBy("b").agg(F.min("a").alias("least"))
    moved = links.join(least, "b")
    return _oriented(
        moved.select(F.col("least").alias("a"), F.col("a").alias("b")).unionByName(moved.select(F.col("least").alias("a"), "b"))
    )
