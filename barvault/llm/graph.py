"""Connected components of a large graph, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barvault.llm.storage import saved


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (columns ``a``, ``b``); root is its component's smallest node.

    Each turn points every node's larger neighbours at its smallest one, then
    every node and its smaller neighbours at their smallest. Stars collapse at
    once and a chain of n nodes in about log n turns. All steps are joins and
    aggregates on single nodes, so a node with very many links is split like any
    other skewed join key. No links give no rows.
    """
    links = saved(_oriented(links), "links")
    before, now = None, _digest(links)
    while now != before:
        links = saved(_small_star(_large_star(links)), "links")
        before, now = now, _digest(links)
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )


def _digest(links: DataFrame) -> tuple:
    """A row count and order-free sum of hashes, equal for equal sets of links."""
    code = F.xxhash64("a", "b").cast("decimal(20,0)")
    return tuple(links.agg(F.count("*"), F.sum(code)).first())


def _oriented(links: DataFrame) -> DataFrame:
    """Distinct links with the larger node first and no loops."""
    return links.filter(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    ).distinct()


def _large_star(links: DataFrame) -> DataFrame:
    """Point every larger neighbour of a node at the node's smallest neighbour or itself."""
    lowest = links.groupBy("a").agg(F.min("b").alias("low"))
    return _oriented(
        links.join(lowest.withColumnRenamed("a", "b"), "b", "left").select("a", F.coalesce("low", "b").alias("b"))
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Point a node and its smaller neighbours at the smallest of them."""
    lowest = links.groupBy("a").agg(F.min("b").alias("low"))
    pulled = links.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return _oriented(pulled.unionByName(lowest.select("a", F.col("low").alias("b"))))
