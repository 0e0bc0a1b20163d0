"""Connected components of graphs with any number of links.

Two steps alternate until the links stop changing.  First every node's larger
neighbours, then its smaller ones, are linked to the smallest node next to it.
Paths shorten by about half a round, so long chains take few rounds, and links
never multiply: each round writes at most one link for each it read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import cut_lineage


def _state(edges: DataFrame) -> tuple:
    """Number and checksum of the links: equal states mean equal links."""
    row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every end of ``links``; a component is named by its smallest node.

    Direction, repeats and links of a node to itself don't matter; a missing end links nothing.  A node of
    very many links meets them only in joins against one row a node, which Spark
    splits where a partition grows too large, and in aggregates that combine
    before the shuffle.
    """
    edges = cut_lineage(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                        .filter("u is not null and v is not null").distinct())
    before = None
    while (state := _state(edges)) != before:
        before = state
        both = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        # Each link's smaller end hands its own smallest neighbour to the larger end.
        larger = edges.join(least.withColumnRenamed("u", "v"), "v").select("u", F.col("m").alias("v"))
        larger = larger.unionByName(least.select("u", F.col("m").alias("v"))).distinct()
        lowest = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = cut_lineage(smaller.unionByName(lowest.select("u", F.col("m").alias("v"))).distinct())
    return edges.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("component"))
