"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.store import store


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (its smallest node) for every end of ``links`` (a, b: long).

    Alternates two steps until nothing changes: each node's larger neighbours, then its smaller ones,
    are linked to the smallest node next to it.  Nodes meet their neighbours only in aggregates and
    joins, so a node with very many links stays spread over tasks; the rounds grow with the logarithm
    of the longest path.
    """
    edges = store(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct(), "links")
    last = None
    while True:
        both = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        smallest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(smallest.select("u", F.col("m").alias("v"))).where("u != v").distinct())
        edges = store(small, "links")
        state = edges.agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("h")).first()
        if state == last:
            break
        last = state
    found = edges.groupBy("u").agg(F.min("v").alias("component")).withColumnRenamed("u", "node")
    return found.union(found.select("component", "component").distinct())
