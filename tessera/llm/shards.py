"""Shards that all hold the same mixture of sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.ranks import rank_in_groups, shuffled_order

POSITION_BITS = 14


def interleave_shards(docs: DataFrame, shards: int, seed: int = 17) -> DataFrame:
    """Deal stored rows with doc_id, text_crc32 and source to ``shards``; adds ``shard`` and ``slot``.

    Rows are shuffled within their source by a seeded hash and take the fractional rank
    (rank + 1/2) / rows of the source.  All rows in the order of that rank are cut into ``shards`` equal
    parts, so shards differ by one row at most, and so do their rows of each source.  A null source is
    a source of its own; repeated rows are dealt one by one.
    """
    shuffled = docs.withColumn("_order", shuffled_order(seed, F.col("doc_id"), F.col("text_crc32")))
    ranked = rank_in_groups(shuffled, ["source"], "_order", ["doc_id", "text_crc32"], "_rank", of="_of")
    fraction = (F.col("_rank") + 0.5) / F.col("_of")
    # The same order as a signed 64-bit number, as ranks in cells need it.
    placed = ranked.withColumn("_order", ((fraction - 0.5) * F.lit(2.0 ** 63)).cast("long")).drop("_rank", "_of")
    ranked = rank_in_groups(placed, [], "_order", ["source", "doc_id", "text_crc32"], "_rank", POSITION_BITS, of="_of")
    shard = F.expr(f"_rank * {shards} div _of")
    first = F.expr(f"(shard * _of + {shards - 1}) div {shards}")
    return (ranked.withColumn("shard", shard.cast("int")).withColumn("slot", F.col("_rank") - first)
            .drop("_order", "_rank", "_of"))
