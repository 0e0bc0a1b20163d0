"""Exact, seeded, partitioning-independent sampling and dense row numbering.

Every row gets a 64-bit hash of (seed, key).  The n rows with the smallest
hashes are an exact uniform sample without replacement.  They are found
without a global sort: rows are counted per hash prefix (65,536 buckets, a
small aggregate), a running total over the bucket counts finds the bucket
holding the n-th row, and only that one bucket is ranked row by row.  Dense
0-based indices use the same prefix counts as offsets.  Results do not depend
on partitioning, only on the seed and the keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import cut_lineage

PREFIX_BITS = 16


def seeded_hash(seed: int, *keys: Column | str) -> Column:
    """A 64-bit hash of the seed and key columns."""
    return F.xxhash64(F.lit(int(seed)), *keys)


def _uniform(seed: int, *keys: Column | str) -> Column:
    """A uniform double in [0, 1) derived from a hash (53 random bits)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(int(seed)), *keys), 11).cast("double") / float(2 ** 53)


def _with_buckets(df: DataFrame, key: Sequence[str], seed: int) -> DataFrame:
    h = seeded_hash(seed, *key)
    return df.withColumn("_h", h).withColumn("_bucket", F.shiftright(F.col("_h"), 64 - PREFIX_BITS))


def _bucket_offsets(hashed: DataFrame) -> DataFrame:
    """Rows per hash-prefix bucket and the number of rows in lower buckets (small: <= 65,536 rows)."""
    counts = hashed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
    return counts.withColumn("_cum", F.sum("_n").over(running)).withColumn("_before", F.col("_cum") - F.col("_n"))


def sample_flags(df: DataFrame, key: Sequence[str], n: int, seed: int, flag: str = "sampled") -> DataFrame:
    """Adds boolean ``flag``: exactly min(n, rows) rows, drawn uniformly without replacement.

    ``key`` must identify rows (ties in hash are broken by the key itself).
    """
    hashed = _with_buckets(df, key, seed)
    offsets = _bucket_offsets(hashed)
    boundary = offsets.filter(F.col("_cum") >= n).agg(F.min("_bucket").alias("b"))
    b_star = boundary.select("b").scalar()
    need = offsets.join(boundary, offsets["_bucket"] == boundary["b"]).select(F.lit(n) - F.col("_before")).scalar()
    outside = hashed.filter(b_star.isNull() | (F.col("_bucket") != b_star)) \
        .withColumn(flag, b_star.isNull() | (F.col("_bucket") < b_star))
    rank = F.row_number().over(Window.partitionBy("_bucket").orderBy("_h", *key))
    inside = hashed.filter(F.col("_bucket") == b_star).withColumn(flag, rank <= need)
    return outside.unionByName(inside).drop("_h", "_bucket")


def dense_index(df: DataFrame, key: Sequence[str], seed: int = 0, out: str = "row_index") -> DataFrame:
    """Adds a dense 0-based ``out`` column (each value used once), ordered by hash of the key."""
    hashed = _with_buckets(df, key, seed)
    offsets = _bucket_offsets(hashed).select("_bucket", "_before")
    rank = F.row_number().over(Window.partitionBy("_bucket").orderBy("_h", *key))
    ranked = hashed.withColumn("_rn", rank)
    return ranked.join(offsets, "_bucket").withColumn(out, F.col("_before") + F.col("_rn") - 1) \
        .drop("_h", "_bucket", "_rn", "_before")


def bootstrap_counts(df: DataFrame, key: Sequence[str], n: int, seed: int, out: str = "copies") -> DataFrame:
    """n independent uniform draws with replacement: one row per drawn row with its draw count.

    Draws are ``spark.range(n)`` hashed onto dense row indices, counted per
    index (a pre-aggregation) and joined back to the rows.
    """
    spark: SparkSession = df.sparkSession
    indexed = dense_index(df, key, seed=seed)
    total = indexed.agg(F.count(F.lit(1))).scalar()
    draws = spark.range(n).select(
        F.floor(_uniform(seed + 1, F.col("id")) * total).cast("long").alias("row_index"))
    counts = draws.groupBy("row_index").agg(F.count(F.lit(1)).alias(out))
    return indexed.join(counts, "row_index").drop("row_index")


def kth_smallest(df: DataFrame, col: str, k: Column) -> Column:
    """The value of rank k (1-based) of ``col`` among non-null rows, as a scalar subquery.

    Counts per value range narrow the search to one bucket of a histogram built
    from approximate quantiles, so no task ever sorts more than that bucket.
    """
    vals = df.select(F.col(col).cast("double").alias("v")).filter(F.col("v").isNotNull() & ~F.isnan("v"))
    edges = vals.agg(F.percentile_approx("v", [i / 1024 for i in range(1, 1024)], 10000).alias("_e"))
    # One row of bucket edges, attached to every value by a broadcast equi-join on a constant.
    with_edges = vals.withColumn("_one", F.lit(1)).join(F.broadcast(edges.withColumn("_one", F.lit(1))), "_one")
    bucketed = with_edges.select("v", F.size(F.filter("_e", lambda x: x < F.col("v"))).alias("_b"))
    counts = bucketed.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    cum = counts.withColumn("_cum", F.sum("_n").over(running)).withColumn("_before", F.col("_cum") - F.col("_n"))
    target = cum.filter(F.col("_cum") >= k).orderBy("_b").limit(1)
    b = target.select("_b").scalar()
    before = target.select("_before").scalar()
    inside = bucketed.filter(F.col("_b") == b)
    ranked = inside.withColumn("_r", F.row_number().over(Window.partitionBy("_b").orderBy("v")))
    return ranked.filter(F.col("_r") == k - before).select("v").scalar()


def exact_median(df: DataFrame, col: str) -> Column:
    """Exact median (mean of the two middle values for an even count), as a scalar subquery."""
    vals = df.filter(F.col(col).isNotNull())
    n = vals.agg(F.count(F.lit(1))).scalar()
    lo = kth_smallest(vals, col, F.floor((n + 1) / 2).cast("long"))
    hi = kth_smallest(vals, col, F.floor(n / 2).cast("long") + 1)
    return (lo + hi) / 2.0


def ordered_index(df: DataFrame, col: str, out: str = "index") -> DataFrame:
    """Adds a dense 0-based ``out`` in ascending order of ``col`` (values assumed distinct).

    Rows are range-partitioned and sorted within partitions; each row's
    position inside its partition plus the row counts of earlier partitions
    (a small aggregate) gives its global rank, so no single task sorts all rows.
    The ranged rows are stored once: positions and counts must come from one cut.
    """
    ranged = cut_lineage(df.repartitionByRange(col).sortWithinPartitions(col)
                         .withColumn("_mid", F.monotonically_increasing_id()))
    ranged = ranged.withColumn("_part", F.shiftright("_mid", 33)).withColumn("_pos", F.col("_mid").bitwiseAND((1 << 33) - 1))
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, 0)
    offsets = counts.withColumn("_before", F.sum("_n").over(running) - F.col("_n")).select("_part", "_before")
    return ranged.join(F.broadcast(offsets), "_part").withColumn(out, F.col("_before") + F.col("_pos")) \
        .drop("_mid", "_part", "_pos", "_before")


def bootstrap_weights(df: DataFrame, key: Sequence[str], members: int, seed: int, out: str = "weights") -> DataFrame:
    """Adds ``out``: for each of ``members`` bootstrap draws (n rows with replacement), this row's count.

    All draws are hashed onto dense row indices in one job and counted per
    (member, row) before being joined back, so no draw table is ever sorted.
    """
    spark: SparkSession = df.sparkSession
    indexed = dense_index(df, key, seed=seed)
    n = indexed.count()
    draws = spark.range(n * members).select(
        (F.col("id") / n).cast("long").alias("_member"),
        F.floor(_uniform(seed + 7, F.col("id")) * n).cast("long").alias("row_index"))
    counts = draws.groupBy("row_index").agg(F.array(*[F.count_if(F.col("_member") == m).cast("double")
                                                      for m in range(members)]).alias(out))
    zeros = F.array(*[F.lit(0.0) for _ in range(members)])
    return indexed.join(counts, "row_index", "left").withColumn(out, F.coalesce(F.col(out), zeros)).drop("row_index")


def running_totals(df: DataFrame, order_col: str, cols: Sequence[str], descending: bool = False) -> DataFrame:
    """Adds ``<col>_cum`` running sums in ``order_col`` order (values of ``order_col`` assumed distinct).

    Rows are range-partitioned by the order column; running sums are taken
    within each partition and shifted by the totals of earlier partitions (a
    small aggregate), so no single task holds all rows.
    """
    key = F.col(order_col).desc() if descending else F.col(order_col).asc()
    ranged = cut_lineage(df.repartitionByRange(key).withColumn("_part", F.spark_partition_id()))
    within = Window.partitionBy("_part").orderBy(key).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.select("*", *[F.sum(c).over(within).alias(f"_{c}_local") for c in cols])
    totals = ranged.groupBy("_part").agg(*[F.sum(c).alias(f"_{c}_tot") for c in cols])
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_part", *[F.coalesce(F.sum(f"_{c}_tot").over(before), F.lit(0)).alias(f"_{c}_off")
                                       for c in cols])
    out = local.join(F.broadcast(offsets), "_part")
    for c in cols:
        out = out.withColumn(f"{c}_cum", F.col(f"_{c}_local") + F.col(f"_{c}_off"))
    return out.drop("_part", *[f"_{c}_local" for c in cols], *[f"_{c}_off" for c in cols])
