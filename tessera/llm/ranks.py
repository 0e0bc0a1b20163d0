"""Exact ranks in groups of any size: no task ever holds a whole large group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CELL_BITS = 10


def shuffled_order(seed: int, *columns: Column) -> Column:
    """A seeded pseudo-random 64-bit order value that depends on the given columns only."""
    return F.xxhash64(F.lit(seed), *columns)


def rank_in_groups(df: DataFrame, keys: list[str], order: str, ties: list[str], name: str = "rank",
                   bits: int = CELL_BITS, of: str | None = None) -> DataFrame:
    """Add the 0-based rank of each row in its group by ``order``, then ``ties``.

    ``order`` is a 64-bit hash.  Its leading ``bits`` cut each group into cells; cells are counted in
    one aggregate, and only rows of the same cell are sorted together.  Null keys form a group.
    With ``of`` the number of rows in the group becomes a column of that name.
    ``df`` is read twice and should be a stored table or a cheap projection.
    """
    celled = df.withColumn("_cell", F.shiftright(F.col(order), 64 - bits))
    by_group = Window.partitionBy(*keys).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    before = (celled.groupBy(*keys, "_cell").agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_before", F.coalesce(F.sum("_n").over(by_group), F.lit(0)))
              .withColumn(of or "_all", F.sum("_n").over(Window.partitionBy(*keys))).drop("_n", "_all")
              .withColumnsRenamed({k: f"_k{i}" for i, k in enumerate(keys)} | {"_cell": "_kc"}))
    within = F.row_number().over(Window.partitionBy(*keys, "_cell").orderBy(order, *ties))
    matched = F.col("_cell") == F.col("_kc")
    for i, k in enumerate(keys):
        matched = matched & F.col(k).eqNullSafe(F.col(f"_k{i}"))
    return (celled.withColumn("_within", within).join(before, matched)
            .withColumn(name, F.col("_before") + F.col("_within") - 1)
            .drop("_cell", "_kc", "_within", "_before", *(f"_k{i}" for i in range(len(keys)))))
