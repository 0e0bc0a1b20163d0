"""Everyday table operators: projection, casting, filters, reshaping, row selection and counts.

Thin, declarative wrappers over DataFrame calls so jobs read as the steps
they perform; Catalyst still sees (and prunes, pushes down and merges) the
plain expressions underneath.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project(df: DataFrame, keep: Sequence[str | int] | None = None, drop: Sequence[str] = (),
            rename: Mapping[str, str] | None = None) -> DataFrame:
    """Keep columns (by name or 0-based position), drop others, rename some."""
    out = df
    if keep is not None:
        names = [df.columns[k] if isinstance(k, int) else k for k in keep]
        out = out.select(*names)
    if drop:
        out = out.drop(*drop)
    if rename:
        out = out.withColumnsRenamed(dict(rename))
    return out


def cast_except(df: DataFrame, keys: Sequence[str], to: str = "double", strict: bool = False) -> DataFrame:
    """Cast every non-key column to ``to`` in one projection (``try_cast`` unless ``strict``)."""
    return df.select(*[F.col(c) if c in keys else (F.col(c).cast(to) if strict else F.col(c).try_cast(to)).alias(c)
                       for c in df.columns])


def derive_columns(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Add or replace columns, keeping the rest."""
    return df.withColumns(dict(exprs))


def drop_headers(lines: DataFrame, marker: str, line_col: str = "line") -> DataFrame:
    """Drop every line that contains ``marker`` (repeated header lines included)."""
    return lines.filter(~F.col(line_col).contains(marker))


def filter_operating(df: DataFrame, bounds: Mapping[str, tuple]) -> DataFrame:
    """Keep rows within bounds: {column: (low, high)} with None for an open side; strict comparisons."""
    cond = F.lit(True)
    for c, (lo, hi) in bounds.items():
        if lo is not None:
            cond = cond & (F.col(c) > F.lit(lo))
        if hi is not None:
            cond = cond & (F.col(c) < F.lit(hi))
    return df.filter(cond)


def drop_sentinel(df: DataFrame, col: str, value: str = "N/V") -> DataFrame:
    """Drop rows whose ``col`` equals a placeholder value (nulls are kept)."""
    return df.filter(F.col(col).isNull() | (F.col(col) != F.lit(value)))


def drop_missing(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows with a null or NaN in any of ``cols``."""
    cond = F.lit(True)
    for c in cols:
        v = F.col(c)
        cond = cond & v.isNotNull() & ~F.isnan(v)
    return df.filter(cond)


def filter_rows(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Filter on a boolean column or SQL expression."""
    return df.filter(predicate)


def melt(df: DataFrame, ids: Sequence[str], variable: str = "variable", value: str = "value") -> DataFrame:
    """Wide to long: one (variable, value) row per non-id column."""
    values = [c for c in df.columns if c not in ids]
    return df.unpivot(list(ids), values, variable, value)


def take_rows(df: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Rows whose key is listed in ``ids``; a key listed twice returns its row twice."""
    return df.join(ids.select(key), key)


def exclude_rows(df: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Rows whose key is not listed in ``ids`` (the complement of a sample)."""
    return df.join(ids.select(key), key, "left_anti")


def align_columns(frames: Sequence[DataFrame], key: str | Sequence[str]) -> DataFrame:
    """Put the columns of several tables side by side on an explicit key (full outer join)."""
    out = frames[0]
    for f in frames[1:]:
        out = out.join(f, key, "full_outer")
    return out


def count_rows(df: DataFrame, where: Column | str | None = None) -> DataFrame:
    """One row: all rows, or those matching ``where``."""
    if where is None:
        return df.agg(F.count(F.lit(1)).alias("rows"))
    cond = F.expr(where) if isinstance(where, str) else where
    return df.agg(F.count_if(cond).alias("rows"))


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Rows per value of ``col`` (null is a value), most frequent first."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias("count")).orderBy(F.desc("count"), col)


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    return df.select(col).distinct()


def deduplicate(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Drop repeated rows (of ``cols`` only when given)."""
    return (df.select(*cols) if cols else df).distinct()


def first_rows(df: DataFrame, n: int, order: Sequence[Column | str]) -> DataFrame:
    """The first n rows in an explicit order (a per-partition top-n, then a merge of n rows each)."""
    return df.orderBy(*order).limit(n)


def union_rows(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack tables by column name, keeping duplicates."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def binarize(df: DataFrame, cols: Sequence[str], cut: float = 1.0, inclusive: bool = True) -> DataFrame:
    """Replace each column by 1 when >= cut (or > cut), else 0; nulls stay null."""
    def flag(c: str) -> Column:
        test = F.col(c) >= cut if inclusive else F.col(c) > cut
        return F.when(F.col(c).isNull(), F.lit(None)).otherwise(test.cast("int")).alias(c)
    return df.select(*[flag(c) if c in cols else F.col(c) for c in df.columns])


def assemble_features(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    """Pack numeric columns into one ML vector column."""
    from pyspark.ml.feature import VectorAssembler
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="keep").transform(df)
