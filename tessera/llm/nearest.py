"""Exact top-k search of a stated query set against all vectors, in blocks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.cover_tree import dual_search
from tessera.llm.store import store

SCALE = 64
DATA_BLOCK = 8_192
QUERY_BLOCK = 2_048


def scaled_vectors(embeddings: DataFrame) -> DataFrame:
    """vec_id and v, the components times ``SCALE`` rounded down, as packed doubles.

    Vectors that are null, or hold a null or non-finite component, are left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = [], []
            for vec_id, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if value.is_valid and not value.values.null_count:
                    x = np.floor(SCALE * value.values.to_numpy().astype(float))
                    if np.isfinite(x).all():
                        ids.append(vec_id)
                        rows.append(x.tobytes())
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(rows, pa.binary())], ["vec_id", "v"])

    return embeddings.select(F.col("vec_id").cast("long"), "embedding").where("vec_id is not null").mapInArrow(
        run, "vec_id long, v binary")


def _matrix(rows: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled with zeros, which add nothing to a product."""
    out = np.zeros((len(rows), width))
    for i, row in enumerate(rows):
        x = np.frombuffer(row)
        out[i, :len(x)] = x
    return out


def top_products(embeddings: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """For each query row its k highest integer inner products with other rows: query_id, rank, vec_id, score.

    Ties go to the smaller vec_id.  Scores are exact below 2**53.  All rows are hashed to blocks of about
    ``DATA_BLOCK``; each meets each block of about ``QUERY_BLOCK`` queries in one task, and the k best
    of each are ranked at the end.
    """
    vectors = store(scaled_vectors(embeddings), "vectors")
    queries = vectors.where(is_query)
    blocks, query_blocks = (max(1, -(-df.count() // size)) for df, size in ((vectors, DATA_BLOCK), (queries, QUERY_BLOCK)))

    def block(seed: int, n: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), "vec_id"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    data = vectors.select("vec_id", "v", block(1, blocks).alias("b"), every(query_blocks).alias("q"))
    asked = queries.select("vec_id", "v", every(blocks).alias("b"), block(2, query_blocks).alias("q"))

    def run(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        width = max((len(v) // 8 for frame in (left, right) for v in frame["v"]), default=0)
        query_ids = left["vec_id"].to_numpy(np.int64)
        top = dual_search(_matrix(left["v"], width), query_ids, _matrix(right["v"], width),
                          right["vec_id"].to_numpy(np.int64), k)
        found = np.isfinite(top.scores)
        return pd.DataFrame({"query_id": np.repeat(query_ids, found.sum(axis=1)), "vec_id": top.ids[found],
                             "score": top.scores[found].astype(np.int64)})

    found = asked.groupBy("b", "q").cogroup(data.groupBy("b", "q")).applyInPandas(
        run, "query_id long, vec_id long, score long")
    best = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", best).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
