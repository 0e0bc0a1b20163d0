"""Intermediate tables in the shared work folder, so that lost executors cost only their own tasks."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tessera.session import work_dir


def fresh_path(spark: SparkSession, kind: str) -> str:
    """A path in the work folder that no other run uses."""
    return f"{work_dir(spark)}/llm/{kind}-{uuid.uuid4().hex}"


def store(df: DataFrame, kind: str) -> DataFrame:
    """Write ``df`` once as Parquet and return the stored table."""
    path = fresh_path(df.sparkSession, kind)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
