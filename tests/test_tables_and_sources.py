import io
import os
import tempfile
import zipfile

import pytest
from pyspark.sql import functions as F

from tessera.operators import evaluation, tables


def test_table_operators(spark):
    df = spark.createDataFrame([("a", "1.5", "N/V"), ("b", "x", "m1"), ("c", "2", None)], "k string, v string, m string")
    cast = tables.cast_except(df.drop("m"), ["k"])
    assert [r["v"] for r in cast.orderBy("k").collect()] == [1.5, None, 2.0]
    assert tables.drop_sentinel(df, "m").count() == 2
    assert tables.project(df, keep=[0, "m"], rename={"m": "model"}).columns == ["k", "model"]
    long = tables.melt(df, ["k"])
    assert long.count() == 6 and set(long.columns) == {"k", "variable", "value"}
    ids = spark.createDataFrame([("a",), ("a",)], "k string")
    assert tables.take_rows(df, ids, "k").count() == 2
    assert tables.exclude_rows(df, ids, "k").count() == 2
    flags = tables.binarize(spark.createDataFrame([(0.0,), (1.0,), (None,)], "x double"), ["x"])
    assert [r["x"] for r in flags.collect()] == [0, 1, None]


def test_evaluation_helpers(spark):
    df = spark.createDataFrame([("a", "a", 0.9, True), ("a", "b", 0.4, True), ("b", "b", 0.2, False),
                                ("b", "b", 0.4, False)], "y string, p string, s double, pos boolean")
    assert evaluation.accuracy(df, "y", "p").first()["accuracy"] == pytest.approx(0.75)
    pr = {r["class"]: r for r in evaluation.precision_recall(df, "y", "p").collect()}
    assert pr["a"]["precision"] == 1.0 and pr["a"]["recall"] == 0.5 and pr["b"]["support"] == 2
    roc = evaluation.roc_curve(df, "pos", "s").orderBy(F.desc("threshold")).collect()
    assert [(r["tpr"], r["fpr"]) for r in roc] == [(0.5, 0.0), (1.0, 0.5), (1.0, 1.0)]
