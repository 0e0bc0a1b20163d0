import pytest
from pyspark.sql import functions as F

from tessera.functions.distributions import f_upper_tail, t_quantile
from tessera.operators.stats import elementary_symmetric, equal_width_bins


def test_symmetric_features_worked_case(spark):
    df = spark.createDataFrame([(5.1, 3.5, 1.4, 0.2)], "a double, b double, c double, d double")
    r = df.select(*elementary_symmetric(["a", "b", "c", "d"])).first()
    assert [r["d1"], r["d2"], r["d3"], r["d4"]] == pytest.approx([10.2, 31.89, 30.968, 4.998])


def test_equal_width_bins_are_right_closed(spark):
    df = spark.createDataFrame([(float(v),) for v in [0, 1, 2, 3, 4]] + [(None,)], "v double")
    got = {r["v"]: r["bin"] for r in equal_width_bins(df, "v", 4).collect()}
    assert got == {0.0: 1, 1.0: 1, 2.0: 2, 3.0: 3, 4.0: 4, None: None}


def test_distribution_functions():
    assert t_quantile(0.975, 10) == pytest.approx(2.228138852, rel=1e-8)
    assert t_quantile(0.975, 1) == pytest.approx(12.70620474, rel=1e-8)
    assert f_upper_tail(4.0, 1, 10) == pytest.approx(0.07339, abs=1e-4)
    assert f_upper_tail(0.0, 1, 10) == 1.0
