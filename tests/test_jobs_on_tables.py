"""Jobs over the small sample tables: laws that must hold whatever the data."""

import os

import pytest
from pyspark.sql import functions as F

from tessera.plans import deals


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_holdout_split_is_exact(spark, small):
    split = deals.deal_holdout_split(spark, small, n=100, seed=3)
    assert split.filter("role = 'train'").count() == 100
    again = deals.deal_holdout_split(spark, small, n=100, seed=3)
    assert split.exceptAll(again).count() == 0
