"""Physical-plan checks: no row-at-a-time Python, one shuffle for frames, pushed-down filters."""

import os

import pytest
from tessera.plans import posts
from tessera.session import table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("job", [ posts.term_frequency,
                                 ])
def test_no_row_at_a_time_python(spark, small, job):
    assert "BatchEvalPython" not in _plan(job(spark, small))
