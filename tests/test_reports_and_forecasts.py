"""Rule reduction, power shortfalls, match probabilities, faults, forecasts and monthly topics: worked cases and laws."""

import os

import pytest
from pyspark.sql import functions as F
from tessera.plans import deal_models, posts


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def _write_comparisons(spark, folder, flipped=()):
    """Made-up comparison lines: matches mostly score high; every seventh line lacks a score."""
    lines = []
    for i in range(600):
        match = i % 5 == 0
        scores = [str(round((0.75 if match else 0.3) + (i * (p + 3) % 17) / 50, 3)) for p in range(9)]
        if i % 7 == 0:
            scores[i % 9] = "?"
        flag = match != (i in flipped)
        lines.append(("b", i, f"{i // 2},{i // 2 + 1000},{','.join(scores)},{str(flag).upper()}"))
    spark.createDataFrame(lines, "block string, line_no int, line string").write.parquet(f"{folder}/comparison_lines.parquet")
    return str(folder)


def test_new_deals_get_forecasts_where_their_categories_are_known(spark, small):
    found = deal_models.forecast_new_deals(spark, small, since="2014-06-01 00:00:00").collect()
    given = {r["opp_id"]: r for r in deal_models.deals(spark, small).where("created_at >= '2014-06-01'").collect()}
    assert {r["opp_id"] for r in found} == set(given) and len(found) == len(given)
    for r in found:
        for column, used in (("won_by_category", deal_models.CATEGORY_FEATURES), ("won_by_stages", ("deal_type", "primary_competitor"))):
            assert (r[column] is None) == any(given[r["opp_id"]][c] is None for c in used)
            assert r[column] is None or 0 <= r[column] <= 1


def test_monthly_shares_of_topics_add_up(spark, small):
    months = posts.topics_by_month(spark, small).groupBy("month").agg(
        F.count_distinct("topic").alias("topics"), F.sum("share").alias("share"), F.count_distinct("posts").alias("sizes")).collect()
    assert months and all(r["topics"] == 20 and r["sizes"] == 1 and abs(r["share"] - 1) < 1e-9 for r in months)
