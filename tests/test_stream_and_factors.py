import math
import os

import pytest


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_bootstrap_network_beats_the_most_common_status(spark, small):
    from tessera.plans import deal_models
    found = deal_models.deal_stage_bootstrap_network(spark, small).first()
    assert found["bootstrap_rows"] == 300_000 and found["test_rows"] > 0
    frame = deal_models._split(deal_models.stage_frame(spark, small)).filter("test")
    common = max(r["count"] for r in frame.groupBy("status").count().collect())
    assert found["accuracy"] >= common / found["test_rows"]


def test_topic_terms_are_weighted_vocabulary_terms(spark, small):
    from pyspark.sql import functions as F

    from tessera.plans import posts
    topics = posts.post_topic_terms(spark, small)
    vocab = posts.vocabulary(spark, small)
    joined = topics.join(vocab, "term", "left")
    assert joined.filter(F.col("doc_freq").isNull() | (F.col("doc_freq") < 10)).count() == 0
    assert topics.groupBy("topic", "term").count().filter("count > 1").count() == 0
    assert topics.filter((F.col("weight") <= 0) | (F.col("weight") > 1)).count() == 0
    per_topic = topics.groupBy("topic").agg(F.sum("weight").alias("w")).collect()
    assert all(r["w"] <= 1 + 1e-9 for r in per_topic)


def test_cluster_cost_beats_one_cluster_at_the_mean(spark, small):
    from pyspark.sql import functions as F

    from tessera.plans import posts
    clusters = posts.document_clusters(spark, small)
    total = clusters.agg(F.sum("cost")).first()[0]
    assert clusters.filter(F.col("cost") < 0).count() == 0
    weights = posts.tf_idf(spark, small)
    n_docs = clusters.count()
    sum_sq = weights.agg(F.sum(F.col("weight") * F.col("weight"))).first()[0]
    mean_sq = weights.groupBy("term").agg((F.sum("weight") / n_docs).alias("m")) \
        .agg(F.sum(F.col("m") * F.col("m"))).first()[0]
    assert total <= sum_sq - n_docs * mean_sq + 1e-6 * max(sum_sq, 1.0)
