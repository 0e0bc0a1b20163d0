"""Topic model: planted topics are found, kept and given to the documents they were planted in."""

import numpy as np

from tessera.models.topics import TopicModel, digamma, fit_topics, topic_mixtures


def _planted(spark, n=120):
    """Documents of terms 0 to 4 or of terms 5 to 9, and one without terms."""
    rows = [(i, [5 * (i % 2) + (i // 2 + j) % 5 for j in range(3)], [1.0, 2.0, 3.0]) for i in range(n)]
    return spark.createDataFrame([*rows, (n, [], [])], "id int, terms array<int>, weights array<double>")


def test_planted_topics_are_found_and_kept(spark, tmp_path):
    docs = _planted(spark)
    model = fit_topics(docs, 10, 2, 40, 3, doc_prior=1.1)
    assert abs(model.counts.sum() - 120 * 6) < 1e-6
    of_topic = model.counts / model.counts.sum(axis=0)
    low = int(of_topic[0].argmax())
    assert of_topic[:5, low].sum() > 0.99 and of_topic[5:, 1 - low].sum() > 0.99
    # Terms are equally frequent within a topic, so every unit of weight has a probability near 1/5.
    assert abs(model.log_likelihood / 720 - np.log(1 / 5)) < 0.05
    model.save(spark, str(tmp_path / "model"))
    again = TopicModel.load(spark, str(tmp_path / "model"))
    assert np.array_equal(again.counts, model.counts) and again.log_likelihood == model.log_likelihood
    found = {r["id"]: r["mixture"] for r in topic_mixtures(again, docs, ["id"]).collect()}
    assert sorted(found) == list(range(120))
    assert all(int(np.argmax(m)) == (low if i % 2 == 0 else 1 - low) and abs(sum(m) - 1) < 1e-9 for i, m in found.items())


def test_digamma():
    assert np.allclose(digamma(np.array([0.5, 1.0, 10.0])), [-1.9635100260214235, -0.5772156649015329, 2.251752589066721], atol=1e-12)
