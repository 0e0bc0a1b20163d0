"""Whitening, phrases and toxic passages against direct versions. All rows and texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from pyspark.sql import functions as F

from tessera.llm.phrases import SAMPLE_SHARE, collocations
from tessera.llm.spectra import Spectrum
from tessera.llm.toxicity import learn_toxicity, score_toxicity, segments
from tessera.llm.whitening import fit_whitening, whiten


@pytest.mark.parametrize("kind", ["plain", "whole numbers", "flat", "repeated"])
def test_rank_one_updates_equal_a_full_decomposition(kind):
    x = np.random.default_rng(4).normal(size=(60, 12)) * np.arange(1, 13) ** 2
    x = {"plain": x, "whole numbers": np.floor(x), "flat": x * (np.arange(12) > 5), "repeated": np.repeat(x[:5], 9, axis=0)}[kind]
    parts = []
    for rows in (x[:30], x[30:]):
        spectrum = Spectrum.empty(12)
        for row in rows:
            spectrum = spectrum.add(row)
        parts.append(spectrum)
    found, full = parts[0].merge(parts[1]), x.T @ x
    assert np.allclose(found.values, np.linalg.eigvalsh(full), atol=1e-12 * np.abs(full).max())
    assert np.allclose(found.vectors.T @ found.vectors, np.eye(12), atol=1e-12)
    assert np.allclose(found.vectors * found.values @ found.vectors.T, full, atol=1e-12 * np.abs(full).max())


def test_whitened_vectors_have_unit_covariance(spark):
    rng = np.random.default_rng(6)
    x = (rng.normal(size=(900, 5)) @ rng.normal(size=(5, 8))).astype("f4") + 300
    x[:, 3] = 2.5
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)]
    odd = [(2000, None, "x"), (2001, [1.0, None] + [0.0] * 6, "x"), (2002, [float("nan")] * 8, "x"), (2003, [float("inf")] * 8, None)]
    schema = "vec_id long, embedding array<float>, deviation string"
    df = spark.createDataFrame(rows + odd, schema).repartition(20)
    model = fit_whitening(df)
    found = whiten(df, model).orderBy("vec_id").toPandas()
    y = np.floor(64 * x.astype(float)).astype(np.int64)
    offsets = len(y) * y - y.sum(axis=0)
    assert found.vec_id.tolist() == list(range(900)) and found.deviation.tolist() == (offsets ** 2).sum(axis=1).tolist()
    w = np.stack(found.whitened)
    assert np.allclose(np.cov(w.T, bias=True), np.eye(w.shape[1]), atol=1e-9) and model.identity_error < 1e-9
    values = np.linalg.eigvalsh(np.cov(y.T, bias=True))[::-1]
    assert np.allclose(model.variances, values[:len(model.variances)], rtol=1e-8) and len(model.variances) == 7
    for none in (df.limit(0), df.where("vec_id >= 2000"), df.where("vec_id = 1")):
        assert not whiten(none, fit_whitening(none)).where(F.size("whitened") > 0).count()


def direct_collocations(docs, least):
    """Counts in plain Python."""
    counts, out = defaultdict(Counter), []
    for lang, text in docs:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            for k in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    for lang, c in counts.items():
        phrases_ = {p: a for p, a in c.items() if len(p) > 1 and a >= least}
        inside = {q for p, a in phrases_.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= 50 * c[q]}
        n, rows = sum(a for p, a in c.items() if len(p) == 1), []
        for p in phrases_.keys() - inside:
            score, k = min((10 ** 6 * c[p] ** 2 // (c[p[:k]] * c[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -c[p], " ".join(p).encode(), c[p[:k]], c[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(rows), start=1)]
    return sorted(out)


@pytest.mark.parametrize("filter_bits", [26, 9])
def test_phrases_equal_direct_counts(spark, filter_bits):
    draw, words = random.Random(9), ["New", "york", "é", "ÀB", "the", "of", "x-y", "　", "city", "#1", "a"]
    texts = [" ".join(draw.choices(words, weights=range(11, 0, -1), k=draw.randint(0, 40))) + draw.choice([".", "!", "\n", "\t"]) * 2
             + "new york city" for _ in range(150)]
    rows = [(i, ("en", "fr", None)[i % 3], t, i) for i, t in enumerate(texts)]
    rows += [(500, "en", None, 1), (501, "de", "", 1), (502, "en", "on and on " * 20_000, 1), rows[3], rows[3]]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, size int").repartition(5)
    assert sorted(map(tuple, collocations(docs, 10, filter_bits=filter_bits).collect())) == direct_collocations([r[1:3] for r in rows], 10)
    assert collocations(docs.limit(0)).count() == 0


def test_phrases_missing_from_the_sample_are_counted(spark):
    """Frequent triples stand outside the sample, whose many pairs of few words fill half of the pairs' bitmap."""
    draw = random.Random(3)
    ids = spark.range(900).where(F.pmod(F.xxhash64(F.lit(12), "id"), F.lit(SAMPLE_SHARE)) == 0)
    sampled = {row[0] for row in ids.collect()}
    rows = [(i, "en", " ".join(draw.choices("abcdefghijklmnop", k=40)) if i in sampled else "x{0} y{0} z{0}".format(i % 40)) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    assert sorted(map(tuple, collocations(docs, 10, filter_bits=9).collect())) == direct_collocations([r[1:] for r in rows], 10)


def test_segments_are_the_maximal_ones():
    def direct(scores, a, b):
        """The best stretch, then those of what is left on both sides."""
        stretches = [(sum(scores[i:j]), i - j, i, j) for i in range(a, b) for j in range(i + 1, b + 1)]
        best = max(stretches, default=(0,))
        return [*direct(scores, a, best[2]), (*best[2:], best[0]), *direct(scores, best[3], b)] if best[0] > 0 else []

    draw = random.Random(2)
    for _ in range(300):
        scores = [draw.uniform(-1, 1) for _ in range(draw.randint(0, 14))]
        found, expected = segments(np.array(scores)), direct(scores, 0, len(scores))
        assert [s[:2] for s in found] == [s[:2] for s in expected]
        assert [s[2] for s in found] == pytest.approx([s[2] for s in expected])


def test_toxic_texts_held_out_from_learning_are_found(spark):
    draw = random.Random(12)
    vocabulary = ["".join(draw.choices("aeioubdfglmnrst", k=draw.randint(2, 7))) for _ in range(2000)]
    bad = ["zorkface", "blugh", "quibbler", "zorkish", "fnord"]  # insults invented for the test
    rows, labels = [], []
    for i in range(900):
        words = draw.choices(vocabulary, k=draw.choice([20, 80, 300]))
        if i % 6 == 0:
            for at in range(3):
                words[draw.randrange(len(words))] = draw.choice(bad) + draw.choice(["", ",", "!"])
        rows.append((i, " ".join(words), i))
        labels.append((i, int(i % 6 == 0)))
    rows += [(5000, None, 0), (5001, "", 0), (5002, " ".join(vocabulary) * 60, 0), (5003, "same word " * 5000, 0), (5004, "You " + " ".join(bad), 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int").repartition(4)
    known = spark.createDataFrame([*labels, (5000, None), (5001, None)], "doc_id long, toxic int")
    model = learn_toxicity(docs, known, F.col("doc_id") % 5 != 0)
    found = {r["doc_id"]: r for r in score_toxicity(docs, model).collect()}
    held_out = [(found[i]["score"] >= 0.5, bool(toxic)) for i, toxic in labels if i % 5 == 0]
    assert len(found) == len(rows) and sum(a == b for a, b in held_out) >= 0.97 * len(held_out)
    assert [found[i]["score"] >= 0.5 for i in range(5000, 5005)] == [False] * 4 + [True]
    assert "zorkface" in found[5004]["passages"][0]["text"]
    nothing = learn_toxicity(docs, known.limit(0), F.lit(True))
    assert max(r["score"] for r in score_toxicity(docs, nothing).collect()) < 1e-9
    assert score_toxicity(docs.limit(0), model).count() == 0
