"""Quality scores learnt from trusted good texts and unlabelled web text.

No bad example is needed.  With class prior p the risk of a classifier g is

    R = p E+[l(g)] + max(0, Eu[l(-g)] - p E+[l(-g)])

over positives (+) and unlabelled texts (u); the clamped part estimates the risk on the bad texts,
which cannot be negative.  The prior comes from the unlabelled texts themselves: of the regions where
a first classifier finds few good texts, the one that bounds their share most tightly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.statistics import text_counts
from tessera.llm.words import text_slices

SAMPLE = 12_000
STEPS = 1_500
SMOOTHING = 8.0


def text_features(texts: list[bytes]) -> np.ndarray:
    """Rates a word of each text's counts, on log scales, shrunk towards common values for short texts."""
    c = {k: v.astype(float) for k, v in text_counts(texts).items()}
    words = c["n_words"] + SMOOTHING

    def rate(name: str, usual: float, of: np.ndarray = words) -> np.ndarray:
        return np.log(0.02 + (c[name] + usual * SMOOTHING) / of)

    letters = c["n_upper"] + c["n_lower"] + 5 * SMOOTHING
    return np.stack([
        rate("word_chars", 5.0), rate("n_symbols", 0.0), rate("n_marks", 0.14), rate("n_exclaims", 0.0),
        rate("n_digits", 0.0), rate("n_wide", 0.0), rate("n_repeat_words", 0.0), rate("n_distinct_words", 0.9),
        rate("n_dup_lines", 0.0, c["n_lines"] + SMOOTHING), rate("n_lines", 0.03), rate("n_upper", 0.4, letters),
    ], axis=1)


@dataclass(frozen=True)
class QualityModel:
    """A linear score over standardised features and their squares."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    prior: float

    def expand(self, features: np.ndarray) -> np.ndarray:
        z = np.clip((features - self.centre) / self.scale, -6, 6)
        return np.concatenate((z, z * z / 6, np.ones((len(z), 1))), axis=1)

    def scores(self, texts: list[bytes]) -> np.ndarray:
        return _sigmoid(self.expand(text_features(texts)) @ self.weights)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _minimise(positive: np.ndarray, unlabelled: np.ndarray, prior: float | None) -> np.ndarray:
    """Full-batch Adam on the non-negative risk with the sigmoid loss; without a prior, positives against the rest."""
    w, m, v = (np.zeros(positive.shape[1]) for _ in range(3))
    for t in range(1, STEPS + 1):
        gp, gu = _sigmoid(positive @ w), _sigmoid(unlabelled @ w)
        if prior is None:
            grad = -((1 - gp) @ positive) / len(gp) + (gu @ unlabelled) / len(gu)
        else:
            slope_p, slope_u = (gp * (1 - gp)) @ positive / len(gp), (gu * (1 - gu)) @ unlabelled / len(gu)
            bad_risk = gu.mean() - prior * gp.mean()
            # A negative estimate means overfitting: step back from it instead of following it.
            grad = -prior * slope_p + (slope_u - prior * slope_p) if bad_risk >= 0 else prior * slope_p - slope_u
        grad = grad + 1e-4 * w
        m, v = 0.9 * m + 0.1 * grad, 0.999 * v + 0.001 * grad * grad
        w = w - 0.02 * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.999 ** t)) + 1e-8)
    return w


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of good texts among the unlabelled, from scores of a classifier of positives against unlabelled.

    In the top scores the unlabelled texts are nearly all good, so the ratio of the two tails there
    bounds the share; the smallest ratio with a margin for sampling noise is taken.
    """
    cuts = np.quantile(positive, np.linspace(0.0, 0.9, 91))
    p = np.array([(positive >= c).mean() for c in cuts])
    u = np.array([(unlabelled >= c).mean() for c in cuts])
    noise = np.sqrt(np.log(200) / (2 * len(positive))) + np.sqrt(np.log(200) / (2 * len(unlabelled)))
    best = int(np.argmin((u + noise) / p))
    return float(np.clip(u[best] / p[best], 0.01, 0.99))


def fit_quality(positive: np.ndarray, unlabelled: np.ndarray) -> QualityModel:
    """Fit on feature rows; without positives or unlabelled texts every text scores 1/2."""
    known = np.concatenate((positive, unlabelled))
    n = known.shape[1]
    if not len(positive) or not len(unlabelled):
        return QualityModel(np.zeros(n), np.ones(n), np.zeros(2 * n + 1), 0.5)
    shell = QualityModel(np.median(positive, axis=0), positive.std(axis=0) + 0.15, np.zeros(0), 0.5)
    xp, xu = shell.expand(positive), shell.expand(unlabelled)
    first = _minimise(xp, xu, None)
    prior = estimate_prior(xp @ first, xu @ first)
    return QualityModel(shell.centre, shell.scale, _minimise(xp, xu, prior), prior)


def learn_quality(docs: DataFrame, positives: DataFrame, learn: Column, sample: int = SAMPLE) -> QualityModel:
    """Fit on at most about ``sample`` trusted texts and as many others, drawn by a hash of doc_id.

    ``docs`` has doc_id and text, ``positives`` the doc_ids of trusted texts; only rows where ``learn``
    holds are used.  The ids drawn are broadcast, about 2 * ``sample`` of them.
    """
    keys = docs.where(learn).select("doc_id").join(positives.select("doc_id").distinct().withColumn("_good", F.lit(True)),
                                                   "doc_id", "left").withColumn("_good", F.col("_good").isNotNull())
    counts = {r["_good"]: r["count"] for r in keys.groupBy("_good").count().collect()}
    draw = F.pmod(F.xxhash64(F.lit(5), "doc_id"), F.lit(1_000_000))
    keep = F.lit(False)
    for good, n in counts.items():
        keep = keep | ((F.col("_good") == good) & (draw < int(1_000_000 * min(1.0, sample / n))))
    chosen = keys.where(keep).dropDuplicates(["doc_id"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_slices(batch):
                yield pa.record_batch([rows.column("_good"), pa.array(list(text_features(texts)))], ["good", "x"])

    found = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "_good")
             .mapInArrow(run, "good boolean, x array<double>").toPandas())
    x = np.stack(found["x"]) if len(found) else text_features([b""])[:0]
    good = found["good"].to_numpy(bool)
    return fit_quality(x[good], x[~good])


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and score (0 to 1) of every whole text; null texts score as empty ones."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_slices(batch):
                yield pa.record_batch([rows.column("doc_id"), pa.array(shared.value.scores(texts))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")
