"""Quality rules: base limits on words, then robust multivariate outliers per language and source.

Each group's centre and scatter come from its minimum-covariance-determinant subset: the share ``CORE``
of its statistic vectors with the tightest scatter.  Equal vectors count once, so that copies of one text,
however many, can't pull the estimate towards themselves.  Starts are searched on a bounded draw of each
group; concentration steps over all its vectors then refine them.
"""

from __future__ import annotations

from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.statistics import text_counts
from tessera.llm.store import store
from tessera.llm.words import text_slices

CORE = 0.5
DRAW = 1_000
SMALLEST = 50
STARTS = 30
STEPS = 3
TAIL = 1e-9
SMOOTHING = 50.0
#: Scatter that every statistic has at least, as a standard deviation on its scale.
FLOORS = np.array([0.05, 0.25, 0.25, 0.25, 0.10, 0.15])
DIMENSIONS = len(FLOORS)
BASE = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
PAIRS = [(i, j) for i in range(DIMENSIONS) for j in range(i, DIMENSIONS)]


def statistic_vectors(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Log rates of each text, shrunk towards usual values by ``SMOOTHING`` words so that short texts aren't noisy.

    They are rounded, so that equal counts give equal vectors.
    """
    c = {k: v.astype(float) for k, v in counts.items()}
    words = c["n_words"] + SMOOTHING
    return np.stack([
        np.log((c["word_chars"] + 5 * SMOOTHING) / words),
        np.log(0.05 + c["n_symbols"] / words),
        np.log(0.05 + c["n_repeat_words"] / words),
        np.log(0.05 + c["n_exclaims"] / words),
        np.log((c["n_distinct_words"] + 0.8 * SMOOTHING) / words),
        np.log((c["n_upper"] + 0.4 * SMOOTHING) / words),
    ], axis=1).round(9)


def chi_square_quantile(p: float, k: int) -> float:
    """Wilson and Hilferty's approximation."""
    return k * (1 - 2 / (9 * k) + NormalDist().inv_cdf(p) * (2 / (9 * k)) ** 0.5) ** 3


def _estimate(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return rows.mean(axis=0), np.cov(rows.T, bias=True) + np.diag(FLOORS ** 2)


def _distances(rows: np.ndarray, centre: np.ndarray, scatter: np.ndarray) -> np.ndarray:
    away = rows - centre
    return np.einsum("ij,ij->i", away @ np.linalg.inv(scatter), away)


def tightest_core(rows: np.ndarray, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Centre and scatter of the best of ``STARTS`` random starts, each refined by concentration steps."""
    core, random, best = max(DIMENSIONS + 1, int(CORE * len(rows))), np.random.default_rng(seed), None
    for _ in range(STARTS):
        centre, scatter = _estimate(rows[random.choice(len(rows), min(len(rows), DIMENSIONS + 1), replace=False)])
        for _ in range(4):
            centre, scatter = _estimate(rows[np.argsort(_distances(rows, centre, scatter), kind="stable")[:core]])
        size = np.linalg.slogdet(scatter)[1]
        if best is None or size < best[0] - 1e-12:
            best = size, centre, scatter
    return best[1], best[2]


def measure(docs: DataFrame) -> DataFrame:
    """The base counts and the statistic vector x of every whole text, with doc_id, lang and source."""
    names = ["doc_id", "lang", "source", *BASE, "x"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_slices(batch):
                counts = text_counts(texts)
                yield pa.record_batch([*(rows.column(n) for n in names[:3]), *(pa.array(counts[n]) for n in BASE),
                                       pa.array(list(statistic_vectors(counts)), pa.list_(pa.float64()))], names)

    return docs.select(F.col("doc_id").cast("long"), "text", "lang", "source").mapInArrow(
        run, f"doc_id long, lang string, source string, {', '.join(f'{n} long' for n in BASE)}, x array<double>")


def _squared_distance() -> Column:
    """Mahalanobis distance of x from ``centre`` by the inverse scatter, whose upper triangle is ``inverse``."""
    away = [F.col("x")[i] - F.col("centre")[i] for i in range(DIMENSIONS)]
    return sum((1 if i == j else 2) * F.col("inverse")[k] * away[i] * away[j] for k, (i, j) in enumerate(PAIRS))


_MODEL = "group long, centre array<double>, inverse array<double>"


def _model_rows(groups: list[int], estimates: list[tuple[np.ndarray, np.ndarray]]) -> pd.DataFrame:
    upper = tuple(np.array(PAIRS).T)
    return pd.DataFrame({"group": groups, "centre": [c for c, _ in estimates],
                         "inverse": [np.linalg.inv(s)[upper] for _, s in estimates]})


def _starts(vectors: DataFrame) -> DataFrame:
    """A first estimate for each group from a draw of about ``DRAW`` of its vectors."""
    share = F.least(F.lit(1.0), DRAW / F.col("members")) * (1 << 30)
    drawn = (vectors.join(vectors.groupBy("group").agg(F.count(F.lit(1)).alias("members")), "group")
             .withColumn("draw", F.xxhash64(F.lit(3), "x")).where(F.pmod("draw", F.lit(1 << 30)) < share))

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        x = np.stack(frame.sort_values("draw")["x"])
        return _model_rows([frame["group"].iloc[0]], [tightest_core(x)])

    return drawn.select("group", "draw", "x").groupBy("group").applyInPandas(run, _MODEL)


def _concentrate(vectors: DataFrame, model: DataFrame) -> DataFrame:
    """One concentration step: estimate each group anew from its ``CORE`` nearest vectors."""
    near = store(vectors.join(model, "group").select("group", "x", _squared_distance().alias("d")), "outlier-distances")
    cut = near.groupBy("group").agg(F.percentile_approx("d", CORE, 10_000).alias("cut"))
    moments = [F.sum(F.col("x")[i]) for i in range(DIMENSIONS)] + [F.sum(F.col("x")[i] * F.col("x")[j]) for i, j in PAIRS]
    sums = (near.join(cut, "group").where(F.col("d") <= F.col("cut")).groupBy("group")
            .agg(F.count(F.lit(1)).alias("n"), F.array(*moments).alias("sums")))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = []
            for n, values in zip(frame["n"], frame["sums"], strict=True):
                centre, second = values[:DIMENSIONS] / n, np.zeros((DIMENSIONS, DIMENSIONS))
                for (i, j), v in zip(PAIRS, values[DIMENSIONS:] / n, strict=True):
                    second[i, j] = second[j, i] = v - centre[i] * centre[j]
                found.append((centre, second + np.diag(FLOORS ** 2)))
            if found:
                yield _model_rows(frame["group"].tolist(), found)

    return store(sums.mapInPandas(run, _MODEL), "outlier-model")


def judge_documents(docs: DataFrame) -> DataFrame:
    """doc_id, the base counts, base_failed, distance and kept for every document (doc_id, text, lang, source).

    Fewer than 20 words, or more than 30 % of words in repeated runs, fail the base limits.  Texts that
    pass are held against the others of their language and source (null is a value of its own); groups
    with fewer than ``SMALLEST`` of them share one estimate.
    """
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    measured = store(measure(docs).withColumn("base_failed", failed), "text-statistics")
    passed = measured.where("not base_failed")
    sizes = (passed.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("members"))
             .withColumn("group", F.when(F.col("members") >= SMALLEST,
                                         F.xxhash64(F.to_json(F.struct("lang", "source")))).otherwise(F.lit(0))))
    sizes = store(sizes.withColumnsRenamed({"lang": "_l", "source": "_s"}), "outlier-groups")
    same = F.col("lang").eqNullSafe(F.col("_l")) & F.col("source").eqNullSafe(F.col("_s"))
    vectors = store(passed.join(sizes, same).select("group", "x").distinct(), "outlier-vectors")
    model = store(_starts(vectors), "outlier-model")
    for _ in range(STEPS):
        model = _concentrate(vectors, model)
    # The core's edge must lie where it does for normal data: that scales its scatter to the whole group's.
    edge = (vectors.join(model, "group").groupBy("group")
            .agg((F.percentile_approx(_squared_distance(), CORE, 10_000) / chi_square_quantile(CORE, DIMENSIONS)).alias("scale")))
    limits = model.join(edge, "group").join(sizes.select("group", "_l", "_s"), "group")
    distance = _squared_distance() / F.greatest(F.col("scale"), F.lit(1.0))
    near = F.col("distance") <= chi_square_quantile(1 - TAIL, DIMENSIONS)
    return (measured.join(limits, same, "left").withColumn("distance", distance)
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(near, F.lit(True)))
            .select("doc_id", *BASE, "base_failed", "kept", "distance"))

