"""Topics of weighted documents, fitted by expectation-maximisation.

Every topic is a distribution over terms and every document a mixture of
topics.  A step deals each weight out to the topics by what is known of its
document and its term (latent Dirichlet allocation, maximum a posteriori), and
adds the shares up again.  Documents stay where they are: they are packed into
blocks once, each block carries its own documents' counts from step to step,
and only sums by term, as large as the vocabulary, leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.session import cut_lineage

#: Weights that one task deals out in a step, and those that it holds expanded to all topics at once.
TASK_WEIGHTS = 1_000_000
BLOCK_WEIGHTS = 1 << 12
#: Terms whose sums are added up together.
PIECE = 4_096
#: A document's mixture is final once its topics' counts change by less than this on average.
SETTLED = 1e-3

_PACKED = "lengths binary, terms binary, places binary, weights binary"
_STEP = f"block long, {_PACKED}, counts binary, piece int, sums binary, fit double"
_COLUMNS = ["block", "lengths", "terms", "places", "weights", "counts", "piece", "sums", "fit"]


@dataclass(frozen=True)
class TopicModel:
    """Weight of each term in each topic (terms x topics), and the log likelihood of the documents it was fitted on."""

    counts: np.ndarray
    log_likelihood: float
    doc_prior: float

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as two tables under ``path``; the summary comes last."""
        rows = pd.DataFrame({"term_index": np.arange(len(self.counts), dtype=np.int32), "counts": self.counts.tolist()})
        spark.createDataFrame(rows, "term_index int, counts array<double>").write.mode("overwrite").parquet(f"{path}/terms")
        summary = [(self.counts.shape[1], self.log_likelihood, self.doc_prior)]
        spark.createDataFrame(summary, "topics int, log_likelihood double, doc_prior double") \
            .write.mode("overwrite").parquet(f"{path}/summary")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TopicModel:
        summary = spark.read.parquet(f"{path}/summary").first()
        rows = spark.read.parquet(f"{path}/terms").toPandas().sort_values("term_index")
        counts = np.array(rows["counts"].tolist(), dtype=float).reshape(-1, summary["topics"])
        return cls(counts, summary["log_likelihood"], summary["doc_prior"])


def _documents(batch: pa.RecordBatch) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """A batch in runs of at most ``BLOCK_WEIGHTS`` weights, or one document: rows, lengths, terms and weights."""
    lengths = batch.column("terms").value_lengths().to_numpy(zero_copy_only=False)
    terms, weights = (batch.column(c).flatten().to_numpy(zero_copy_only=False) for c in ("terms", "weights"))
    ends = np.concatenate([[0], np.cumsum(lengths)])
    row = 0
    while row < len(lengths):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + BLOCK_WEIGHTS, side="right")) - 1)
        yield slice(row, stop), lengths[row:stop], terms[ends[row]:ends[stop]], weights[ends[row]:ends[stop]]
        row = stop


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, lengths, terms, weights in _documents(batch):
            distinct, places = np.unique(terms, return_inverse=True)
            arrays = (lengths.astype(np.int32), distinct.astype(np.int32), places.astype(np.int32), weights.astype(float))
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in arrays], _COLUMNS[1:5])


def _by_document(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sums of each document's run of columns."""
    return np.add.reduceat(values, np.cumsum(lengths) - lengths, axis=1)


def _by_term(values: np.ndarray, places: np.ndarray, terms: int) -> np.ndarray:
    """Sums of the columns that share a place, per row."""
    return np.stack([np.bincount(places, row, terms) for row in values])


def _added(parts: pd.DataFrame) -> pd.DataFrame:
    total = sum(np.frombuffer(x) for x in parts["sums"])
    return pd.DataFrame({"piece": parts["piece"].iloc[:1], "sums": [total.tobytes()], "fit": [parts["fit"].sum()]})


def fit_topics(docs: DataFrame, vocabulary: int, topics: int, steps: int, seed: int,
               doc_prior: float | None = None, term_prior: float = 1.1) -> TopicModel:
    """Fit ``topics`` topics in ``steps`` steps on documents of ``terms`` (numbers below ``vocabulary``) and ``weights``.

    A document lists each of its terms once; documents without terms take no part.  The priors are Dirichlet
    concentrations above 1; that of a document's topics is 50 / ``topics`` + 1 unless given.
    """
    doc_prior = 50 / topics + 1 if doc_prior is None else doc_prior
    docs = docs.select("terms", "weights").where(F.size("terms") > 0)
    size = docs.agg(F.sum(F.size("terms"))).first()[0] or 0
    packed = cut_lineage(docs.repartition(-(-size // TASK_WEIGHTS) or 1).mapInArrow(_pack, _PACKED))
    state = packed.select(F.monotonically_increasing_id().alias("block"), "*", F.lit(None).cast("binary").alias("counts"))
    sums, fit, before = np.zeros((vocabulary, topics)), 0.0, None
    # The first pass deals weights out at random; the one after the last step measures the fit.
    for step in range(steps + 2):
        in_topics = (sums + (term_prior - 1)) / (sums.sum(axis=0) + max(vocabulary, 1) * (term_prior - 1))
        known = docs.sparkSession.sparkContext.broadcast(np.ascontiguousarray(in_topics.T))

        def run(parts: Iterator[pd.DataFrame], step=step, known=known) -> Iterator[pd.DataFrame]:
            total, fit = np.zeros((topics, vocabulary)), 0.0
            for part in parts:
                dealt = []
                for block in part.itertuples(index=False):
                    lengths, terms, places = (np.frombuffer(x, np.int32) for x in (block.lengths, block.terms, block.places))
                    weights = np.frombuffer(block.weights)
                    if step == 0:
                        shares = np.random.default_rng([seed, block.block]).random((topics, len(places)))
                    else:
                        mixtures = np.frombuffer(block.counts).reshape(topics, -1) + (doc_prior - 1)
                        mixtures /= mixtures.sum(axis=0)
                        shares = np.take(known.value, terms[places], axis=1)
                        shares *= np.repeat(mixtures, lengths, axis=1)
                    likely = shares.sum(axis=0)
                    if step > steps:
                        fit += float(weights @ np.log(likely))
                        continue
                    shares *= weights / likely
                    total[:, terms] += _by_term(shares, places, len(terms))
                    counts = _by_document(shares, lengths).tobytes()
                    dealt.append((*block[:5], counts, None, None, None))
                if dealt:
                    yield pd.DataFrame(dealt, columns=_COLUMNS)
            for piece, at in enumerate(range(0, vocabulary, PIECE)):
                yield pd.DataFrame([(None,) * 6 + (piece, total[:, at:at + PIECE].T.tobytes(), 0.0 if piece else fit)], columns=_COLUMNS)

        after = state.mapInPandas(run, _STEP).persist(StorageLevel.MEMORY_AND_DISK)
        found = after.where("piece IS NOT NULL").select("piece", "sums", "fit").groupBy("piece") \
            .applyInPandas(_added, "piece int, sums binary, fit double").collect()
        if before is not None:
            before.unpersist()
        if step <= steps:
            sums = np.frombuffer(b"".join(r["sums"] for r in sorted(found, key=lambda r: r["piece"]))).reshape(vocabulary, topics)
        fit, before = sum(r["fit"] for r in found), after
        state = after.where("piece IS NULL").select(*_COLUMNS[:6])
    before.unpersist()
    return TopicModel(sums, fit, doc_prior)


def digamma(x: np.ndarray) -> np.ndarray:
    """The derivative of the log gamma function, for positive values."""
    x, out = np.array(x, dtype=float), 0.0
    for _ in range(8):
        out, x = out - 1 / x, x + 1
    square = 1 / (x * x)
    return out + np.log(x) - 0.5 / x - square * (1 / 12 - square * (1 / 120 - square * (1 / 252 - square / 240)))


def _inferred(lengths: np.ndarray, terms: np.ndarray, weights: np.ndarray, known: np.ndarray, prior: float) -> np.ndarray:
    """Topic mixtures (topics x documents) by variational inference; documents drop out of the rounds as they settle."""
    out = np.ones((len(known), len(lengths)))
    docs, by_entry = np.arange(len(lengths)), np.take(known, terms, axis=1)
    while len(docs):
        old = out[:, docs]
        mixtures = np.exp(digamma(old) - digamma(old.sum(axis=0)))
        likely = (by_entry * np.repeat(mixtures, lengths, axis=1)).sum(axis=0) + 1e-100
        new = mixtures * _by_document(by_entry * (weights / likely), lengths) + prior
        out[:, docs] = new
        moving = np.abs(new - old).mean(axis=0) > SETTLED
        entries = np.repeat(moving, lengths)
        docs, lengths, by_entry, weights = docs[moving], lengths[moving], by_entry[:, entries], weights[entries]
    return out / out.sum(axis=0)


def topic_mixtures(model: TopicModel, docs: DataFrame, keep: Sequence[str]) -> DataFrame:
    """The columns ``keep`` and the topic ``mixture`` of every document that has ``terms`` (with ``weights``)."""
    with np.errstate(divide="ignore"):
        known = np.exp(digamma(model.counts) - digamma(model.counts.sum(axis=0))).T.copy()
    shared = docs.sparkSession.sparkContext.broadcast((known, model.doc_prior))
    docs = docs.where(F.size("terms") > 0).select(*keep, "terms", "weights")
    schema = T.StructType([*docs.select(*keep).schema.fields, T.StructField("mixture", T.ArrayType(T.DoubleType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, lengths, terms, weights in _documents(batch):
                found = _inferred(lengths, terms, weights, *shared.value).T
                offsets = np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]
                kept = [batch.column(c)[rows] for c in keep]
                yield pa.RecordBatch.from_arrays([*kept, pa.ListArray.from_arrays(offsets, found.ravel())], [*keep, "mixture"])

    return docs.mapInArrow(run, schema)
