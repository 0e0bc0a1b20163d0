"""Whitening of embeddings by their principal components.

Every partition keeps the spectrum of its vectors' scatter and updates it one centred direction at a
time; spectra of partitions are merged in groups until one is left.  Its eigenvectors then serve as the
basis of a Rayleigh-Ritz step over all vectors, which brings components and eigenvalues to full precision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.spectra import Spectrum
from tessera.llm.store import store

SCALE = 64
MERGED_AT_ONCE = 16
MOST = 9.0e18


def whole_rows(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the usable vectors, and their components times ``SCALE`` rounded down, as rows.

    Null vectors and those with a null or non-finite component are left out; missing ones at the end count as 0.
    """
    lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    rows = np.zeros((len(column), width))
    at = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    with np.errstate(invalid="ignore"):
        rows[np.repeat(np.arange(len(column)), lengths), at] = np.floor(SCALE * values)
    usable = np.flatnonzero(np.isfinite(rows).all(axis=1) & column.is_valid().to_numpy(zero_copy_only=False))
    return usable, rows[usable].astype(np.int64)


@dataclass(frozen=True)
class Centre:
    """Number of vectors and their sum in each dimension, both exact."""

    n: int
    sums: np.ndarray

    def scaled_offsets(self, rows: np.ndarray) -> np.ndarray:
        """n times each vector's offset from the mean, exact."""
        return self.n * rows - self.sums


@dataclass(frozen=True)
class Whitening:
    """Components in the columns of ``vectors`` with falling ``variances``; ``identity_error`` tells how well they whiten."""

    centre: Centre
    vectors: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float

    def apply(self, rows: np.ndarray) -> np.ndarray:
        return (self.centre.scaled_offsets(rows) / self.centre.n) @ self.vectors / np.sqrt(self.variances)


def _fold(embeddings: DataFrame, width: int, start: Callable, step: Callable, merge: Callable) -> np.ndarray | None:
    """Reduce all vectors to one array: each partition steps through its batches, then groups of partitions merge.

    Only one small array a partition is ever written, and one in all reaches the driver; None without vectors.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = start()
        for batch in batches:
            _, rows = whole_rows(batch.column(0), width)
            if len(rows):
                state = step(state, rows)
        yield pa.record_batch([pa.array([TaskContext.get().partitionId()], pa.int64()), pa.array([state.tobytes()], pa.binary())],
                              ["part", "state"])

    def join(frame: pd.DataFrame) -> pd.DataFrame:
        states = [np.frombuffer(s).reshape(start().shape) for s in frame.sort_values("part")["state"]]
        total = states[0]
        for state in states[1:]:
            total = merge(total, state)
        return pd.DataFrame({"part": [frame["part"].min() // MERGED_AT_ONCE], "state": [total.tobytes()]})

    schema = "part long, state binary"
    parts = store(embeddings.select("embedding").mapInArrow(run, schema), "partition-states")
    while parts.count() > 1:
        parts = store(parts.groupBy(F.floor(F.col("part") / MERGED_AT_ONCE)).applyInPandas(join, schema), "partition-states")
    found = parts.first()
    return None if found is None else np.frombuffer(found["state"]).reshape(start().shape)


def _centre(embeddings: DataFrame, width: int) -> Centre:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, rows = whole_rows(batch.column(0), width)
            yield pa.record_batch([pa.array(range(-1, width), pa.int32()), pa.array([len(rows), *rows.sum(axis=0).tolist()], pa.int64())],
                                  ["dimension", "total"])

    found = embeddings.select("embedding").mapInArrow(run, "dimension int, total long").groupBy("dimension").agg(F.sum("total")).collect()
    totals = dict(map(tuple, found))
    return Centre(totals.get(-1, 0), np.array([totals.get(i, 0) for i in range(width)], np.int64))


def fit_whitening(embeddings: DataFrame, most: int = 32) -> Whitening:
    """Fit the ``most`` leading components on all usable vectors of the column ``embedding``.

    Components without variance can't be scaled and are left out; without vectors, or with equal ones, there are none.
    """
    width = max(embeddings.agg(F.max(F.size("embedding"))).first()[0] or 0, 1)
    centre = _centre(embeddings, width)
    if not centre.n:
        return Whitening(centre, np.zeros((width, 0)), np.zeros(0), 0.0, 0.0)

    def packed(s: Spectrum) -> np.ndarray:
        return np.vstack((s.values, s.vectors))

    def opened(state: np.ndarray) -> Spectrum:
        return Spectrum(state[0], state[1:])

    def add(state: np.ndarray, rows: np.ndarray) -> np.ndarray:
        spectrum = opened(state)
        # A batch has the same scatter as the few rows of its triangular factor.
        for direction in np.linalg.qr(centre.scaled_offsets(rows) / centre.n, mode="r"):
            spectrum = spectrum.add(direction)
        return packed(spectrum)

    rough = opened(_fold(embeddings, width, lambda: packed(Spectrum.empty(width)), add,
                         lambda a, b: packed(opened(a).merge(opened(b)))))
    basis = np.linalg.qr(rough.vectors[:, ::-1])[0]

    def project(state: np.ndarray, rows: np.ndarray) -> np.ndarray:
        y = (centre.scaled_offsets(rows) / centre.n) @ basis
        return state + y.T @ y

    within = _fold(embeddings, width, lambda: np.zeros((width, width)), project, np.add) / centre.n
    values, turn = np.linalg.eigh((within + within.T) / 2)
    kept = np.flatnonzero(values > width * np.finfo(float).eps * values[-1])[::-1][:most]
    fitted = Whitening(centre, basis @ turn[:, kept], values[kept], float(np.trace(within)), 0.0)

    def check(state: np.ndarray, rows: np.ndarray) -> np.ndarray:
        y = fitted.apply(rows)
        return state + np.vstack((y.sum(axis=0), y.T @ y))

    moments = _fold(embeddings, width, lambda: np.zeros((len(kept) + 1, len(kept))), check, np.add) / centre.n
    off = np.abs(moments[1:] - np.outer(moments[0], moments[0]) - np.eye(len(kept)))
    return Whitening(centre, fitted.vectors, fitted.variances, fitted.total_variance, float(off.max(initial=0.0)))


def whiten(embeddings: DataFrame, model: Whitening) -> DataFrame:
    """vec_id, deviation and whitened (one value a component) of every usable vector.

    deviation is the squared length of n times the offset from the mean, exact, and null where a long can't hold it.
    """
    shared = embeddings.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            usable, rows = whole_rows(batch.column(1), len(model.centre.sums))
            offsets = model.centre.scaled_offsets(rows)
            fits = (offsets.astype(float) ** 2).sum(axis=1) < MOST
            y = model.apply(rows)
            yield pa.record_batch([
                batch.column(0).take(pa.array(usable)), pa.array((offsets * offsets).sum(axis=1), mask=~fits),
                pa.ListArray.from_arrays(pa.array(np.arange(len(y) + 1) * y.shape[1], pa.int32()), pa.array(y.ravel()))],
                ["vec_id", "deviation", "whitened"])

    return embeddings.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(
        run, "vec_id long, deviation long, whitened array<double>")
