"""Language identification by blended-spectrum string kernels.

Two texts are as similar as the sets of their 1- to 3-byte strings overlap: k(x, y) = |x & y| /
sqrt(|x| |y|).  Nystroem landmarks turn the kernel into features, one-versus-rest ridge regression
fits a score for each language, and both fold into one matrix: a batch of texts is scored by the
product of its presence matrix with it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.words import text_slices

UNKNOWN = "und"
BINS = 1 << 15
PER_LANGUAGE = 400
MOST_SAMPLES = 20_000
LANDMARKS = 300
RIDGE = 1e-3

_CODES = np.random.default_rng(31).integers(0, BINS, (6, 256), dtype=np.uint16)
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[[9, 10, 11, 12, 13]] = 32
_FOLD[48:58] = 48
_LETTER = re.compile(r"[^\W\d_]")


def presence(texts: list[bytes]) -> np.ndarray:
    """For each text, which hashed strings of 1, 2 and 3 bytes it holds (texts by BINS)."""
    out = np.zeros((len(texts), BINS), bool)
    gap = b"\0\0\0"
    b = _FOLD[np.frombuffer(gap.join(texts) + gap, np.uint8)]
    row = np.repeat(np.arange(len(texts)) * BINS, np.fromiter(map(len, texts), np.int64, len(texts)) + 3)
    flat, solid = out.reshape(-1), b != 0
    flat[(row + _CODES[0][b])[solid]] = True
    two = solid[:-1] & solid[1:]
    flat[(row[:-1] + (_CODES[1][b[:-1]] ^ _CODES[2][b[1:]]))[two]] = True
    three = two[:-1] & solid[2:]
    flat[(row[:-2] + (_CODES[3][b[:-2]] ^ _CODES[4][b[1:-1]] ^ _CODES[5][b[2:]]))[three]] = True
    return out


def has_letter(text: bytes) -> bool:
    return any(m.group().isalpha() for m in _LETTER.finditer(text.decode()))


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    bins: np.ndarray
    weights: np.ndarray

    def predict(self, texts: list[bytes]) -> tuple[list[str], np.ndarray]:
        """The best language of each text and its score, 0 to 1; ``und`` and 0 without a letter."""
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        found = presence(texts)
        margins = found[:, self.bins].astype(np.float32) @ self.weights
        margins /= np.sqrt(np.maximum(found.sum(axis=1), 1))[:, None]
        best, scores = margins.argmax(axis=1), np.clip((margins.max(axis=1) + 1) / 2, 0, 1).astype(float)
        known = np.fromiter(map(has_letter, texts), bool, len(texts))
        return [self.languages[i] if k else UNKNOWN for i, k in zip(best, known, strict=True)], np.where(known, scores, 0)


def fit_languages(found: np.ndarray, languages: np.ndarray) -> LanguageModel:
    """Fit on presence rows and their languages."""
    kinds = sorted(set(languages.tolist()))
    if not kinds:
        return LanguageModel([], np.zeros(0, np.int64), np.zeros((0, 0)))
    bins = np.flatnonzero(found.any(axis=0))
    x = found[:, bins].astype(np.float32)
    x /= np.sqrt(np.maximum(x.sum(axis=1, keepdims=True), 1))
    # Landmarks take turns among the languages.
    turn = np.zeros(len(x), np.int64)
    for kind in kinds:
        at = languages == kind
        turn[at] = np.arange(at.sum())
    marks = x[np.argsort(turn, kind="stable")[:max(LANDMARKS, 3 * len(kinds))]]
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(float))
    keep = values > 1e-6 * values.max()
    root = vectors[:, keep] / np.sqrt(values[keep])
    features = (x @ marks.T) @ root
    target = np.where(languages[:, None] == np.array(kinds), 1.0, -1.0)
    # Each language weighs the same, however many texts it has.
    share = 1 / (len(kinds) * np.array([(languages == k).sum() for k in kinds]))[np.searchsorted(kinds, languages)]
    left = features.T @ (features * share[:, None]) + RIDGE * np.eye(features.shape[1])
    fitted = np.linalg.solve(left, features.T @ (target * share[:, None]))
    return LanguageModel(kinds, bins, (marks.T @ (root @ fitted)).astype(np.float32))


def learn_languages(docs: DataFrame, learn: Column) -> LanguageModel:
    """Fit on at most ``PER_LANGUAGE`` texts a language, drawn by a hash of doc_id, where ``learn`` holds.

    ``docs`` has doc_id, text and lang; rows without lang or text teach nothing.  Both tables that are
    broadcast are small by design: a count for each language, and ``MOST_SAMPLES`` ids.
    """
    usable = docs.where(learn & F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = usable.groupBy("lang").count()
    share = F.least(F.lit(1.0), F.lit(2.0 * PER_LANGUAGE) / F.col("count"))
    drawn = (usable.select("doc_id", "lang", F.pmod(F.xxhash64(F.lit(7), "doc_id"), F.lit(1 << 30)).alias("_draw"))
             .join(F.broadcast(counts), "lang").where(F.col("_draw") < share * (1 << 30)))
    first = F.row_number().over(Window.partitionBy("lang").orderBy("_draw", "doc_id"))
    chosen = drawn.withColumn("_n", first).where(F.col("_n") <= PER_LANGUAGE).orderBy("_n", "lang").limit(MOST_SAMPLES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_slices(batch):
                bits = np.packbits(presence(texts), axis=1)
                yield pa.record_batch([rows.column("doc_id"), rows.column("lang"), pa.array([b.tobytes() for b in bits])],
                                      ["doc_id", "lang", "bits"])

    rows = (usable.select("doc_id", "text", "lang").join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id")
            .mapInArrow(run, "doc_id long, lang string, bits binary").toPandas().sort_values(["doc_id", "lang"]))
    bits = np.frombuffer(b"".join(rows["bits"]), np.uint8).reshape(-1, BINS // 8)
    return fit_languages(np.unpackbits(bits, axis=1).astype(bool), rows["lang"].to_numpy(str))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score of every whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_slices(batch):
                found, scores = shared.value.predict(texts)
                yield pa.record_batch([rows.column("doc_id"), pa.array(found, pa.string()), pa.array(scores)],
                                      ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, lang_pred string, score double")
