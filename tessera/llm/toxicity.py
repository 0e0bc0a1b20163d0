"""Toxic passages found by maximum-scoring segments of word log-odds.

A word, or a beginning that inflected words share, scores by how much more often toxic texts hold it than
clean ones, with a Dirichlet prior that draws rare ones towards the common share of texts.  Ordinary words
cost a little, so passages rich in toxic words stand out as segments of high total score.  How high clean texts get by chance follows an
exponential tail; it tells how significant each segment of a text is, and the significance of all of
them together becomes the text's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import lgamma, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import Words, mix, split_words, text_slices

SAMPLE = 20_000
VOCABULARY = 100_000
PRIOR = 0.05
SIGNIFICANT = 4.5
DRIFT = 0.1
BEGINNINGS = (6, 5, 4)
RUN = 5
SKETCHES = 4
BY_CHANCE = 0.05

# ASCII marks and controls separate words; A to Z count as a to z.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def _words(texts: list[bytes]) -> Words:
    return split_words([t.translate(_LETTERS) for t in texts], lower=False)


def _forms(words: Words, at: np.ndarray) -> list[np.ndarray]:
    """Hashes of the words ``at``, and of their beginnings of ``BEGINNINGS`` bytes (the whole word if shorter)."""
    starts, ends = words.starts[at], words.ends[at]
    return [words.hashes[at], *(words.spans(starts, np.minimum(ends, starts + n)) for n in BEGINNINGS)]


@dataclass(frozen=True)
class WordScores:
    """Scores of words and beginnings by hash, in the order of the hashes."""

    hashes: np.ndarray
    scores: np.ndarray

    def of(self, words: Words) -> np.ndarray:
        """Score of every word: that of its longest known form, less ``DRIFT``.

        The k-th time that a text uses a word, it counts for 1/k^2, so mere repetition doesn't add up.
        """
        if not len(self.hashes):
            return np.full(len(words.hashes), -DRIFT)
        _, first, back = np.unique(words.hashes, return_index=True, return_inverse=True)
        found, open_ = np.zeros(len(first)), np.ones(len(first), bool)
        for form in _forms(words, first):
            at = np.minimum(np.searchsorted(self.hashes, form), len(self.hashes) - 1)
            hit = open_ & (self.hashes[at] == form)
            found[hit] = self.scores[at[hit]]
            open_ &= ~hit
        out = found[back]
        high = np.flatnonzero(out > 0)
        owner = np.searchsorted(words.first, high, "right")
        order = np.lexsort((high, words.hashes[high], owner))
        same = np.append(False, (np.diff(owner[order]) == 0) & (np.diff(words.hashes[high][order]) == 0))[:len(high)]
        place = np.arange(len(high))
        out[high[order]] /= (place - np.maximum.accumulate(np.where(same, 0, place)) + 1.0) ** 2
        return out - DRIFT


def word_scores(hashes: np.ndarray, toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int) -> WordScores:
    """Log-odds of forms held by ``toxic`` and ``clean`` of so many texts, where ``SIGNIFICANT`` deviations from chance."""
    if not n_toxic or not n_clean:
        return WordScores(hashes[:0], np.zeros(0))
    held, share = toxic + clean, n_toxic / (n_toxic + n_clean)
    with np.errstate(divide="ignore", invalid="ignore"):
        surprise = 2 * (np.nan_to_num(toxic * np.log(toxic / (held * share)))
                        + np.nan_to_num(clean * np.log(clean / (held * (1 - share)))))
    prior = PRIOR * held / (n_toxic + n_clean)
    keep = np.flatnonzero(surprise > SIGNIFICANT ** 2)
    keep = keep[np.argsort(hashes[keep])]
    bad, good = toxic[keep] / n_toxic + prior[keep], clean[keep] / n_clean + prior[keep]
    return WordScores(hashes[keep], np.log(bad / good))


def segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (start, end, total) in one scan.

    No segment can be extended or cut to score more, and each holds more than any stretch that meets it.
    """
    total = np.cumsum(scores)
    found: list[tuple[int, int, float, float, int]] = []  # start, end, sum before, sum within reach, last one that began lower
    for at in np.flatnonzero(scores > 0).tolist():
        start, before, reach = at, float(total[at] - scores[at]), float(total[at])
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= before:
                j = found[j][4]
            if j < 0 or found[j][3] >= reach:
                found.append((start, at + 1, before, reach, j))
                break
            start, before = found[j][0], found[j][2]
            del found[j:]
    return [(start, end, reach - before) for start, end, before, reach, _ in found]


@dataclass(frozen=True)
class ToxicityModel:
    """Word scores, the tail of chance segments (``rate`` a word at score 0, falling by ``decay``) and the final curve."""

    words: WordScores
    rate: float = 1.0
    decay: float = 1.0
    slope: float = 0.0
    level: float = -np.inf

    def expected(self, n_words: int, total: float) -> float:
        """Log of how many segments of ``total`` or more a clean text of ``n_words`` holds by chance."""
        return log(max(n_words, 1) * self.rate) - self.decay * total

    def significant(self, n_words: int, total: float) -> bool:
        return self.expected(n_words, total) < log(BY_CHANCE)

    def evidence(self, n_words: int, totals: list[float]) -> float:
        """How unlikely a clean text has significant segments as high as these: the best over the r highest, for every r."""
        best = 0.0
        for r, total in enumerate(sorted(totals, reverse=True), start=1):
            if not self.significant(n_words, total):
                break
            best = max(best, lgamma(r + 1) - r * self.expected(n_words, total))
        return best

    def scores(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * evidence + self.level, -40, 40)))


def text_segments(texts: list[bytes], scores: WordScores) -> Iterator[tuple[Words, int, list[tuple[int, int, float]]]]:
    """For each text the words of its slice, its first word and its segments."""
    words = _words(texts)
    values = scores.of(words)
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        yield words, a, segments(values[a:b])


def _distinct(group: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of group and hash, and how often each occurs."""
    order = np.lexsort((hashes, group))
    group, hashes = group[order], hashes[order]
    first = np.flatnonzero(np.append(True, (np.diff(group) != 0) | (hashes[1:] != hashes[:-1]))[:len(group)])
    return group[first], hashes[first], np.diff(np.append(first, len(group)))


def _fit_curve(evidence: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Logistic curve of toxicity over evidence, by Newton steps."""
    x, w = np.stack((evidence, np.ones(len(evidence))), axis=1), np.array([0.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (weight * (toxic - p)) - 1e-3 * w)
        w = w + np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return max(float(w[0]), 0.0), float(w[1])


def _without_near_copies(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """One of each group of near copies in ``chosen`` (doc_id, toxic), dealt to two halves; a bounded table.

    Otherwise all words of a text that is copied often would look telling.  Near copies mostly share the least
    hash of their runs of words; several such hashes in turn leave few of them.
    """
    names = [f"least{i}" for i in range(SKETCHES)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_slices(batch):
                words, least = _words(texts), np.zeros((SKETCHES, len(texts)), np.uint64)
                runs, first = words.runs(RUN)
                starts = np.searchsorted(first, words.first)
                long = np.flatnonzero(np.diff(starts))
                for i in range(SKETCHES):
                    least[i] = mix(rows.column("doc_id").to_numpy().astype(np.uint64))
                    if len(long):
                        least[i, long] = np.minimum.reduceat(mix(runs + np.uint64(i)), starts[long])
                yield pa.record_batch([rows.column("doc_id"), rows.column("toxic"), *map(pa.array, least.view(np.int64))],
                                      ["doc_id", "toxic", *names])

    schema = "doc_id long, toxic int, " + ", ".join(f"{n} long" for n in names)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic").mapInArrow(run, schema)
    kept = rows.toPandas().sort_values("doc_id")
    for name in names:
        kept = kept.drop_duplicates([name, "toxic"])
    return docs.sparkSession.createDataFrame(kept[["doc_id", "toxic"]], "doc_id long, toxic int").select(
        "doc_id", "toxic", F.pmod(F.xxhash64(F.lit(14), "doc_id"), F.lit(2)).cast("int").alias("half"))


def learn_toxicity(docs: DataFrame, labels: DataFrame, learn: Column, sample: int = SAMPLE) -> ToxicityModel:
    """Fit on at most about ``sample`` distinct toxic and as many clean texts, drawn by a hash of doc_id.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic (0 or 1; others teach nothing); only rows
    where ``learn`` holds are used.  Half of the texts calibrate what the other half's words find in them.
    The ids drawn are broadcast; the words kept are the ``VOCABULARY`` most telling ones.
    """
    marked = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    known = docs.where(learn & F.col("text").isNotNull()).select("doc_id", F.xxhash64("text").alias("_text")) \
        .join(marked, "doc_id").groupBy("_text", "toxic").agg(F.min("doc_id").alias("doc_id"))
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel(word_scores(np.zeros(0, np.uint64), np.zeros(0), np.zeros(0), 0, 0))
    draw, keep = F.pmod(F.xxhash64(F.lit(13), "doc_id"), F.lit(1_000_000)), F.lit(False)
    for toxic, n in sizes.items():
        keep = keep | ((F.col("toxic") == toxic) & (draw < int(1_000_000 * min(1.0, sample / n))))
    chosen = _without_near_copies(docs, known.where(keep))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic", "half")

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each distinct form in each text, counted over the texts of a slice; hash 0 counts the texts."""
        for batch in batches:
            for rows, part in text_slices(batch):
                words = _words(part)
                kind = rows.column("toxic").to_numpy() + 2 * rows.column("half").to_numpy()
                owner = np.repeat(np.arange(len(part)), np.diff(words.first))
                forms = np.concatenate(_forms(words, np.arange(len(owner))))
                texts_with = _distinct(np.tile(owner, 1 + len(BEGINNINGS)), forms)[:2]
                of_kind = np.concatenate((kind[texts_with[0]], kind))
                of_kind, hashes, n = _distinct(of_kind, np.concatenate((texts_with[1], np.zeros(len(part), np.uint64))))
                yield pa.record_batch([pa.array(hashes.view(np.int64)), pa.array(of_kind.astype(np.int32)), pa.array(n)], ["word", "kind", "n"])

    kinds = [F.sum(F.when(F.col("kind") == k, F.col("n")).otherwise(0)).alias(f"n{k}") for k in range(4)]
    counts = texts.mapInArrow(held, "word long, kind int, n long").groupBy("word").agg(*kinds)
    telling = F.abs(F.sqrt((F.col("n1") + F.col("n3")) / float(sizes[1])) - F.sqrt((F.col("n0") + F.col("n2")) / float(sizes[0])))
    top = counts.orderBy((F.col("word") == 0).desc(), telling.desc(), "word").limit(VOCABULARY + 1).toPandas()
    total = top[top["word"] == 0].iloc[0]
    top = top[top["word"] != 0]
    hashes, n = top["word"].to_numpy(np.int64).view(np.uint64), {k: top[f"n{k}"].to_numpy(float) for k in range(4)}
    halves = [word_scores(hashes, n[2 * h + 1], n[2 * h], total[f"n{2 * h + 1}"], total[f"n{2 * h}"]) for h in (0, 1)]
    full = word_scores(hashes, n[1] + n[3], n[0] + n[2], total["n1"] + total["n3"], total["n0"] + total["n2"])
    shared = docs.sparkSession.sparkContext.broadcast(halves)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Segments that the other half's words find in each text."""
        for batch in batches:
            for rows, part in text_slices(batch):
                found = [[[s for _, _, s in marks] for _, _, marks in text_segments(part, scores)] for scores in shared.value]
                other = 1 - rows.column("half").to_numpy()
                yield pa.record_batch([rows.column("toxic"), pa.array(np.diff(_words(part).first)),
                                       pa.array([found[h][i] for i, h in enumerate(other)], pa.list_(pa.float64()))], ["toxic", "n", "totals"])

    seen = texts.mapInArrow(scan, "toxic int, n long, totals array<double>").toPandas()
    clean = seen[seen["toxic"] == 0]
    chance = np.concatenate([*clean["totals"], np.zeros(0)])
    decay = 1 / max(chance.mean() if len(chance) else 0.0, 0.05)
    tail = ToxicityModel(full, (len(chance) + 1) / (clean["n"].sum() + 1), decay)
    evidence = np.array([tail.evidence(a, list(b)) for a, b in zip(seen["n"], seen["totals"], strict=True)])
    toxic = seen["toxic"].to_numpy(float)
    share = np.array([sizes[k] / max((toxic == k).sum(), 1) for k in (0, 1)])
    return ToxicityModel(full, tail.rate, tail.decay, *_fit_curve(evidence, toxic, share[toxic.astype(int)]))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, score (0 to 1) and the passages that chance doesn't explain, for every whole text; null texts count as empty.

    A passage has the number of its first word in the text, its words, and its own score.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    passage = pa.struct([("first_word", pa.int64()), ("text", pa.string()), ("score", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for rows, texts in text_slices(batch):
                evidence, passages = np.zeros(len(texts)), []
                counts = np.diff(_words(texts).first)
                for i, (words, first, marks) in enumerate(text_segments(texts, model.words)):
                    n = int(counts[i])
                    evidence[i] = model.evidence(n, [s for _, _, s in marks])
                    passages.append([
                        {"first_word": a, "text": words.buffer[words.starts[first + a]:words.ends[first + b - 1]].tobytes().decode(), "score": s}
                        for a, b, s in marks if model.significant(n, s)])
                yield pa.record_batch([rows.column("doc_id"), pa.array(model.scores(evidence)), pa.array(passages, pa.list_(passage))],
                                      ["doc_id", "score", "passages"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, score double, passages array<struct<first_word: long, text: string, score: double>>")
