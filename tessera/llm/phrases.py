"""Phrases of two and three words that occur together more often than their parts suggest.

Counting follows Toivonen: a sample of the documents proposes phrases, and a pass over all documents counts
those and their negative border exactly, that is, every phrase whose parts were proposed.  Where a border
phrase turns out to be frequent, a further pass counts the phrases that it makes possible, until none is left.

Proposals travel as bitmaps of fixed size.  A bit shared by chance only adds a phrase to those counted.
Words are told apart by 64-bit hashes while counting; their texts come with the counts of single words.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.store import store
from tessera.llm.words import Words, mix, split_words, text_slices

UNKNOWN = "und"
SAMPLE_SHARE = 32
FILTER_BITS = 26
SCORE_UNIT = 1_000_000
# A phrase: its language's key times 4 plus its size, hashes of its words (0: none), and the text of a single word.
KEY = ["kind", "w1", "w2", "w3", "word"]
COUNTS = "kind long, w1 long, w2 long, w3 long, word string, n long"

# A to Z count as a to z; marks that end a piece become line feeds.
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz" + b"\n" * 9)
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)


@dataclass(frozen=True)
class Proposals:
    """Bitmaps of the words and the pairs of words that may be part of a frequent phrase."""

    words: np.ndarray
    pairs: np.ndarray

    @classmethod
    def none(cls, filter_bits: int) -> Proposals:
        return cls(*(np.zeros(1 << (filter_bits - 3), np.uint8) for _ in range(2)))

    def __or__(self, other: Proposals) -> Proposals:
        return Proposals(self.words | other.words, self.pairs | other.pairs)

    def packed(self) -> tuple[bytes, bytes]:
        """Both bitmaps compressed, so that few proposals travel as few bytes."""
        return zlib.compress(self.words, 1), zlib.compress(self.pairs, 1)

    @classmethod
    def unpacked(cls, bitmaps: tuple[bytes, bytes] | None) -> Proposals | None:
        return None if bitmaps is None else cls(*(np.frombuffer(zlib.decompress(b), np.uint8) for b in bitmaps))

    def covers(self, other: Proposals) -> bool:
        return not ((other.words & ~self.words).any() or (other.pairs & ~self.pairs).any())


def _bits(filter_bits: int, lang: np.ndarray, first: np.ndarray, second: np.ndarray | np.uint64 = np.uint64(0)) -> np.ndarray:
    """Place of a word or pair in its bitmap."""
    return (mix(lang * _ODD[0] + first * _ODD[1] + second * _ODD[2]) >> np.uint64(64 - filter_bits)).astype(np.int64)


def _within(bitmap: np.ndarray, *key: np.ndarray) -> np.ndarray:
    bits = _bits(len(bitmap).bit_length() + 2, *key)
    return (bitmap[bits >> 3] >> (bits & 7).astype(np.uint8)) & 1 == 1


def _lang_keys(names: list[str]) -> np.ndarray:
    return np.array([zlib.crc32(name.encode()) for name in names], np.uint64)


def _texts(words: Words, at: np.ndarray) -> pa.Array:
    """The words ``at`` as text."""
    starts, lengths = words.starts[at], words.ends[at] - words.starts[at]
    offsets = np.concatenate(([0], np.cumsum(lengths)))
    found = words.buffer[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)]
    return pa.Array.from_buffers(pa.string(), len(at), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(found)])


def _slice_counts(langs: list[str], words: Words, allowed: Proposals | None, before: Proposals | None) -> Iterator[pa.RecordBatch]:
    """Counts over the texts of one slice; see :func:`_count` for what is counted."""
    keys = _lang_keys(langs)
    owner = np.repeat(np.arange(len(langs)), np.diff(words.first))
    piece = np.cumsum(words.buffer == 10)[words.starts] + owner
    # Distinct words of a language are numbered, and so are pairs after them: phrases become plain integers.
    mixed = words.hashes ^ (keys[owner] * _ODD[3])
    _, first, word = np.unique(mixed, return_index=True, return_inverse=True)
    lang, h = keys[owner[first]], words.hashes[first]

    def batch(size: int, lang: np.ndarray, parts: list[np.ndarray], n: np.ndarray, texts: pa.Array | None = None) -> pa.RecordBatch:
        absent = np.zeros(len(n), np.int64)
        columns = [(lang * np.uint64(4) + np.uint64(size)).view(np.int64), *(p.view(np.int64) for p in parts), *[absent] * (3 - len(parts))]
        return pa.record_batch([*map(pa.array, columns), pa.nulls(len(n), pa.string()) if texts is None else texts,
                                pa.array(n.astype(np.int64))], [*KEY, "n"])

    if before is None:
        yield batch(1, lang, [h], np.bincount(word, minlength=len(h)), _texts(words, first))
        yield batch(0, keys, [], np.diff(words.first), pa.array(langs, pa.string()))
    at = np.flatnonzero(piece[1:] == piece[:-1])
    known = old = np.ones(len(h), bool)
    if allowed is not None:
        known = _within(allowed.words, lang, h)
        old = np.zeros(len(h), bool) if before is None else _within(before.words, lang, h)
        at = at[known[word[at]] & known[word[at + 1]]]
    pairs, pair, n = np.unique(word[at] * len(h) + word[at + 1], return_inverse=True, return_counts=True)
    left, right = np.divmod(pairs, max(len(h), 1))
    new = np.flatnonzero(~(old[left] & old[right])) if allowed is not None else slice(None)
    yield batch(2, lang[left[new]], [h[left[new]], h[right[new]]], n[new])
    if allowed is None:
        return
    known = _within(allowed.pairs, lang[left], h[left], h[right])
    # A pair whose bit was set by chance was counted only if its words were proposed too.
    old = old[left] & old[right]
    if before is not None:
        old &= _within(before.pairs, lang[left], h[left], h[right])
    # A triple is two known pairs in a row.
    both = np.flatnonzero((np.diff(at) == 1) & known[pair[1:]] & known[pair[:-1]] & ~(old[pair[1:]] & old[pair[:-1]]))
    triples, n = np.unique(pair[both] * len(h) + right[pair[both + 1]], return_counts=True)
    pair, last = np.divmod(triples, max(len(h), 1))
    yield batch(3, lang[last], [h[left[pair]], h[right[pair]], h[last]], n)


def _count(docs: DataFrame, proposed: Proposals | None, counted: Proposals | None) -> DataFrame:
    """Exact counts of phrases in ``docs`` as ``COUNTS``, each row a distinct phrase.

    Without ``proposed``, of all words and pairs.  Otherwise of pairs of proposed words and of triples of
    proposed pairs, save those that ``counted`` had proposed already; and, without ``counted``, of all single
    words, with the number of all words as a phrase of no words that holds the language's name.
    """
    shared = docs.sparkSession.sparkContext.broadcast([p and p.packed() for p in (proposed, counted)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        allowed, before = map(Proposals.unpacked, shared.value)
        for batch in batches:
            for part, texts in text_slices(batch):
                langs = [UNKNOWN if x is None else x for x in part.column("lang").to_pylist()]
                words = split_words([t.translate(_PLAIN) for t in texts], lower=False)
                yield from _slice_counts(langs, words, allowed, before)

    return docs.select("lang", "text").mapInArrow(run, COUNTS).groupBy(*KEY).agg(F.sum("n").alias("n"))


def _propose(counts: DataFrame, filter_bits: int) -> Proposals:
    """Bitmaps of the words and pairs in ``counts``; they are built by Spark and reach the driver page by page."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kind, first, second = (c.to_numpy().view(np.uint64) for c in batch.columns)
            yield pa.record_batch([pa.array((kind & np.uint64(3)).astype(np.int32)),
                                   pa.array(_bits(filter_bits, kind >> np.uint64(2), first, second) + 1)], ["size", "bit"])

    found = Proposals.none(filter_bits)
    pages = counts.where("kind & 3 in (1, 2)").select("kind", "w1", "w2").mapInArrow(run, "size int, bit long") \
        .groupBy("size", F.bitmap_bucket_number("bit").alias("page")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    for row in pages.collect():
        page, bitmap = np.frombuffer(row["bits"], np.uint8), (found.words, found.pairs)[row["size"] - 1]
        at = (row["page"] - 1) * len(page)
        bitmap[at:at + len(page)] = page[:len(bitmap) - at]
    return found


def count_phrases(docs: DataFrame, least: int = 10, sample_share: int = SAMPLE_SHARE, filter_bits: int = FILTER_BITS) -> DataFrame:
    """All phrases of one to three words that occur ``least`` times or more in a language, as ``COUNTS``.

    ``docs`` has doc_id, lang (null: ``und``) and text (null: empty).  One document in ``sample_share``, by a
    hash of doc_id, is the sample, with the support lowered to half of what it would hold on average.
    """
    sample = docs.where(F.pmod(F.xxhash64(F.lit(12), "doc_id"), F.lit(sample_share)) == 0)
    proposed = _propose(_count(sample, None, None).where(F.col("n") >= max(1, least // (2 * sample_share))), filter_bits)
    counted, found = None, None
    while counted is None or not counted.covers(proposed):
        new = store(_count(docs, proposed, counted).where(F.col("n") >= least), "phrase-counts")
        found = new if found is None else found.unionByName(new)
        counted, proposed = proposed, proposed | _propose(new, filter_bits)
    return found


def _score(a: str, left: str, right: str) -> Column:
    """floor(``SCORE_UNIT`` a^2 / (left right)) in whole numbers of up to 38 digits."""
    a, left, right = (F.col(c).cast("decimal(15,0)") for c in (a, left, right))
    product, parts = (a * a * F.lit(SCORE_UNIT).cast("decimal(7,0)")).alias("x"), (left * right).alias("y")
    return F.call_function("div", product, parts)


def collocations(docs: DataFrame, least: int = 10, most: int = 2000, filter_bits: int = FILTER_BITS) -> DataFrame:
    """Each language's ``most`` best phrases: lang, rank, phrase, a, l, r, n, score.

    A phrase of a occurrences is cut where its parts, of l and r occurrences, explain it best; n counts all
    words of the language.  Pairs found mostly inside one longer phrase are left out.
    """
    counts = count_phrases(docs, least, filter_bits=filter_bits).withColumn("lang", F.shiftright("kind", 2)).withColumn("size", F.expr("kind & 3"))
    total = counts.where("size = 0").select("lang", F.col("word").alias("name"), F.col("n").alias("words"))
    pairs = counts.where("size = 2").select("lang", "w1", "w2", F.col("n").alias("a"))
    triples = counts.where("size = 3").select("lang", "w1", "w2", "w3", F.col("n").alias("a"))

    def word(i: int) -> DataFrame:
        return counts.where("size = 1").select("lang", F.col("w1").alias(f"w{i}"), F.col("word").alias(f"t{i}"), F.col("n").alias(f"f{i}"))

    inside = triples.select("lang", "w1", "w2", "a").union(triples.select("lang", "w2", "w3", "a")) \
        .groupBy("lang", "w1", "w2").agg(F.max("a").alias("longer"))
    two = (pairs.join(inside, ["lang", "w1", "w2"], "left").where("longer is null or 100 * longer < 50 * a")
           .join(word(1), ["lang", "w1"]).join(word(2), ["lang", "w2"])
           .select("lang", F.concat_ws(" ", "t1", "t2").alias("phrase"), "a", F.col("f1").alias("l"), F.col("f2").alias("r"))
           .withColumn("score", _score("a", "l", "r")))
    three = (triples.join(pairs.withColumnRenamed("a", "f12"), ["lang", "w1", "w2"])
             .join(pairs.select("lang", F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("a").alias("f23")), ["lang", "w2", "w3"])
             .join(word(1), ["lang", "w1"]).join(word(2), ["lang", "w2"]).join(word(3), ["lang", "w3"])
             .withColumn("s1", _score("a", "f1", "f23")).withColumn("s2", _score("a", "f12", "f3")))
    second = F.col("s2") < F.col("s1")
    three = three.select("lang", F.concat_ws(" ", "t1", "t2", "t3").alias("phrase"), "a", F.when(second, F.col("f12")).otherwise(F.col("f1")).alias("l"),
                         F.when(second, F.col("f3")).otherwise(F.col("f23")).alias("r"), F.least("s1", "s2").alias("score"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    best = two.unionByName(three).withColumn("rank", rank).where(F.col("rank") <= most)
    return best.join(total, "lang").select(F.col("name").alias("lang"), "rank", "phrase", "a", "l", "r", F.col("words").alias("n"), "score")
