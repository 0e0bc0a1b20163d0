"""Near-duplicate texts: one-permutation MinHash for candidates, full shingle sets for the decision.

A text is the set of its runs of four words.  Texts with the same set form a class; the work that
follows is on classes.  One hash of each shingle both picks its bin and ranks it there, and the
smallest of each bin makes the signature; an empty bin borrows from another one, walking the bins in
an order of its own.  Bands of five bins give the buckets.

In each bucket the classes are compared with one centre only, the class that shares most buckets with
others, which bounds the pairs by the rows.  Where this leaves a bucket in several groups, its classes are
written as differences from the centre.  Similar classes differ from it alike, so those that agree in
the first few of their differences are all that remain to be compared, and no link depends on the centre.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.store import store
from tessera.llm.words import Words, mix, split_words, text_slices

BANDS, ROWS = 30, 5
BINS = BANDS * ROWS
SALTS = 64
EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)

_random = np.random.default_rng(97)
#: Where each empty bin looks first, and its stride; strides are coprime to BINS, so it visits them all.
_FIRST = _random.integers(0, BINS, BINS)
_STRIDE = _random.choice([s for s in range(1, BINS) if np.gcd(s, BINS) == 1], BINS)


def shingle_sets(words: Words, size: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, sorted, one text after the other, and where each text begins.

    A text with fewer than ``size`` words has all of them as its one shingle; one without words has none.
    """
    counts = np.diff(words.first)
    runs, first = words.runs(size)
    of_run = np.searchsorted(words.first, first, "right") - 1
    sets = []
    cuts = np.searchsorted(of_run, np.arange(len(counts) + 1))
    for i, n in enumerate(counts.tolist()):
        if n >= size:
            own = np.sort(runs[cuts[i]:cuts[i + 1]])
            sets.append(own[np.concatenate(([True], own[1:] != own[:-1]))])
        else:
            whole = np.uint64(n)
            for h in words.hashes[words.first[i]:words.first[i + 1]]:
                whole = mix(np.array([whole ^ h]))[0]
            sets.append(np.array([whole] if n else [], np.uint64))
    begin = np.concatenate(([0], np.cumsum([len(s) for s in sets]))).astype(np.int64)
    return np.concatenate(sets) if sets else np.zeros(0, np.uint64), begin


def signatures(shingles: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """One-permutation signatures (texts by BINS) with every empty bin filled from the text's own."""
    texts = len(begin) - 1
    owner = np.repeat(np.arange(texts), np.diff(begin))
    cell = owner * BINS + ((shingles >> np.uint64(32)) * np.uint64(BINS) >> np.uint64(32)).astype(np.int64)
    head = np.flatnonzero(np.diff(cell, prepend=-1))
    full = np.full(texts * BINS, EMPTY)
    full[cell[head]] = shingles[head]
    full = full.reshape(texts, BINS)
    out = full.copy()
    row, bin_ = np.nonzero((full == EMPTY) & (np.diff(begin) > 0)[:, None])
    for step in range(BINS):
        if not len(row):
            break
        found = full[row, (_FIRST[bin_] + step * _STRIDE[bin_]) % BINS]
        out[row, bin_] = found
        row, bin_ = row[found == EMPTY], bin_[found == EMPTY]
    return out


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One key for each band of a signature; keys of different bands differ."""
    key = np.tile(np.arange(BANDS, dtype=np.uint64), (len(signature), 1))
    for row in range(ROWS):
        key = mix(key * np.uint64(0x9FB21C651E98DF25) + signature[:, row::ROWS])
    return key


def set_keys(shingles: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """A hash of each text's whole set."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(shingles))))
    return mix((sums[begin[1:]] - sums[begin[:-1]]) ^ np.diff(begin).astype(np.uint64)).view(np.int64)


def _sketch(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, n_shingles, node (a hash of the set; null without shingles) and the band keys of each text."""
    names = ["doc_id", "n_shingles", "node", "bands"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_slices(batch):
                shingles, begin = shingle_sets(split_words(texts), size)
                n = np.diff(begin)
                keys = band_keys(signatures(shingles, begin)).view(np.int64)
                offsets = pa.array(np.arange(len(n) + 1) * BANDS, pa.int32())
                yield pa.record_batch([rows.column(0), pa.array(n), pa.array(set_keys(shingles, begin), mask=n == 0),
                                       pa.ListArray.from_arrays(offsets, pa.array(keys.reshape(-1)))], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, node long, bands array<long>")


def _sets(texts: DataFrame, size: int) -> DataFrame:
    """node and its shingles for each text; the node is found anew, as rows that share a doc_id may differ in text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, own in text_slices(batch):
                shingles, begin = shingle_sets(split_words(own), size)
                values = pa.ListArray.from_arrays(pa.array(begin, pa.int32()), pa.array(shingles.view(np.int64)))
                yield pa.record_batch([pa.array(set_keys(shingles, begin)), values], ["node", "shingles"])

    return texts.select("text").mapInArrow(run, "node long, shingles array<long>")


def _with_centre(spokes: DataFrame, sets: DataFrame) -> DataFrame:
    """``spokes`` (node, centre, ...) with the shingles of both, _x and _c; a centre of many nodes is spread over tasks."""
    salted = spokes.withColumn("_salt", F.pmod(F.xxhash64("node"), F.lit(SALTS)))
    centres = salted.select("centre", "_salt").distinct().join(
        sets.select(F.col("node").alias("centre"), F.col("shingles").alias("_c")), "centre")
    return (salted.join(sets.select("node", F.col("shingles").alias("_x")), "node")
            .join(centres, ["centre", "_salt"]).drop("_salt"))


def _similar(shared: Column, sizes: Column, percent: int) -> Column:
    return 100 * shared >= percent * (sizes - shared)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (node, centre) whose full sets are similar enough, as a and b."""
    both = _with_centre(pairs, sets).select(
        "node", "centre", F.size(F.array_intersect("_x", "_c")).alias("_shared"), (F.size("_x") + F.size("_c")).alias("_sizes"))
    return both.where(_similar(F.col("_shared"), F.col("_sizes"), percent)).select(F.col("node").alias("a"), F.col("centre").alias("b"))


def _differences(spokes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The first differences of each node from its centre, one a row, with their position.

    Those that the fewest nodes of the centre share come first.  Let d(x) be the differences of x from the
    centre.  Similar x and y differ in at most (|x| + |y|) * (100 - percent) / (100 + percent) shingles, which is
    at most |x| * (100 - percent) / percent; the first difference that they share has no more than that many
    before it.  What all nodes lack or add alike comes last, where it makes no pairs.
    """
    found = (_with_centre(spokes, sets)
             .select("centre", "node", "group", F.size("_x").alias("n"), F.size("_c").alias("_n"),
                     F.concat(F.array_except("_x", "_c"), F.array_except("_c", "_x")).alias("_d"))
             .withColumn("size", F.size("_d"))
             .withColumn("linked", (100 + percent) * F.col("size") <= (100 - percent) * (F.col("n") + F.col("_n"))))
    each = found.select("centre", "node", "group", "n", "size", "linked", F.explode("_d").alias("shingle"))
    shared = F.count(F.lit(1)).over(Window.partitionBy("centre", "shingle"))
    place = F.row_number().over(Window.partitionBy("centre", "node").orderBy("_shared", "shingle")) - 1
    return (each.withColumn("_shared", shared).withColumn("place", place)
            .where((F.col("place") <= F.floor(F.col("n") * (100 - percent) / percent)) & (F.col("_shared") > 1)).drop("_shared"))


def _remaining_pairs(differences: DataFrame, percent: int) -> DataFrame:
    """Pairs (node, centre) of nodes in different groups that may be similar, by their shared differences.

    Two nodes that are both linked to their centre are in one group.  If one isn't, similar nodes share at
    least one difference.
    """
    left = differences.where("not linked").alias("l")
    right = differences.alias("r")
    apart = (F.col("l.n") + F.col("r.n")) * (100 - percent) / (100 + percent)
    needed = (F.col("l.size") + F.col("r.size") - apart) / 2 - 1e-6
    return (left.join(right, (F.col("l.centre") == F.col("r.centre")) & (F.col("l.shingle") == F.col("r.shingle"))
                      & (F.col("l.group") != F.col("r.group")) & (F.col("r.linked") | (F.col("l.node") < F.col("r.node")))
                      & (F.col("l.size") - F.col("l.place") >= needed) & (F.col("r.size") - F.col("r.place") >= needed)
                      & (F.col("l.place") + F.col("r.place") <= apart + 1e-6))
            .select(F.col("l.node").alias("node"), F.col("r.node").alias("centre")).distinct())


def near_duplicates(docs: DataFrame, size: int = 4, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of ``docs`` (doc_id, text).

    Two texts are linked when 100 * |A & B| >= percent * |A | B| for their shingle sets; component_id is
    the smallest doc_id reachable over links.  A text without words, or null, has n_shingles 0 and only
    itself.  Of rows that repeat a doc_id, all are kept or none.
    """
    sketch = store(_sketch(docs, size), "sketches")
    some = sketch.where("node is not null")
    classes = some.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"))
    members = store(some.join(classes.withColumnRenamed("node", "_n"), (F.col("node") == F.col("_n")) & some.doc_id.eqNullSafe(classes.doc_id))
                    .select("node", "n", classes.doc_id, F.explode("bands").alias("key")).distinct(), "buckets")

    shared = members.groupBy("key").agg(F.count(F.lit(1)).alias("_of")).where("_of > 1")
    buckets = store(members.join(shared, "key").select("key", "node", "n", "doc_id", "_of"), "buckets")
    wanted = buckets.select("doc_id").distinct()
    sets = store(_sets(docs.select("doc_id", "text").join(wanted, "doc_id"), size).dropDuplicates(["node"]), "shingle-sets")

    met = F.sum("_of").over(Window.partitionBy("node"))
    centres = (buckets.withColumn("_met", met).groupBy("key").agg(F.max(F.struct("_met", "node", "n")).alias("_c"))
               .select("key", F.col("_c.node").alias("centre"), F.col("_c.n").alias("_n")))
    spokes = store(buckets.join(centres, "key").select("key", "node", "n", "centre", "_n"), "spokes")

    # Sizes alone rule out pairs whose smaller set is below the threshold of the larger one.
    fits = 100 * F.least("n", "_n") >= percent * F.greatest("n", "_n")
    links = store(_confirmed(spokes.where((F.col("node") != F.col("centre")) & fits).select("node", "centre").distinct(),
                             sets, percent), "links")
    groups = store(connected_components(links), "components")

    spokes = spokes.join(groups, "node", "left").select("key", "node", "centre", F.coalesce("component", "node").alias("group"))
    mixed = spokes.groupBy("key").agg(F.min("group").alias("_low"), F.max("group").alias("_high")).where("_low != _high")
    rest = spokes.join(mixed.select("key"), "key").where("node != centre").select("node", "centre", "group").distinct()
    differences = store(_differences(rest, sets, percent), "differences")
    more = store(_confirmed(_remaining_pairs(differences, percent), sets, percent), "links")
    if not more.isEmpty():
        groups = store(connected_components(links.union(more)), "components")

    grouped = (sketch.select("doc_id", "n_shingles", "node").join(groups, "node", "left")
               .withColumn("component", F.coalesce("component", "node")))
    smallest = grouped.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return (grouped.join(smallest, "component", "left")
            .withColumn("component_id", F.coalesce("component_id", "doc_id"))
            .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))
