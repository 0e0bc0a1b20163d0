"""Language-model scores by prediction by partial matching over bytes.

The model is a trie of byte contexts up to ``ORDER`` long with the counts of the bytes that follow
them in the training texts.  A byte not seen in a context escapes to the next shorter one; bytes already
offered by the longer context are excluded there.  With T counts and D different bytes left in a
context, a byte of count n gets (2 n - 1) / 2 T and the escape D / 2 T.

A text is its lower-case words with one blank between them and a line feed at its end.  The trie
grows with the corpus and is never held in one place: documents are dealt to parts of ``PART_BYTES``, each
part asks for the strings and words that occur in it, and gets their values back.

Contexts of up to two bytes have at most 2**24 strings and are solved as a table.  All longer contexts that
end in the same three bytes lie in one bucket, so that a bucket solves its longer contexts in one pass.
Parts and buckets send each other sorted keys as packed blocks, which take a few bytes a string.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.store import store
from tessera.llm.words import split_words, text_slices

ORDER = 6
SHORT_ORDER = 2
SPREAD = 16
PART_BYTES = 32 << 20
MERGE_ROWS = 3_000_000
WORD_BIT = np.uint64(1 << 63)
END_WORD = WORD_BIT
SHORT_COLUMNS = {"s": "long", "n": "long", "t": "long", "d": "long", "shorter": "double"}
_PAD = b"\n" * ORDER


def _normal(texts: list[bytes]) -> list[bytes]:
    return [b" ".join(t.lower().split()) for t in texts]


def _strings(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For every byte of the normal texts and their ends, it and the ORDER bytes before it; and its text's index."""
    b = np.frombuffer(b"".join(_PAD + t + b"\n" for t in texts), np.uint8).astype(np.uint64)
    n = len(b) - ORDER
    codes = np.zeros(n, np.uint64)
    for j in range(ORDER + 1):
        codes = codes << np.uint64(8) | b[j:n + j]
    lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 1 + ORDER
    owner = np.repeat(np.arange(len(texts)), lengths)[ORDER:]
    starts = np.cumsum(lengths) - lengths
    inside = np.arange(n) - starts[owner] >= 0
    return codes[inside], owner[inside]


def _words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all words, and their text's index."""
    words = split_words(texts)
    keys = (words.hashes | WORD_BIT) & ~np.uint64(1)
    return np.where(keys == END_WORD, END_WORD + np.uint64(2), keys), np.repeat(np.arange(len(texts)), np.diff(words.first))


def _merged(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    key, count = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(key, kind="stable")
    key, count = key[order], count[order]
    head = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
    return key[head], np.add.reduceat(count, head)


def _pack(values: np.ndarray) -> bytes:
    """Compress 64-bit values byte by byte: all lowest bytes first, all highest last."""
    return zstandard.compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T).tobytes(), 3)


def _unpack(block: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(block), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _pack_keys(keys: np.ndarray) -> bytes:
    return _pack(np.diff(keys, prepend=np.uint64(0)))


def _unpack_keys(block: bytes) -> np.ndarray:
    return np.cumsum(_unpack(block, np.uint64), dtype=np.uint64)


def _pack_costs(values: np.ndarray) -> tuple[bytes, bytes]:
    """The different values, and each one's place among them: few costs differ."""
    kinds, place = np.unique(values, return_inverse=True)
    return _pack(kinds), _pack(place.astype(np.int64))


def _short_bucket(context: Column, spread: Column | int, buckets: int) -> Column:
    return F.pmod(F.shiftright(context * 2654435761, 16) + spread, F.lit(buckets)).cast("int")


def _buckets(keys: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each string, by the three bytes before its last, or word."""
    context, third = keys >> np.uint64(8) & np.uint64(0xFFFF), keys >> np.uint64(24) & np.uint64(SPREAD - 1)
    strings = (context * np.uint64(2654435761) >> np.uint64(16)) + third
    return (np.where(keys & WORD_BIT, keys >> np.uint64(8), strings) % np.uint64(buckets)).astype(np.int32)


def _count(dealt: DataFrame, buckets: int) -> DataFrame:
    """How often the strings and words of a part occur in its training texts (0: only elsewhere).

    A row with a bucket holds a part's keys of that bucket and their counts, packed; a row without one holds
    the count of one string of ``SHORT_ORDER`` + 1 bytes.
    """
    schema = pa.schema([("part", pa.int32()), ("bucket", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary()),
                        ("key", pa.int64()), ("n", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, keys, counts = None, [], []

        def result() -> Iterator[pa.RecordBatch]:
            key, count = _merged(keys, counts)
            of = _buckets(key, buckets)
            order = np.argsort(of, kind="stable")
            cuts = np.flatnonzero(np.diff(of[order], prepend=-1, append=-1))
            for a, b in zip(cuts, cuts[1:], strict=False):
                at = order[a:b]
                yield pa.RecordBatch.from_pylist([{"part": part, "bucket": of[at[0]], "keys": _pack_keys(key[at]),
                                                   "counts": _pack(count[at])}], schema)
            strings = (key & WORD_BIT) == 0
            short, count = _merged([key[strings] & np.uint64((1 << 8 * (SHORT_ORDER + 1)) - 1)], [count[strings]])
            none = [pa.nulls(len(short), schema.field(name).type) for name in ("bucket", "keys", "counts")]
            yield pa.record_batch([pa.repeat(pa.scalar(part, pa.int32()), len(short)), *none, pa.array(short.view(np.int64)),
                                   pa.array(count)], schema=schema)

        for batch in batches:
            for rows, texts in text_slices(batch):
                parts = rows.column("part").to_numpy()
                learn = rows.column("learn").to_numpy(zero_copy_only=False).astype(np.uint64)
                normal = _normal(texts)
                for own in np.unique(parts):
                    if part is not None and own != part:
                        yield from result()
                        keys, counts = [], []
                    part = int(own)
                    at = np.flatnonzero(parts == own)
                    chosen = [normal[i] for i in at]
                    for found, owner in (_strings(chosen), _words(chosen), (np.full(len(at), END_WORD), np.arange(len(at)))):
                        # The training flag rides in a free low bit, so that one sort counts both kinds of text.
                        shift = np.uint64(0 if len(found) and found[0] & WORD_BIT else 1)
                        flagged = np.sort(found << shift | learn[at][owner])
                        head = np.flatnonzero(np.concatenate(([True], flagged[1:] != flagged[:-1]))) if len(flagged) else []
                        if len(head):
                            n = np.diff(np.append(head, len(flagged)))
                            kinds = flagged[head]
                            keys.append((kinds & ~np.uint64(1)) >> shift)
                            counts.append(n * (kinds & np.uint64(1)).astype(np.int64))
                    if sum(map(len, keys)) > MERGE_ROWS:
                        key, count = _merged(keys, counts)
                        keys, counts = [key], [count]
        if keys:
            yield from result()

    return dealt.mapInArrow(run, "part int, bucket int, keys binary, counts binary, key long, n long")


def short_contexts(totals: DataFrame) -> DataFrame:
    """Contexts of ``SHORT_ORDER`` bytes, from the training count n of each string (key) one byte longer.

    Returns per string s: n, the count t and number of different bytes d of its context, and ``shorter``: the
    log10 probability of its last byte once that context has escaped.  Orders build on each other.  No context
    has more than 256 strings, and no string extends to more than 256, so no key is large.
    """
    seen, rows = F.col("n") > 0, None
    for order in range(SHORT_ORDER + 1):
        shared = F.col("key").bitwiseAND(F.lit((1 << 8 * (order + 1)) - 1))
        own = totals.groupBy(shared.alias("s")).agg(F.sum("n").alias("n"))
        context = Window.partitionBy(F.shiftright("s", 8))
        counts = {"t": F.sum("n").over(context), "d": F.count_if(seen).over(context)}
        if rows is None:
            rows = own.withColumns(counts).withColumn("shorter", -F.log10(F.greatest(256.0 - F.col("d"), F.lit(1.0))))
            continue
        below = rows.select(*(F.col(c).alias(f"_{c}") for c in ("s", "n", "t", "d", "shorter")))
        rows = own.join(below, F.col("s").bitwiseAND(F.lit((1 << 8 * order) - 1)) == F.col("_s"))
        rows = rows.withColumns(counts | {"offered": F.sum(F.when(seen, F.col("_n")).otherwise(0)).over(context)})
        total, kinds = F.col("_t") - F.col("offered"), F.col("_d") - F.col("d")
        shorter = (F.when(seen, 0.0).when(F.col("_n") > 0, F.log10((2 * F.col("_n") - 1) / (2 * total)))
                   .otherwise(F.when(kinds > 0, F.log10(kinds / (2 * total))).otherwise(0.0) + F.col("_shorter")))
        rows = rows.select("s", "n", "t", "d", shorter.alias("shorter"))
    return rows


def _log_share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """log10 of part / (2 * whole), 0 where either is 0."""
    some = (part > 0) & (whole > 0)
    return np.log10(np.where(some, part, 1) / np.where(some, 2 * whole, 1))


def string_costs(keys: np.ndarray, n: np.ndarray, short: dict[str, np.ndarray]) -> np.ndarray:
    """log10 probability of the last byte of each string (sorted, whole contexts) after the others."""
    levels, s, count = [], keys, n
    for order in range(ORDER, SHORT_ORDER, -1):
        shared, below = np.unique(s & np.uint64((1 << 8 * order) - 1), return_inverse=True)
        levels.append((s, count, below))
        s, count = shared, np.bincount(below, count, len(shared)).astype(np.int64)
    at = np.searchsorted(short["s"], s)
    fewer, t, d, shorter = (short[c][at] for c in ("n", "t", "d", "shorter"))
    for s, count, below in reversed(levels):
        fewer, t, d, shorter = fewer[below], t[below], d[below], shorter[below]
        head = np.flatnonzero(np.concatenate(([True], s[1:] >> np.uint64(8) != s[:-1] >> np.uint64(8))))
        size, seen = np.diff(np.append(head, len(s))), count > 0
        offered, own_t, own_d = (np.repeat(np.add.reduceat(x, head), size)
                                 for x in (np.where(seen, fewer, 0), count, seen.astype(np.int64)))
        escaped = np.where(fewer > 0, _log_share(2 * fewer - 1, t - offered), _log_share(d - own_d, t - offered) + shorter)
        fewer, t, d, shorter = count, own_t, own_d, np.where(seen, 0.0, escaped)
    return np.where(fewer > 0, _log_share(2 * fewer - 1, t), _log_share(d, t) + shorter)


def _solve(counts: DataFrame, buckets: int) -> DataFrame:
    """Each part's keys with their values: costs of strings and training counts of words.

    Rows without a part hold the training count n and number of different training words of a bucket.
    """
    short = short_contexts(counts.where("bucket IS NULL").groupBy("key").agg(F.sum("n").alias("n")))
    places = F.array_distinct(F.array(*[_short_bucket(F.shiftright("s", 8), i, buckets) for i in range(SPREAD)]))
    asked = counts.where("bucket IS NOT NULL").select(
        "bucket", "part", "keys", "counts", *[F.lit(None).cast(kind).alias(c) for c, kind in SHORT_COLUMNS.items()])
    known = short.select(F.explode(places).alias("bucket"), F.lit(None).cast("int").alias("part"), F.lit(None).cast("binary").alias("keys"),
                         F.lit(None).cast("binary").alias("counts"), *SHORT_COLUMNS)
    schema = pa.schema([("part", pa.int32()), ("keys", pa.binary()), ("kinds", pa.binary()), ("places", pa.binary()),
                        ("n", pa.int64()), ("words", pa.int64())])

    def solve(blocks: list[dict], table: pa.Table) -> Iterator[pa.RecordBatch]:
        keys = [_unpack_keys(b["keys"]) for b in blocks]
        key, n = _merged(keys, [_unpack(b["counts"], np.int64) for b in blocks])
        first_word = np.searchsorted(key, WORD_BIT)
        columns = {c: table.column(c).to_numpy() for c in SHORT_COLUMNS}
        order = np.argsort(columns["s"])
        value = n.astype(float)
        if first_word:
            value[:first_word] = string_costs(key[:first_word], n[:first_word], {
                c: (v.astype(np.uint64) if c == "s" else v)[order] for c, v in columns.items()})
        words = n[first_word:]
        yield pa.RecordBatch.from_pylist([{"n": int(words.sum()), "words": int((words > 0).sum())}], schema)
        for block, own in zip(blocks, keys, strict=True):
            kinds, places = _pack_costs(value[np.searchsorted(key, own)])
            yield pa.RecordBatch.from_pylist([{"part": block["part"], "keys": block["keys"], "kinds": kinds, "places": places}], schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, blocks, rows = None, [], []
        for batch in batches:
            of = batch.column("bucket").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(of)) + 1).tolist(), len(of)]
            for a, b in zip(cuts, cuts[1:], strict=False):
                if b == a:
                    continue
                if of[a] != bucket and blocks:
                    yield from solve(blocks, pa.Table.from_batches(rows))
                if of[a] != bucket:
                    bucket, blocks, rows = of[a], [], []
                own = batch.slice(a, b - a)
                packed = own.column("part").is_valid()
                blocks += own.filter(packed).select(["part", "keys", "counts"]).to_pylist()
                rows.append(own.filter(pc.invert(packed)).select(list(SHORT_COLUMNS)))
        if blocks:
            yield from solve(blocks, pa.Table.from_batches(rows))

    return asked.union(known).repartitionById(buckets, "bucket").sortWithinPartitions("bucket").mapInArrow(
        run, "part int, keys binary, kinds binary, places binary, n long, words long")


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """Score every whole text of ``docs`` (doc_id, text) by a model of the texts where ``learn`` holds.

    Returns doc_id, n_tokens (words and one end), n_known (tokens seen in training), train_tokens,
    base_score (log10 probability by smoothed token counts) and score (by the byte model).  A null text
    counts as empty.  Without training texts every byte costs log10 256.
    """
    size = docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 64)).first()[0] or 0
    parts = max(1, -(-size // PART_BYTES))
    part = F.pmod(F.xxhash64(F.lit(11), "doc_id", F.crc32(F.col("text").cast("binary"))), F.lit(parts)).cast("int")
    dealt = docs.select(part.alias("part"), F.col("doc_id").cast("long"), "text", F.coalesce(learn, F.lit(False)).alias("learn"))
    solved = store(_solve(store(_count(dealt.repartitionById(parts, "part"), parts), "byte-counts"), parts), "byte-values")
    train, kinds = (x or 0 for x in solved.agg(F.sum("n"), F.sum("words")).first())
    packed = ("keys", "kinds", "places")
    model = solved.where("part IS NOT NULL").select(
        "part", F.lit(0).alias("kind"), F.lit(None).cast("long").alias("doc_id"), F.lit(None).cast("string").alias("text"), *packed)
    texts = dealt.select("part", F.lit(1).alias("kind"), "doc_id", "text", *[F.lit(None).cast("binary").alias(c) for c in packed])
    base = float(np.log10(train + kinds + 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, keys, found, ready = None, [], [], False
        for batch in batches:
            kind = batch.column("kind").to_numpy()
            of = batch.column("part").to_numpy()
            cuts = [0, *(np.flatnonzero((np.diff(kind) != 0) | (np.diff(of) != 0)) + 1).tolist(), len(kind)]
            for a, b in zip(cuts, cuts[1:], strict=False):
                if b == a:
                    continue
                rows = batch.slice(a, b - a)
                if of[a] != part:
                    part, keys, found, ready = of[a], [], [], False
                if kind[a] == 0:
                    for block in rows.select(packed).to_pylist():
                        keys.append(_unpack_keys(block["keys"]))
                        found.append(_unpack(block["kinds"], np.float64)[_unpack(block["places"], np.int64)])
                    continue
                if not ready:
                    key, value = np.concatenate(keys), np.concatenate(found)
                    order = np.argsort(key)
                    key, value, ready = key[order], value[order], True
                    keys, found = [key], [value]
                for own, texts_ in text_slices(rows):
                    normal = _normal(texts_)
                    n = len(normal)
                    codes, owner = _strings(normal)
                    # Sorted lookups stay in cache.
                    order = np.argsort(codes)
                    score = np.bincount(owner[order], value[np.searchsorted(key, codes[order])], n)
                    words_, owner = _words(normal)
                    seen = value[np.searchsorted(key, words_)]
                    end = value[np.searchsorted(key, END_WORD)]
                    n_tokens = np.bincount(owner, minlength=n) + 1
                    yield pa.record_batch([
                        own.column("doc_id"), pa.array(n_tokens),
                        pa.array(np.bincount(owner[seen > 0], minlength=n) + int(end > 0)), pa.repeat(train, n),
                        pa.array(np.bincount(owner, np.log10(seen + 1), n) + np.log10(end + 1) - base * n_tokens),
                        pa.array(score)], ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return (model.union(texts).repartitionById(parts, "part").sortWithinPartitions("part", "kind").mapInArrow(
        run, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"))
