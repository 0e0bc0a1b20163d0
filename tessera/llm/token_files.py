"""Token ids of a corpus in entropy-coded files, in document order, and their reader.

A folder holds two Parquet tables, so that Spark's committers guard the writes on any store:
``table`` with the slots of each token id, and ``blocks`` with independent blocks of whole
documents (see ``rans``).  Blocks are ordered by ``part`` and ``block``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.rans import FrequencyTable, decode_block, encode_block
from tessera.llm.store import store
from tessera.llm.tokens import piece_encoder
from tessera.llm.words import text_slices

BLOCK_TOKENS = 1 << 19


def tokenize(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Ids of each text with ``end_id`` behind them, and for each task a row that counts its ids.

    Columns: doc_id, ids (binary, 4 bytes an id), counts (binary, 8 bytes an id; null but in count rows).
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(tokenizer)
        counts = np.zeros(max(encoder.tokenizer.get_vocab_size(), end_id + 1), np.int64)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for rows, texts in text_slices(batch):
                ids = [x + end for x in encoder.encode([t.decode() for t in texts])]
                counts += np.bincount(np.frombuffer(b"".join(ids), "<u4"), minlength=len(counts))
                yield pa.record_batch([rows.column("doc_id"), pa.array(ids, pa.binary()), pa.nulls(len(ids), pa.binary())],
                                      ["doc_id", "ids", "counts"])
        if counts.any():
            yield pa.record_batch([pa.nulls(1, pa.int64()), pa.nulls(1, pa.binary()), pa.array([counts.tobytes()])],
                                  ["doc_id", "ids", "counts"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids binary, counts binary")


def _token_counts(tokens: DataFrame) -> np.ndarray:
    """Corpus counts of each id; the driver gets one row for each id of the vocabulary at most."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for value in batch.column(0).to_pylist():
                counts = np.frombuffer(value, np.int64)
                used = np.flatnonzero(counts)
                yield pa.record_batch([pa.array(used), pa.array(counts[used])], ["token", "n"])

    found = (tokens.where(F.col("counts").isNotNull()).select("counts").mapInArrow(run, "token long, n long")
             .groupBy("token").agg(F.sum("n").alias("n")).collect())
    counts = np.zeros(max((r.token for r in found), default=0) + 1, np.int64)
    for r in found:
        counts[r.token] = r.n
    return counts


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Write the ids of every document's whole text to ``path``, by ascending doc_id.

    ``docs`` has doc_id and text; other columns are left out.  A null text counts as empty, a null
    doc_id comes first, and documents with the same id stand next to each other.
    """
    spark = docs.sparkSession
    tokens = store(tokenize(docs, tokenizer, end_id), "tokens")
    table = FrequencyTable.from_counts(_token_counts(tokens))
    spark.createDataFrame(
        pa.table({"token": np.arange(len(table.slots)), "slots": table.slots.astype(np.int64)}).to_pandas()
    ).coalesce(1).write.parquet(f"{path}/table")
    shared = spark.sparkContext.broadcast(table)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, block, held = TaskContext.get().partitionId(), 0, []
        size = 0

        def flush() -> pa.RecordBatch:
            ids = b"".join(x for _, x in held)
            data = encode_block(np.frombuffer(ids, "<u4"), shared.value)
            return pa.record_batch([
                pa.array([part], pa.int32()), pa.array([block], pa.int32()), pa.array([len(ids) // 4], pa.int64()),
                pa.array([[d for d, _ in held]], pa.list_(pa.int64())),
                pa.array([[len(x) // 4 for _, x in held]], pa.list_(pa.int64())), pa.array([data], pa.binary()),
            ], ["part", "block", "n_tokens", "doc_ids", "lengths", "data"])

        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                held.append((doc_id, ids.as_py()))
                size += len(held[-1][1]) // 4
                if size >= BLOCK_TOKENS:
                    yield flush()
                    block, size, held = block + 1, 0, []
        if held:
            yield flush()

    (tokens.where(F.col("counts").isNull()).select("doc_id", "ids").repartitionByRange("doc_id")
     .sortWithinPartitions("doc_id", "ids")
     .mapInArrow(run, "part int, block int, n_tokens long, doc_ids array<long>, lengths array<long>, data binary")
     .write.option("compression", "none").parquet(f"{path}/blocks"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row a document: doc_id, part, block, before (ids of earlier documents in the block), ids (binary)."""
    rows = spark.read.parquet(f"{path}/table").orderBy("token").collect()
    slots = np.array([r.slots for r in rows], np.uint32)
    shared = spark.sparkContext.broadcast(FrequencyTable(slots, int(slots.sum()).bit_length() - 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, block, doc_ids, lengths, data = (batch.column(i)[row] for i in range(5))
                ids = decode_block(data.as_py(), shared.value)
                ends = 4 * np.cumsum(lengths.values.to_numpy())
                starts = ends - 4 * lengths.values.to_numpy()
                raw = ids.tobytes()
                texts = [raw[a:b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
                yield pa.record_batch([
                    doc_ids.values, pa.repeat(part, len(texts)), pa.repeat(block, len(texts)), pa.array(starts // 4),
                    pa.array(texts, pa.binary()),
                ], ["doc_id", "part", "block", "before", "ids"])

    return (spark.read.parquet(f"{path}/blocks").select("part", "block", "doc_ids", "lengths", "data")
            .mapInArrow(run, "doc_id long, part int, block int, before long, ids binary"))


def block_starts(spark: SparkSession, path: str) -> DataFrame:
    """Ids before each block: part, block, block_start.  Sums run in each part, then over the parts' totals."""
    blocks = spark.read.parquet(f"{path}/blocks").select("part", "block", "n_tokens")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (blocks.groupBy("part").agg(F.sum("n_tokens").alias("n"))
             .select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("part_start")))
    inside = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    return (blocks.withColumn("inside", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0))).join(parts, "part")
            .select("part", "block", (F.col("part_start") + F.col("inside")).alias("block_start")))
