"""Packing of tokenised documents into training sequences of a fixed length."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.configurations import Configuration, pack_histogram
from tessera.llm.ranks import rank_in_groups, shuffled_order
from tessera.llm.store import store
from tessera.llm.tokens import piece_encoder
from tessera.llm.words import text_slices

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Cut each document's ids, ``end_id`` last, into pieces of ``capacity``; only its first may be shorter.

    A null text counts as empty and gives one piece with the end alone.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = piece_encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for rows, texts in text_slices(batch):
                found: list[tuple] = []
                ids_of = encoder.encode([t.decode() for t in texts])
                for doc_id, ids in zip(rows.column(0).to_pylist(), ids_of, strict=True):
                    ids += end
                    total = len(ids) // 4
                    start, stop = 0, total % capacity or capacity
                    for piece in range(-(-total // capacity)):
                        found.append((doc_id, piece, start, stop - start, zlib.crc32(ids[4 * start:4 * stop])))
                        start, stop = stop, stop + capacity
                yield pa.record_batch([pa.array(c) for c in zip(*found, strict=True)][1:], schema=pa.schema(
                    [("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]
                )).add_column(0, pa.field("doc_id", pa.int64()), pa.array([f[0] for f in found], pa.int64()))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECE_SCHEMA)


def _places(packed: list[Configuration], capacity: int) -> dict[str, np.ndarray]:
    """Runs of places: items ``rank >= first`` of a length go to bins ``bin, bin + 1, ...`` at ``offset``."""
    rows, next_bin, used = [], 0, np.zeros(capacity + 1, np.int64)
    for c in packed:
        offset = 0
        for length in c.lengths:
            rows.append((length, used[length], next_bin, offset))
            used[length] += int(c.bins)
            offset += length
        next_bin += int(c.bins)
    rows.sort()
    length, first, bins, offset = (np.array([r[i] for r in rows], np.int64) for i in range(4))
    return {"length": length, "first": first, "bin": bins, "offset": offset}


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces of at most ``capacity`` tokens.

    Every sequence is filled without gaps from 0.  The driver sees the histogram of lengths only, and
    its solution holds some thousand configurations however many pieces there are.
    """
    demand = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():
        demand[row["length"]] = row["count"]
    places = pieces.sparkSession.sparkContext.broadcast(_places(pack_histogram(demand), capacity))
    order = pieces.withColumn("_order", shuffled_order(9, F.col("doc_id"), F.col("piece"), F.col("ids_crc32")))
    ranked = rank_in_groups(order, ["length"], "_order", ["doc_id", "piece", "ids_crc32"]).drop("_order")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at = places.value
        # One sorted key for (length, rank): ranks are below the number of pieces.
        span = int(at["first"].max(initial=0)) + 1
        keys = at["length"] * span + at["first"]
        for batch in batches:
            rank = batch.pop("rank").to_numpy()
            run_ = np.searchsorted(keys, batch["length"].to_numpy() * span + np.minimum(rank, span - 1), "right") - 1
            batch["sequence_id"] = at["bin"][run_] + rank - at["first"][run_]
            batch["offset"] = at["offset"][run_]
            yield batch

    return ranked.select("doc_id", "piece", "start", "length", "ids_crc32", "rank").mapInPandas(
        run, PIECE_SCHEMA + ", sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 0, capacity: int = 2048) -> DataFrame:
    """Pack the whole texts of ``docs`` (doc_id, text) into as few sequences as possible.

    One row a piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset.  Repeated rows are
    packed once each; an empty table gives an empty result.
    """
    return pack_pieces(store(token_pieces(docs, tokenizer, end_id, capacity), "pieces"), capacity)
