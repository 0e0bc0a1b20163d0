"""Words of texts as 64-bit hashes, computed for many texts at once with numpy.

A word is a maximal run of bytes other than the ASCII white space characters
(0x20 and 0x09 to 0x0D).  Hashes depend on nothing but the bytes of the word, so
they agree between tasks, runs and machines.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\\x20\\x09-\\x0D]+"
SLICE_BYTES = 1 << 21
ROW_COST = 1024

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_VALUES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers: dict[str, np.ndarray] = {}


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n-1 of an odd base and of its inverse modulo 2**64."""
    if len(_powers.get("up", ())) < n:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(max(n, SLICE_BYTES + 4096), base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"][:n], _powers["down"][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class Words:
    """Words of several texts: ``hashes`` in text order, ``first[i]:first[i + 1]`` those of text i."""

    buffer: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray
    text_starts: np.ndarray
    running: np.ndarray

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of any stretches of the buffer."""
        down = _power_table(len(self.buffer))[1]
        return mix((self.running[ends] - self.running[starts]) * down[starts])

    def runs(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of every ``k`` words in a row within one text, and the index of each run's first word."""
        n = len(self.hashes) - k + 1
        if n <= 0:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        h = np.zeros(n, np.uint64)
        for j in range(k):
            h = h * np.uint64(0xD6E8FEB86659FD93) + self.hashes[j:n + j]
        owner = np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))
        inside = np.flatnonzero(owner[:n] == owner[k - 1:])
        return mix(h[inside]), inside


def split_words(texts: list[bytes], lower: bool = True) -> Words:
    """The words of ``texts``; with ``lower`` the letters A to Z count as a to z."""
    buffer = np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    text_starts = 1 + np.concatenate(([0], np.cumsum(lengths + 1)))
    if lower:
        buffer = _LOWER[buffer]
    edge = np.diff(_SPACE[buffer].view(np.int8))
    starts, ends = np.flatnonzero(edge == -1) + 1, np.flatnonzero(edge == 1) + 1
    running = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUES[buffer] * _power_table(len(buffer))[0])))
    words = Words(buffer, starts, ends, np.zeros(0, np.uint64), np.searchsorted(starts, text_starts), text_starts, running)
    words.hashes = words.spans(starts, ends)
    return words


def text_slices(batch: pa.RecordBatch, column: str = "text",
                most: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut a batch into runs of rows with about ``most`` bytes each, ``ROW_COST`` counted a row; null gives none.

    A longer text makes a slice of its own, so memory follows the longest text.
    """
    at = batch.schema.get_field_index(column)
    text = batch.column(at).cast(pa.large_binary())
    sizes = pc.fill_null(pc.binary_length(text), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(sizes + ROW_COST) // most
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:], strict=False):
        if b > a:
            yield batch.slice(a, b - a), [x or b"" for x in text.slice(a, b - a).to_pylist()]


def word_count() -> Column:
    """Words of the text column; a null text has none."""
    return F.coalesce(F.expr(f"regexp_count(text, '{WORD}')"), F.lit(0)).cast("long")


def text_crc32() -> Column:
    """CRC-32 of the text's UTF-8 bytes; a null text counts as empty."""
    return F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary"))
