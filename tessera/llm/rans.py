"""Static range asymmetric numeral coding of token ids, vectorised over interleaved lanes.

A block codes its ids with one frequency table shared by all blocks.  Id i belongs to lane
i mod L; all lanes advance together as numpy vectors and write to one stream of 32-bit words.
Every ``STEPS`` ids of a lane the block holds a checkpoint: the lanes' states, the place in the
stream and the CRC-32 of the segment's ids.  Any segment can be decoded without the ones before it.

Block layout, little-endian: magic ``TRB1``, ids (u4), lanes (u4), segments (u4), words (u4);
for each segment its first word (u4), its checksum (u4) and the lanes' states (u8 each); the words.
"""

from __future__ import annotations

import struct
import zlib
from dataclasses import dataclass
from functools import cached_property

import numpy as np

MAGIC = b"TRB1"
MAX_LANES = 1024
STEPS = 256
LOW = np.uint64(1 << 31)
WORD = np.uint64(32)
_HEAD = struct.Struct("<4sIIII")


@dataclass(frozen=True)
class FrequencyTable:
    """Slots out of ``2**bits`` for each id; an id that occurs has one slot at least."""

    slots: np.ndarray
    bits: int

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> FrequencyTable:
        """Scale counts to slots so that the code length comes close to the entropy of the counts."""
        counts = np.asarray(counts, np.float64)
        seen = counts > 0
        bits = min(24, max(16, int(seen.sum()).bit_length() + 4))
        size = 1 << bits
        slots = np.zeros(len(counts), np.int64)
        if seen.any():
            slots[seen] = np.maximum(1, np.floor(counts[seen] / counts.sum() * size)).astype(np.int64)
            spare = size - int(slots.sum())
            order = np.argsort(-slots, kind="stable")
            while spare:
                # Spread what is left over, or owed, on the most frequent ids in proportion.
                step = np.trunc(slots[order] / slots.sum() * spare).astype(np.int64)
                step = np.maximum(step, 1 - slots[order]) * (slots[order] > 0)
                if not step.any():
                    step[0] = 1 if spare > 0 else -1
                slots[order] += step
                spare = size - int(slots.sum())
        return cls(slots.astype(np.uint32), bits)

    @cached_property
    def starts(self) -> np.ndarray:
        return (np.cumsum(self.slots, dtype=np.uint64) - self.slots).astype(np.uint64)

    @cached_property
    def ids(self) -> np.ndarray:
        """The id that owns each slot."""
        return np.repeat(np.arange(len(self.slots), dtype=np.uint32), self.slots)


def encode_block(ids: np.ndarray, table: FrequencyTable) -> bytes:
    """Code ``ids``; each must have slots in ``table``."""
    n = len(ids)
    lanes = min(MAX_LANES, 1 << max(0, (n // 64).bit_length() - 1)) if n else 1
    steps = -(-n // lanes)
    slots, starts = table.slots[ids].astype(np.uint64), table.starts[ids]
    if n and not slots.all():
        raise ValueError("an id has no frequency")
    bits, room = np.uint64(table.bits), np.uint64(63 - table.bits)
    state = np.full(lanes, LOW, np.uint64)
    stream: list[np.ndarray] = []
    written, marks = 0, []
    for step in range(steps - 1, -1, -1):
        a = step * lanes
        f, c = slots[a:a + lanes], starts[a:a + lanes]
        x = state[:len(f)]
        full = x >= f << room
        if full.any():
            words = x[full].astype(np.uint32)
            stream.append(words)
            written += len(words)
            x = np.where(full, x >> WORD, x)
        high, low = np.divmod(x, f)
        state[:len(f)] = (high << bits) + low + c
        if step % STEPS == 0:
            part = np.ascontiguousarray(ids[a:a + STEPS * lanes], "<u4")
            marks.append((written, zlib.crc32(part), state.astype("<u8").tobytes()))
    head = _HEAD.pack(MAGIC, n, lanes, len(marks), written)
    points = b"".join(struct.pack("<II", written - at, crc) + states for at, crc, states in reversed(marks))
    return head + points + b"".join(w.astype("<u4").tobytes() for w in reversed(stream))


def segment_count(block: bytes) -> int:
    return _HEAD.unpack_from(block)[3]


def decode_segment(block: bytes, segment: int, table: FrequencyTable) -> np.ndarray:
    """The ids of one segment, read from its checkpoint and held against its checksum."""
    magic, n, lanes, segments, written = _HEAD.unpack_from(block)
    if magic != MAGIC or not 0 <= segment < segments:
        raise ValueError("not a block of token ids, or no such segment")
    point = 8 + 8 * lanes
    at = _HEAD.size + segment * point
    position, crc = struct.unpack_from("<II", block, at)
    state = np.frombuffer(block, "<u8", lanes, at + 8).copy()
    words = np.frombuffer(block, "<u4", written, _HEAD.size + segments * point)
    first = segment * STEPS * lanes
    out = np.empty(min(n - first, STEPS * lanes), "<u4")
    bits, mask = np.uint64(table.bits), np.uint64((1 << table.bits) - 1)
    for a in range(0, len(out), lanes):
        x = state[:min(lanes, len(out) - a)]
        slot = x & mask
        ids = table.ids[slot]
        out[a:a + lanes] = ids
        x = table.slots[ids] * (x >> bits) + slot - table.starts[ids]
        short = np.flatnonzero(x < LOW)
        if len(short):
            x[short] = (x[short] << WORD) | words[position:position + len(short)]
            position += len(short)
        state[:len(x)] = x
    if zlib.crc32(out) != crc:
        raise ValueError("checksum mismatch: the block is damaged or its table is another")
    return out


def decode_block(block: bytes, table: FrequencyTable) -> np.ndarray:
    """All ids of a block."""
    parts = [decode_segment(block, i, table) for i in range(segment_count(block))]
    return np.concatenate(parts) if parts else np.zeros(0, "<u4")
