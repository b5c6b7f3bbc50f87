"""Interleaved range asymmetric numeral coding of token ids with a shared, fixed frequency table.

A block codes its tokens in ``LANES`` interleaved 64-bit states: token ``t``
belongs to lane ``t % LANES``, so one numpy step codes a token of every lane.
Every ``CHECKPOINT_STEPS`` steps the block keeps all states and its place in the
word stream; decoding can start at any of these checkpoints, and the stretches
between them can be decoded in parallel. A checksum covers the whole block.
"""

from __future__ import annotations

import struct
import zlib
from dataclasses import dataclass

import numpy as np

LANES = 1024
CHECKPOINT_STEPS = 128

_LOW = np.uint64(1 << 31)  # states stay in [2**31, 2**63)
_WORD = np.uint64(32)
_HEAD = struct.Struct("<IQQ")


@dataclass
class FrequencyTable:
    """Frequencies of all tokens, scaled to sum to ``2**precision``."""

    frequencies: np.ndarray
    precision: int

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> FrequencyTable:
        """Scale counts so that every token that occurs keeps at least one slot."""
        precision = max(12, int(len(counts)).bit_length() + 3)
        used = counts > 0
        spare = (1 << precision) - int(used.sum())
        scaled = np.where(used, 1 + np.floor(counts / max(1, counts.sum()) * spare), 0).astype(np.int64)
        if len(counts):
            scaled[scaled.argmax()] += (1 << precision) - scaled.sum()
        return cls(scaled.astype(np.uint64), precision)

    def __post_init__(self) -> None:
        self.starts = np.concatenate((np.zeros(1, np.uint64), np.cumsum(self.frequencies)[:-1])).astype(np.uint64)
        self.slots = np.repeat(np.arange(len(self.frequencies), dtype=np.uint32), self.frequencies.astype(np.int64))


def encode_block(tokens: np.ndarray, table: FrequencyTable) -> bytes:
    """Code one block; every token must have a frequency."""
    bits = np.uint64(table.precision)
    states = np.full(LANES, _LOW, np.uint64)
    steps = -(-len(tokens) // LANES)
    words: list[np.ndarray] = []
    checkpoints: list[tuple[int, bytes]] = []
    written = 0
    for step in range(steps - 1, -1, -1):
        row = tokens[step * LANES : (step + 1) * LANES]
        f, x = table.frequencies[row], states[: len(row)]
        full = x >= (f << (np.uint64(63) - bits))
        if full.any():
            words.append(x[full].astype(np.uint32))
            written += len(words[-1])
            x = np.where(full, x >> _WORD, x)
        whole = x // f
        states[: len(row)] = (whole << bits) + (x - whole * f) + table.starts[row]
        if step % CHECKPOINT_STEPS == 0:
            checkpoints.append((written, states.tobytes()))
    body = b"".join(struct.pack("<Q", written - at) + kept for at, kept in reversed(checkpoints))
    body += b"".join(w.tobytes() for w in reversed(words))
    return _HEAD.pack(zlib.crc32(body), len(tokens), len(checkpoints)) + body


def decode_block(block: bytes, table: FrequencyTable, first: int = 0, last: int | None = None) -> np.ndarray:
    """Decode the stretches ``first`` to ``last`` (exclusive; all by default) between checkpoints.

    Raises ``ValueError`` if the block's checksum does not match.
    """
    checksum, n, checkpoints = _HEAD.unpack_from(block)
    body = memoryview(block)[_HEAD.size :]
    if zlib.crc32(body) != checksum:
        raise ValueError("token block is damaged: its checksum does not match")
    last = checkpoints if last is None else min(last, checkpoints)
    if first >= last:
        return np.zeros(0, np.uint32)
    entry = 8 + 8 * LANES
    words = np.frombuffer(body, np.uint32, offset=checkpoints * entry)
    at = struct.unpack_from("<Q", body, first * entry)[0]
    states = np.frombuffer(body, np.uint64, LANES, first * entry + 8).copy()
    bits, mask = np.uint64(table.precision), np.uint64((1 << table.precision) - 1)
    begin, end = first * CHECKPOINT_STEPS * LANES, min(n, last * CHECKPOINT_STEPS * LANES)
    out = np.empty(end - begin, np.uint32)
    for start in range(0, len(out), LANES):
        x = states[: min(LANES, len(out) - start)]
        slot = x & mask
        token = table.slots[slot]
        out[start : start + LANES] = token
        x = table.frequencies[token] * (x >> bits) + slot - table.starts[token]
        low = np.flatnonzero(x < _LOW)
        if len(low):
            x[low] = (x[low] << _WORD) | words[at : at + len(low)]
            at += len(low)
        states[: len(x)] = x
    return out
