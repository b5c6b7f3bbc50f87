"""Vectorised word hashing for tasks that score whole texts.

A text is cut into runs of word bytes (letters, digits, anything outside ASCII)
and runs of punctuation; white space and control bytes separate them. Each run
becomes one 64-bit hash, computed for a whole slab of texts at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

# Texts are hashed in slabs of about this many bytes, which bounds the memory of
# a task however long its texts are.
SLAB_BYTES = 1 << 18

_KIND = np.full(256, 1, np.uint8)
_KIND[[b for b in range(128) if not chr(b).isalnum()]] = 2
_KIND[:33] = 0
_KIND[127] = 0

_BASE = 0x9E3779B97F4A7C15


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP = _powers(_BASE, 2 * SLAB_BYTES)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), 2 * SLAB_BYTES)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that any of their bits can pick a bucket."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(slab: bytes, punctuation: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """The hash and the start offset of every run in a slab, punctuation included or not."""
    if not slab:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    data = np.frombuffer(slab, np.uint8)
    kind = _KIND[data]
    starts = np.flatnonzero(np.concatenate(([True], kind[1:] != kind[:-1])))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _UP[: len(data)])))
    ends = np.append(starts[1:], len(data))
    keep = kind[starts] > 0 if punctuation else kind[starts] == 1
    starts, ends = starts[keep], ends[keep]
    return mix((sums[ends] - sums[starts]) * _DOWN[starts]), starts


def slabs(texts: Iterable[bytes | None]) -> Iterator[tuple[np.ndarray, np.ndarray, bytes]]:
    """Group texts into slabs: the row number and start offset of each part, and the joined bytes.

    Parts end with a line break, so no run spans two of them. A text longer than
    a slab is cut at white space and its row number appears in several slabs.
    """
    rows, starts, parts, size = [], [], [], 0
    for row, text in enumerate(texts):
        for part in _cut(text or b""):
            if parts and size + len(part) > SLAB_BYTES:
                yield np.array(rows), np.array(starts), b"".join(parts)
                rows, starts, parts, size = [], [], [], 0
            rows.append(row)
            starts.append(size)
            parts += (part, b"\n")
            size += len(part) + 1
    if parts:
        yield np.array(rows), np.array(starts), b"".join(parts)


def _cut(text: bytes) -> Iterator[bytes]:
    at = 0
    while len(text) - at > SLAB_BYTES:
        middle, limit = at + SLAB_BYTES // 2, at + SLAB_BYTES
        end = next((e for e in (text.rfind(b"\n", middle, limit), text.rfind(b" ", middle, limit)) if e > 0), limit)
        yield text[at:end]
        at = end
    yield text[at:]
