"""Words and word shingles of whole Arrow batches as 64-bit hashes.

A word is a run of bytes other than space and the control characters 9 to
13; A-Z count as a-z.  All functions work on the bytes of many texts at once,
without a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
CHUNK_BYTES = 2 << 20

_GAP = np.zeros(256, bool)
_GAP[[32, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256, dtype=np.uint64) + np.uint64(1)
_LOWER[65:91] += np.uint64(32)
_BASE = np.uint64(0xD6E8FEB86659FD93)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_PLACES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                    0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD], np.uint64)


class _TaskTables(dict):
    """Tables that every task builds for itself; they do not travel with the functions that use them."""

    def __reduce__(self):
        return _TaskTables, ()


_powers: dict[str, np.ndarray] = _TaskTables()


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(base: np.uint64, name: str, n: int) -> np.ndarray:
    table = _powers.get(name)
    if table is None or len(table) < n:
        table = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        if n <= 2 * CHUNK_BYTES:
            _powers[name] = table
    return table[:n]


def text_chunks(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole texts as ``(first row, bytes, bounds)``; null texts are empty.

    A run holds about ``chunk_bytes``; a longer text forms a run of its own.
    """
    column = column.fill_null("") if pa.types.is_string(column.type) else column.fill_null(b"")
    _, offsets, data = column.buffers()
    n = len(column)
    if not n:
        return
    bounds = np.frombuffer(offsets, np.int32)[column.offset:column.offset + n + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + chunk_bytes, "right")) - 1)
        yield first, raw[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first]
        first = last


def word_spans(data: np.ndarray, bounds: np.ndarray, gap: np.ndarray = _GAP) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every word; ``gap`` tells which bytes part words."""
    solid = ~gap[data]
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    begins[edges] = solid[edges]
    ends = solid.copy()
    ends[:-1] &= ~solid[1:]
    ends[edges - 1] = solid[edges - 1]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


class SpanHasher:
    """Hashes any spans of a run of bytes in constant time each."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_LOWER[data] * _power_table(_BASE, "up", len(data)), out=self.sums[1:])
        self.down = _power_table(_INVERSE, "down", len(data) + 1)

    def __call__(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mix((self.sums[stop] - self.sums[start]) * self.down[start] + (stop - start).astype(np.uint64))


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in text order, and each text's bounds in that array."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    start, stop = word_spans(data, bounds)
    return SpanHasher(data)(start, stop), np.searchsorted(start, bounds)


def shingle_hashes(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Hash of every window of ``size`` words, in order; fewer words form one window."""
    n = len(words)
    if not n:
        return words
    width = min(n, size)
    total = np.full(n - width + 1, width, np.uint64)
    for j in range(width):
        total += words[j:n - width + 1 + j] * _PLACES[j % len(_PLACES)] ^ np.uint64(j)
    return mix(total)


def shingle_sets(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """``(row, sorted distinct shingle hashes)`` of every text of a column."""
    for first, data, bounds in text_chunks(column):
        words, at = word_hashes(data, bounds)
        for i in range(len(bounds) - 1):
            yield first + i, np.unique(shingle_hashes(words[at[i]:at[i + 1]]))
