"""Suffix arrays and common prefixes of byte strings, vectorised over whole buckets.

Suffixes are classified as smaller or larger than their right neighbour.  The
leftmost smaller ones are sorted, first by the substring up to the next of
them and then by repeatedly doubling the number of substrings compared; all
other suffixes are induced from them in linear time, one first byte at a time.
"""

from __future__ import annotations

import numpy as np


def _smaller(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next; the empty suffix is the smallest."""
    step = np.append(np.sign(np.diff(text)), -1)
    # In a run of equal bytes the step behind the run decides.
    decides = np.where(step != 0, np.arange(len(text)), len(text) - 1)
    return step[np.minimum.accumulate(decides[::-1])[::-1]] > 0


class _Buckets:
    """Suffixes by first byte, in the order in which they are found."""

    def __init__(self) -> None:
        self.parts: list[list[np.ndarray]] = [[] for _ in range(256)]

    def add(self, text: np.ndarray, suffixes: np.ndarray) -> None:
        if len(suffixes):
            first = text[suffixes].astype(np.uint8)
            order = np.argsort(first, kind="stable")
            counts = np.bincount(first, minlength=256)
            ends = np.cumsum(counts)
            for byte in np.flatnonzero(counts):
                self.parts[byte].append(suffixes[order[ends[byte] - counts[byte]:ends[byte]]])

    def take(self, byte: int) -> np.ndarray:
        parts, self.parts[byte] = self.parts[byte], []
        return np.concatenate(parts) if parts else np.zeros(0, np.int64)


def _induce(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """The order of all suffixes that follows from the order of the leftmost smaller ones."""
    seeds, larger = _Buckets(), _Buckets()
    seeds.add(text, leftmost)
    larger.add(text, np.array([len(text) - 1]))
    larger_at: list[np.ndarray] = []
    for byte in range(256):
        found = []
        while len(batch := larger.take(byte)):
            found.append(batch)
            before = batch[batch > 0] - 1
            larger.add(text, before[~smaller[before]])
        larger_at.append(np.concatenate(found) if found else np.zeros(0, np.int64))
        before = seeds.take(byte) - 1
        before = before[before >= 0]
        larger.add(text, before[~smaller[before]])
    rest, parts = _Buckets(), []
    for byte in range(255, -1, -1):
        found = []
        while len(batch := rest.take(byte)):
            found.append(batch)
            before = batch[batch > 0] - 1
            rest.add(text, before[smaller[before]])
        before = larger_at[byte][::-1] - 1
        before = before[before >= 0]
        rest.add(text, before[smaller[before]])
        parts += [*found, larger_at[byte][::-1]]
    return np.concatenate(parts)[::-1]


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of a byte string in ascending order."""
    text = text.astype(np.int16)
    n = len(text)
    if n < 2:
        return np.arange(n)
    smaller = _smaller(text)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if not len(leftmost):
        return _induce(text, smaller, leftmost)
    by_substring = _induce(text, smaller, leftmost)
    is_leftmost = np.zeros(n, bool)
    is_leftmost[leftmost] = True
    order = by_substring[is_leftmost[by_substring]]
    lengths = np.zeros(n, np.int64)
    lengths[leftmost] = np.diff(np.append(leftmost, n - 1)) + 1
    names = np.zeros(n, np.int64)
    names[order] = np.cumsum(np.append(True, _differ(text, order[:-1], order[1:], lengths)))
    ranks = names[leftmost]
    span = 1
    while ranks.max() < len(ranks):
        then = np.zeros(len(ranks), np.int64)
        then[:-span] = ranks[span:]
        key = ranks * (len(ranks) + 1) + then
        at = np.argsort(key, kind="stable")
        ranks[at] = np.cumsum(np.append(True, key[at][1:] != key[at][:-1]))
        span *= 2
    sorted_leftmost = np.empty(len(leftmost), np.int64)
    sorted_leftmost[ranks - 1] = leftmost
    return _induce(text, smaller, sorted_leftmost)


def _differ(text: np.ndarray, a: np.ndarray, b: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Whether the substrings at ``a`` and ``b`` differ; the one that ends the text is unique."""
    last = len(text) - 1
    out = (lengths[a] != lengths[b]) | (a + lengths[a] > last) | (b + lengths[b] > last)
    open_, offset = np.flatnonzero(~out), 0
    while len(open_):
        unequal = text[a[open_] + offset] != text[b[open_] + offset]
        out[open_[unequal]] = True
        offset += 1
        open_ = open_[~unequal]
        open_ = open_[lengths[a[open_]] > offset]
    return out


def common_prefixes(text: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """For each text position, the prefix that its suffix shares with the one sorted before it.

    The value falls by one from a position to the next unless the bytes in
    front differ, so only those positions are compared byte by byte.
    """
    n = len(text)
    before = np.full(n, -1)
    before[suffixes[1:]] = suffixes[:-1]
    place = np.arange(n)
    fresh = (before <= 0) | (place == 0)
    fresh[~fresh] = text[place[~fresh] - 1] != text[before[~fresh] - 1]
    padded = np.append(text, np.zeros(8, np.uint8)).astype(np.uint64)
    eight = np.zeros(n + 1, np.uint64)
    for k in range(8):
        eight[:n] |= padded[k:n + k] << np.uint64(8 * k)
    shared = np.zeros(n, np.int64)
    active = np.flatnonzero(fresh & (before >= 0))
    while len(active):
        p, q = active + shared[active], before[active] + shared[active]
        unequal = eight[np.minimum(p, n)] ^ eight[np.minimum(q, n)]
        lowest = unequal & (~unequal + np.uint64(1))
        equal = np.where(unequal == 0, 8, np.log2(np.maximum(lowest, 1).astype(float)).astype(np.int64) // 8)
        equal = np.minimum(equal, n - np.maximum(p, q))
        shared[active] += equal
        active = active[equal == 8]
    last_fresh = np.maximum.accumulate(np.where(fresh, place, 0))
    return np.where(before >= 0, shared[last_fresh] - (place - last_fresh), 0)
