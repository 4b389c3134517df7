"""Long matches in repetitive byte strings, from the runs of their Burrows-Wheeler transform.

The transform lists the symbol before each suffix, in the order of the
suffixes.  Repetitive texts give few, long runs of equal symbols.  Inside a run
the longest match of a suffix is one shorter than that of the suffix one place
to the left, so matches are measured at the ends of runs only; one pass over
the text fills in all others.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_RNG = np.random.default_rng(11)
# An odd factor for each byte, and one for the separator of texts.
_SYMBOL = _RNG.integers(0, 1 << 63, 257, np.uint64) * np.uint64(2) + np.uint64(1)
_SEPARATOR = 256
_BASE = 0x5851F42D4C957F2D
_INVERSE = pow(_BASE, -1, 1 << 64)


@lru_cache(maxsize=4)
def _all_powers(base: int, n: int) -> np.ndarray:
    out = np.ones(n, np.uint64)
    out[1:] = base
    return np.multiply.accumulate(out)


def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers modulo 2**64; those of short texts are kept."""
    return _all_powers(base, 1 << 16)[:n] if n <= 1 << 16 else _all_powers.__wrapped__(base, n)


class Hashes:
    """Hashes of all substrings of a row of symbols, from sums over its prefixes modulo 2**64."""

    def __init__(self, symbols: np.ndarray):
        self.back = _powers(_INVERSE, len(symbols) + 1)
        terms = _SYMBOL[symbols] * _powers(_BASE, len(symbols))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms)])

    def at(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        found = (self.sums[end] - self.sums[first]) * self.back[first]
        return (found ^ (found >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)

    def all(self, length: int) -> np.ndarray:
        starts = np.arange(len(self.sums) - length)
        return self.at(starts, starts + length)

    def common_prefix(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols the suffixes at ``a`` and ``b`` share."""
        room = len(self.sums) - 1 - np.maximum(a, b)
        shared = np.zeros(len(a), np.int64)
        for bit in range(len(self.sums).bit_length(), -1, -1):
            longer = np.minimum(shared + (1 << bit), room)
            shared = np.where(self.at(a, a + longer) == self.at(b, b + longer), longer, shared)
        return shared


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in their order; the compared length doubles for those that are still tied."""
    n, step = len(symbols), 7
    padded = np.append(symbols.astype(np.int64) + 1, np.zeros(step, np.int64))
    keys = np.zeros(n, np.int64)
    for k in range(step):
        keys = (keys << 9) | padded[k : k + n]
    order = np.argsort(keys)
    slots = np.arange(n)
    rank = np.empty(n, np.int64)
    keys = keys[order]
    while True:
        new = np.append(True, keys[1:] != keys[:-1])
        rank[order[slots]] = np.maximum.accumulate(np.where(new, slots, 0))
        tied = ~(new & np.append(new[1:], True))
        slots = slots[tied]
        if not len(slots):
            return order
        rows = order[slots]
        after = np.where(rows + step < n, rank[np.minimum(rows + step, n - 1)] + 1, 0)
        keys = rank[rows] * (n + 1) + after
        by = np.argsort(keys)
        order[slots], keys = rows[by], keys[by]
        step *= 2


def matching_statistics(symbols: np.ndarray, least: int = 1) -> np.ndarray:
    """For each position, the length of the longest string from there that also starts elsewhere.

    Only lengths from ``least`` on are exact; shorter ones may be given as less.
    """
    n = len(symbols)
    order = suffix_order(symbols)
    before = np.where(order > 0, symbols[order - 1], -1)
    ends = np.concatenate([[0], np.flatnonzero(before[1:] != before[:-1]) + 1, [n]])
    hashes = Hashes(symbols)
    a, b = order[ends[1:-1] - 1], order[ends[1:-1]]
    worth = np.flatnonzero(np.maximum(a, b) + least <= n)
    worth = worth[hashes.at(a[worth], a[worth] + least) == hashes.at(b[worth], b[worth] + least)]
    shared = np.zeros(len(ends), np.int64)
    shared[worth + 1] = hashes.common_prefix(a[worth], b[worth])
    places = np.arange(n)
    longest = np.zeros(n, np.int64)
    # First suffixes of runs are matched with the suffix before them, last ones with the one after.
    for sampled, lengths in ((order[ends[:-1]], shared[:-1]), (order[ends[1:] - 1], shared[1:])):
        known = np.zeros(n, np.int64)
        known[sampled] = sampled + lengths
        nearest = np.zeros(n, np.int64)
        nearest[sampled] = sampled
        longest = np.maximum(longest, known[np.maximum.accumulate(nearest)] - places)
    return longest


def repeated_starts(texts: list[bytes], length: int) -> list[np.ndarray]:
    """For each start of a string of ``length`` bytes in each text, whether that string also starts elsewhere."""
    symbols = np.full(sum(map(len, texts)) + len(texts), _SEPARATOR, np.int16)
    at, places = 0, []
    for text in texts:
        symbols[at : at + len(text)] = np.frombuffer(text, np.uint8)
        places.append((at, at + max(0, len(text) - length + 1)))
        at += len(text) + 1
    again = matching_statistics(symbols, length) >= length
    return [again[a:b] for a, b in places]
