"""Vectorised work on string columns as one flat array of UTF-8 bytes.

Words are maximal runs of bytes other than space and the controls 9 to 13.
These bytes never occur inside a longer UTF-8 character, so cutting bytes cuts
texts at the same places. NULL counts as an empty text.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text worked on at once; a longer document makes a slice of its own.
SLICE_BYTES = 256 << 10

SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True

#: A-Z to a-z; all other bytes stay.
FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.default_rng(20240701).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED_CODES = _BYTE_CODES[FOLD]
_powers: list[np.ndarray] = []
#: Of the GNU C library; others give memory back on their own.
_trim = getattr(ctypes.CDLL(None), "malloc_trim", None)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``n``."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        _powers[:] = [
            np.cumprod(np.full(size, base, np.uint64))
            for base in (_BASE, pow(_BASE, -1, 2**64))
        ]
    return _powers


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the ``n + 1`` offsets of its rows."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or len(at) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def row_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows with about ``size`` bytes of text each, or a single row.

    After the last range, memory that was freed goes back to the system, so that
    idle Python workers don't hold it.
    """
    _, at = flat_bytes(texts)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(at, at[i] + size, side="right")) - 1)
        yield i, j
        i = j
    pa.default_memory_pool().release_unused()
    if _trim is not None:
        _trim(0)


def ragged_index(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indexes of the ranges ``starts[i] : starts[i] + lengths[i]``, one after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


@dataclass
class Words:
    """The words of some texts: a 64-bit hash each, and each text's range of words."""

    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)


def _blocks(edges: np.ndarray, n: int) -> Iterator[tuple[int, int]]:
    """Cut ``n`` bytes at word edges into blocks of about ``SLICE_BYTES``."""
    i = 0
    while i < n:
        j = min(i + SLICE_BYTES, n)
        if j < n:
            k = int(np.searchsorted(edges, j, side="right"))
            j = int(edges[k - 1]) if k and edges[k - 1] > i else int(edges[k]) if k < len(edges) else n
        yield i, j
        i = j


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray = _BYTE_CODES) -> np.ndarray:
    """64-bit hashes of ascending byte ranges that don't overlap."""
    hashes = np.empty(len(starts), np.uint64)
    for i, j in _blocks(starts, len(data)):
        a, b = np.searchsorted(starts, [i, j])
        if a == b:
            continue
        power, inverse = _power_tables(j - i + 1)
        sums = np.zeros(j - i + 1, np.uint64)
        np.cumsum(codes[data[i:j]] * power[: j - i], out=sums[1:])
        s = starts[a:b] - i
        hashes[a:b] = (sums[ends[a:b] - i] - sums[s]) * inverse[s]
    return mix(hashes)


def words(texts: pa.Array, fold: bool = True) -> Words:
    """Hash every word; with ``fold``, after turning A-Z into a-z."""
    data, at = flat_bytes(texts)
    n = len(data)
    if n == 0:
        return Words(np.zeros(0, np.uint64), np.zeros(len(at), np.int64))
    inside = ~SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    row_starts = at[:-1][at[:-1] < n]
    first[row_starts] = inside[row_starts]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    row_ends = at[1:][at[1:] > 0] - 1
    last[row_ends] = inside[row_ends]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes = range_hashes(data, starts, ends, _FOLDED_CODES if fold else _BYTE_CODES)
    return Words(hashes, np.searchsorted(starts, at))


def shingle_hashes(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words and the text each is from.

    A text with fewer words gives one shingle of all its words; a text without
    words gives none.
    """
    h, at, n = found.hashes, found.offsets, found.counts
    factors = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    runs = np.maximum(n - size + 1, 0)
    first = ragged_index(at[:-1], runs)
    total = np.zeros(len(first), np.uint64)
    for k in range(size):
        total += h[first + k] * factors[k]
    rows = np.repeat(np.arange(len(n)), runs)
    short = np.flatnonzero((n > 0) & (n < size))
    if len(short):
        extra = np.zeros(len(short), np.uint64)
        for k in range(size - 1):
            there = n[short] > k
            extra[there] += h[at[short[there]] + k] * factors[k]
        total = np.concatenate([total, mix(extra) + n[short].astype(np.uint64)])
        rows = np.concatenate([rows, short])
    return mix(total), rows
