"""Hashes of every word and every run of words or bytes in a batch of texts, without a loop per item.

A run's hash is a difference of two running sums of a polynomial, shifted back
to the run's start and mixed, so equal runs have equal hashes wherever they
stand. All arithmetic is modulo 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Bytes of text that are hashed together. A longer text is hashed alone.
SLICE_BYTES = 1 << 19
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
BYTE_BASE, WORD_BASE, CHECK_BASE = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F


@lru_cache(maxsize=6)
def _powers(base: int, inverse: bool, size: int) -> np.ndarray:
    out = np.full(size, pow(base, -1, 2**64) if inverse else base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _mix(x: np.ndarray) -> np.ndarray:
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


class RunHashes:
    """Hashes of runs within one sequence of 64-bit values."""

    def __init__(self, values: np.ndarray, base: int):
        size = 1 << max(12, int(len(values)).bit_length())
        # Tables for a text longer than a slice are not kept.
        powers = _powers if size <= 2 * SLICE_BYTES else _powers.__wrapped__
        self._back = powers(base, True, size)
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers(base, False, size)[: len(values)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One hash per run [start, end)."""
        return _mix((self._sums[ends] - self._sums[starts]) * self._back[starts])


class TextSlice:
    """Consecutive texts of a batch as one run of UTF-8 bytes.

    ``first`` is the row of the first text in its batch, ``edges`` the byte
    offsets between texts, ``data`` the bytes. Null texts are empty.
    """

    def __init__(self, first: int, edges: np.ndarray, data: np.ndarray):
        self.first, self.edges, self.data = first, edges, data

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(start, end, edges): byte range of every word, and how many words stand before each text edge."""
        solid = np.zeros(len(self.data) + 2, bool)
        solid[1:-1] = ~_BLANK[self.data]
        starts, ends = solid[1:] & ~solid[:-1], solid[:-1] & ~solid[1:]
        inner = self.edges[1:-1]
        joined = inner[solid[inner] & solid[inner + 1]]  # a word may touch the next text's first word
        starts[joined] = True
        ends[joined] = True
        starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
        return starts, ends, np.searchsorted(starts, self.edges)

    def byte_hashes(self, base: int = BYTE_BASE) -> RunHashes:
        return RunHashes(_BYTE_VALUES[self.data], base)


def text_slices(column: pa.Array) -> Iterator[TextSlice]:
    """The texts of an Arrow string column in slices of about ``SLICE_BYTES``."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    edges = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(edges, edges[first] + SLICE_BYTES, "right")) - 1)
        own = edges[first:last + 1]
        yield TextSlice(first, own - own[0], data[own[0]:own[-1]])
        first = last


def local_positions(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, position) of every item when ``edges`` counts the items before each text."""
    counts = np.diff(edges)
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(edges[-1] - edges[0]) - np.repeat(edges[:-1] - edges[0], counts)
