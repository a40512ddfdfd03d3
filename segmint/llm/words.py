"""Word and shingle hashes of whole texts, computed for many documents at once.

Words are the longest runs of characters other than space and U+0009 to U+000D.
All functions work on slices of an Arrow column of half a megabyte, so memory
stays flat; only a single text longer than that makes a larger slice.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 512 << 10
_ODD = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.default_rng(20_240_611).integers(1, 2**63, 256, dtype=np.uint64)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64, for `size` places."""
    if len(_powers["up"]) < size:
        for name, base in (("up", _ODD), ("down", pow(_ODD, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"][:size], _powers["down"][:size]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Words of rows `first` to `last` (exclusive) of a column."""

    first: int
    last: int
    hashes: np.ndarray  # one 64-bit hash for each word
    bounds: np.ndarray  # row i has the words bounds[i] to bounds[i + 1]
    data: np.ndarray  # the bytes of the slice
    starts: np.ndarray  # first byte of each word in data
    ends: np.ndarray  # byte after each word
    offsets: np.ndarray  # row i has the bytes offsets[i] to offsets[i + 1]

    def word_rows(self) -> np.ndarray:
        """For each word, its row within the slice."""
        return np.repeat(np.arange(self.last - self.first), np.diff(self.bounds))


def word_slices(column: pa.Array, lower: bool = False) -> Iterator[Words]:
    """Words of each text; a null text has none. `lower` turns A-Z into a-z first."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        yield _words(first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first], lower)
        first = last


def _words(first: int, last: int, data: np.ndarray, offsets: np.ndarray, lower: bool) -> Words:
    if lower:
        data = data + np.where((data >= 65) & (data <= 90), 32, 0).astype(np.uint8)
    inside = np.ones(len(data) + 1, bool)
    inside[:-1] = (data != 32) & ((data < 9) | (data > 13))
    inside[-1] = False
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cuts = offsets[:-1][np.diff(offsets) > 0]  # a word never reaches into the next text
    begins[cuts] = inside[cuts]
    starts = np.flatnonzero(begins)
    stops = ~inside
    stops[cuts] = True
    stops = np.flatnonzero(stops)
    ends = stops[np.searchsorted(stops, starts, "right")] if len(starts) else starts
    up, down = power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * up[:-1], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    return Words(first, last, hashes, np.searchsorted(starts, offsets), data, starts, ends, offsets)


def run_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of `size` consecutive words of one row, and each run's first word."""
    h = words.hashes
    count = max(0, len(h) - size + 1)
    total = np.zeros(count, np.uint64)
    for i in range(size):
        total = total * np.uint64(_ODD) + h[i:i + count]
    row = words.word_rows()
    at = np.flatnonzero(row[:count] == row[size - 1:size - 1 + count]) if count else np.zeros(0, np.int64)
    return mix(total[at]), at


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all rows, sorted within each row, and the rows' bounds.

    A row with fewer than `size` words has its whole word sequence as one
    shingle; a row without words has none.
    """
    rows = words.last - words.first
    hashes, at = run_hashes(words, size)
    owner = words.word_rows()[at]
    lengths = np.diff(words.bounds)
    for row in np.flatnonzero((lengths > 0) & (lengths < size)):
        total = np.uint64(lengths[row])
        for h in words.hashes[words.bounds[row]:words.bounds[row + 1]]:
            total = np.uint64((int(total) * _ODD + int(h)) % 2**64)
        hashes, owner = np.append(hashes, mix(np.array([total], np.uint64))), np.append(owner, row)
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    keep = np.ones(len(hashes), bool)
    keep[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[keep], np.searchsorted(owner[keep], np.arange(rows + 1))
