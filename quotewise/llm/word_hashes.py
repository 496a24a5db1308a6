"""Hashes of the words of many texts at once, from Arrow's buffers.

No Python object is made for a word: word bounds and hashes come from a few
NumPy operations on the bytes of a whole batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text handled in one go; NumPy holds some thirty bytes for each of text.
PIECE_BYTES = 4_000_000

_BLOCK = 1 << 16
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True
#: White space, punctuation, digits and other ASCII characters but letters.
NO_LETTER = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE, _BLOCK), _powers(_INVERSE, _BLOCK)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Words(NamedTuple):
    """Words of ``rows`` texts, in order, with their length in bytes."""

    hash: np.ndarray
    row: np.ndarray
    rows: int
    length: np.ndarray

    def counts(self) -> np.ndarray:
        return np.bincount(self.row, minlength=self.rows)


def pieces(batch: pa.RecordBatch, column: str, size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``size`` bytes of text each; a longer text is
    a slice of its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(batch):
        done = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, done + size, "right")))
        yield batch.slice(first, last - first)
        first = last


def hashed_words(texts: pa.Array, breaks: np.ndarray = WHITE) -> Words:
    """Words are runs of bytes outside ``breaks``; null: none."""
    texts = pa.concat_arrays([texts.cast(pa.large_string()).fill_null("")])
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    first, last = int(offsets[0]), int(offsets[-1])
    if last == first:
        return Words(np.empty(0, np.uint64), np.empty(0, np.int64), len(texts), np.empty(0, np.int64))
    data = np.frombuffer(texts.buffers()[2], np.uint8)[first:last]
    offsets = offsets - first

    inside = ~breaks[data]
    joined = inside[1:] & inside[:-1]
    cuts = offsets[(offsets > 0) & (offsets < len(data))] - 1
    joined[cuts] = False
    starts = np.flatnonzero(inside & ~np.concatenate([[False], joined]))
    ends = np.flatnonzero(inside & ~np.concatenate([joined, [False]])) + 1

    # Sums of byte * base^position; dividing by base^start makes a word's sum
    # independent of where it stands.
    sums = np.zeros(len(data) + 1, np.uint64)
    factor = 1
    for at in range(0, len(data), _BLOCK):
        part = data[at : at + _BLOCK]
        sums[at + 1 : at + 1 + len(part)] = (part.astype(np.uint64) + np.uint64(1)) * _UP[: len(part)] * np.uint64(factor)
        factor = factor * pow(_BASE, _BLOCK, 1 << 64) % (1 << 64)
    np.cumsum(sums, out=sums)
    far = np.array([pow(_INVERSE, _BLOCK * k, 1 << 64) for k in range(len(data) // _BLOCK + 1)], np.uint64)
    hashes = (sums[ends] - sums[starts]) * _DOWN[starts % _BLOCK] * far[starts // _BLOCK]
    return Words(mix(hashes), np.searchsorted(offsets, starts, "right") - 1, len(texts), ends - starts)
