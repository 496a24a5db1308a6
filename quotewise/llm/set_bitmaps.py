"""Hashed bitmaps of sets, which bound the overlap of two sets from above.

A bit tells whether an odd number of the set's elements falls on it.  Elements of
both sets cancel out, so every bit that differs stands for at least one element of
one set only.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from quotewise.llm.word_hashes import mix

#: Words of 64 bits in the smallest and largest bitmaps; there are two bits or more
#: for an element up to the largest.
LEAST_WORDS, MOST_WORDS = 8, 1_024

_SEED = np.uint64(0xD6E8FEB86659FD93)


def lists(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """64-bit values as lists that end at ``ends``."""
    return pa.ListArray.from_arrays(np.concatenate([[0], ends]).astype(np.int32), pa.array(values.view(np.int64)))


def parity_bitmaps(elements: np.ndarray, row: np.ndarray, size: np.ndarray) -> pa.Array:
    """A bitmap for each of ``len(size)`` sets, given as hashes and rows.  Half of a
    longer one, laid over the other half, is the shorter bitmap of the same set."""
    words = np.clip(2 ** np.ceil(np.log2(np.maximum(size, 1) / 32)), LEAST_WORDS, MOST_WORDS).astype(np.int64)
    ends = np.cumsum(words)
    bits = np.zeros(ends[-1] if len(ends) else 0, np.uint64)
    bit = mix(elements ^ _SEED) % (words[row] * 64).astype(np.uint64)
    np.bitwise_xor.at(bits, (ends - words)[row] + (bit // np.uint64(64)).astype(np.int64), np.uint64(1) << bit % np.uint64(64))
    return lists(bits, ends)


def may_overlap(jaccard: float) -> Callable[..., np.ndarray]:
    """Whether two sets, by their sizes and bitmaps, may have this similarity."""
    most = (1 - jaccard) / (1 + jaccard) + 1e-9

    def check(size_a: np.ndarray, size_b: np.ndarray, bits_a: np.ndarray, bits_b: np.ndarray) -> np.ndarray:
        differing = np.bitwise_count(bits_a ^ bits_b).sum(axis=1, dtype=np.int64)
        return np.maximum(differing, np.abs(size_a - size_b)) <= most * (size_a + size_b)

    return check
