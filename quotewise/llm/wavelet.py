"""A wavelet matrix: token ids as bit planes that answer questions as they are.

Plane 0 holds the highest bit of every id.  The ids are then parted, those with
a 0 first, each half in order, and plane 1 holds the next bit of that order;
and so on.  With the number of ones before each block of a plane, an id at a
position, the number of occurrences of an id, and the place of each of them
take one step per plane, without unpacking the ids.
"""

from __future__ import annotations

import numpy as np

#: Bits between two stored counts of ones.
BLOCK_BITS = 512


def _parted(ids: np.ndarray, ones: np.ndarray) -> np.ndarray:
    # Taking by position is faster than selecting by mask where bits follow no pattern.
    return np.concatenate([ids.take(np.flatnonzero(~ones)), ids.take(np.flatnonzero(ones))])


class WaveletMatrix:
    """``planes``: packed bits, one row per plane; ``ranks``: ones before each
    block; ``length``: the number of ids."""

    def __init__(self, length: int, planes: list[np.ndarray], ranks: list[np.ndarray]) -> None:
        self.length, self.planes, self.ranks = length, planes, ranks
        self.zeros = [length - int(r[-1]) for r in ranks]

    @classmethod
    def build(cls, ids: np.ndarray, bits: int) -> WaveletMatrix:
        planes, ranks = [], []
        for k in reversed(range(bits)):
            ones = (ids & ids.dtype.type(1 << k)) != 0
            packed = np.packbits(ones, bitorder="little")
            packed = np.pad(packed, (0, -len(packed) % (BLOCK_BITS // 8)))
            per_block = np.bitwise_count(packed.view("<u8")).reshape(-1, BLOCK_BITS // 64).sum(axis=1)
            planes.append(packed)
            ranks.append(np.concatenate([[0], np.cumsum(per_block)]).astype("<u4"))
            ids = _parted(ids, ones)
        return cls(len(ids), planes, ranks)

    def _ones_before(self, plane: int, at: int) -> int:
        block = at // BLOCK_BITS
        first = block * BLOCK_BITS // 8
        inside = int.from_bytes(self.planes[plane][first : (at + 7) // 8].tobytes(), "little")
        return int(self.ranks[plane][block]) + (inside & ((1 << (at - block * BLOCK_BITS)) - 1)).bit_count()

    def access(self, at: int) -> int:
        """The id at a position."""
        value = 0
        for k in range(len(self.planes)):
            one = int(self.planes[k][at >> 3]) >> (at & 7) & 1
            ones = self._ones_before(k, at)
            at = self.zeros[k] + ones if one else at - ones
            value = value << 1 | one
        return value

    def _range(self, value: int) -> tuple[int, int]:
        """Where the last order holds all occurrences of an id."""
        first, last, bits = 0, self.length, len(self.planes)
        if value >> bits:
            return 0, 0
        for k in range(bits):
            a, b = self._ones_before(k, first), self._ones_before(k, last)
            one = value >> (bits - 1 - k) & 1
            first, last = (self.zeros[k] + a, self.zeros[k] + b) if one else (first - a, last - b)
        return first, last

    def count(self, value: int) -> int:
        """How often an id occurs."""
        first, last = self._range(value)
        return last - first

    def locate(self, value: int) -> np.ndarray:
        """Positions of an id, ascending, from the last plane up."""
        first, last = self._range(value)
        at = np.arange(first, last)
        for k in reversed(range(len(self.planes))):
            one = value >> (len(self.planes) - 1 - k) & 1
            at = self._select(k, one, at - self.zeros[k] if one else at)
        return at

    def _select(self, plane: int, one: int, nth: np.ndarray) -> np.ndarray:
        """Positions of the n-th ones or zeros of a plane, counted from 0."""
        before = self.ranks[plane].astype(np.int64)
        if not one:
            before = np.arange(len(before)) * BLOCK_BITS - before
        block = np.searchsorted(before, nth, "right") - 1
        out = np.empty(len(nth), np.int64)
        edges = np.flatnonzero(np.diff(block, prepend=-1, append=-1))
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            first = int(block[a]) * BLOCK_BITS
            bits = np.unpackbits(self.planes[plane][first // 8 : (first + BLOCK_BITS) // 8], bitorder="little")
            out[a:b] = first + np.flatnonzero(bits == one)[nth[a:b] - before[block[a]]]
        return out

    def decode(self) -> np.ndarray:
        """All ids in order, joined from the last plane up."""
        ids = np.zeros(self.length, np.uint32 if len(self.planes) > 16 else np.uint16)
        for k in reversed(range(len(self.planes))):
            ones = np.unpackbits(self.planes[k], count=self.length, bitorder="little").view(bool)
            merged = np.empty_like(ids)
            merged[np.flatnonzero(~ones)] = ids[: self.zeros[k]]
            merged[np.flatnonzero(ones)] = ids[self.zeros[k] :] | ids.dtype.type(1 << (len(self.planes) - 1 - k))
            ids = merged
        return ids
