"""Wavelet matrix: a sequence of small integers as bit planes that answer queries in place.

Plane by plane, from the highest bit down, the values are stably parted into
those with bit 0 and those with bit 1. Counting bits before a position then
leads through the planes, so access, rank and select take one step per plane.
All of them work on whole arrays of positions.
"""

from __future__ import annotations

import numpy as np


class BitPlane:
    """Bits in 64-bit words, with running counts for rank and select."""

    def __init__(self, packed: np.ndarray, length: int):
        self.packed, self.length = packed, length
        self.words = np.concatenate([packed, np.zeros(-len(packed) % 8 + 8, np.uint8)]).view("<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    @classmethod
    def of(cls, bits: np.ndarray) -> BitPlane:
        return cls(np.packbits(bits, bitorder="little"), len(bits))

    @property
    def ones(self) -> int:
        return int(self.before[-1])

    def bits(self) -> np.ndarray:
        return np.unpackbits(self.packed, count=self.length, bitorder="little").view(bool)

    def get(self, at: np.ndarray) -> np.ndarray:
        return (self.words[at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)).astype(np.int64)

    def rank(self, at: np.ndarray) -> np.ndarray:
        """Ones before each position."""
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[at >> 6] + np.bitwise_count(self.words[at >> 6] & below)

    def select(self, bit: int, number: np.ndarray) -> np.ndarray:
        """Position of the bit's occurrence with each number, counted from 0."""
        low, high = np.zeros_like(number), np.full_like(number, self.length)
        while np.any(low < high):
            middle = (low + high) >> 1
            count = self.rank(middle + 1)
            enough = (count if bit else middle + 1 - count) > number
            low, high = np.where(enough | (low >= high), low, middle + 1), np.where(enough & (low < high), middle, high)
        return low


class WaveletMatrix:
    """A sequence of values below 2**depth."""

    def __init__(self, planes: list[BitPlane], length: int):
        self.planes, self.length = planes, length
        self.zeros = [length - plane.ones for plane in planes]

    @classmethod
    def of(cls, values: np.ndarray, depth: int) -> WaveletMatrix:
        planes = []
        for shift in range(depth - 1, -1, -1):
            bits = (values & (1 << shift)) != 0
            planes.append(BitPlane.of(bits))
            values = np.concatenate([np.compress(~bits, values), np.compress(bits, values)])
        return cls(planes, len(values))

    @classmethod
    def from_bytes(cls, body: bytes, depth: int, length: int) -> WaveletMatrix:
        packed = np.frombuffer(body, np.uint8).reshape(depth, -(-length // 8))
        return cls([BitPlane(row, length) for row in packed], length)

    def to_bytes(self) -> bytes:
        return b"".join(plane.packed.tobytes() for plane in self.planes)

    def _step(self, level: int, bit: np.ndarray, at: np.ndarray) -> np.ndarray:
        ones = self.planes[level].rank(at)
        return np.where(bit, self.zeros[level] + ones, at - ones)

    def access(self, at: np.ndarray) -> np.ndarray:
        """The value at each position."""
        value = np.zeros_like(at)
        for level, plane in enumerate(self.planes):
            bit = plane.get(at)
            value = value << 1 | bit
            at = self._step(level, bit, at)
        return value

    def rank(self, value: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each value occurs before the position beside it."""
        first = np.zeros_like(at)
        for level in range(len(self.planes)):
            bit = value >> (len(self.planes) - 1 - level) & 1
            first, at = self._step(level, bit, first), self._step(level, bit, at)
        return at - first

    def select(self, value: int, number: np.ndarray) -> np.ndarray:
        """Positions of the value's occurrences with the given numbers, which must exist."""
        at = np.zeros(1, np.int64)
        bits = [value >> shift & 1 for shift in range(len(self.planes) - 1, -1, -1)]
        for level, bit in enumerate(bits):
            at = self._step(level, np.array([bit]), at)
        at = at + number
        for level in range(len(self.planes) - 1, -1, -1):
            at = self.planes[level].select(bits[level], at - self.zeros[level] if bits[level] else at)
        return at

    def values(self) -> np.ndarray:
        """The whole sequence, put together from the lowest plane up."""
        out = np.zeros(self.length, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for shift, (plane, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros), strict=True)):
            bits, parted = plane.bits(), out
            out = np.empty_like(parted)
            out[~bits] = parted[:zeros]
            out[bits] = parted[zeros:] | 1 << shift
        return out
