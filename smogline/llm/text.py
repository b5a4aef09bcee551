"""Vectorised access to the texts of an Arrow batch: bytes, words and window hashes.

Texts are handled as UTF-8 bytes laid end to end, so that one NumPy call works
on many documents. Hashes wrap modulo 2**64 on purpose.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_SPREAD = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)

#: One random 64-bit value per byte.
BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)


def byte_class(excluded: Iterator[int]) -> np.ndarray:
    """Lookup table over all bytes: True where the byte belongs to a word."""
    table = np.ones(256, dtype=bool)
    table[list(excluded)] = False
    return table


#: Words are runs without ASCII white space.
SPACED_WORDS = byte_class([0x20, *range(0x09, 0x0E)])
#: Words are runs of ASCII digits, lower-case letters and all non-ASCII characters.
PLAIN_WORDS = byte_class([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
#: Lower-cases A-Z and leaves all other bytes alone.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All texts' UTF-8 bytes end to end and the n + 1 offsets of the texts; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return whole[at[0] : at[-1]], at - at[0]


def word_bounds(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the n + 1 positions at which each text's words begin."""
    inside = is_word[data]
    edge = np.ones(len(data) + 1, dtype=bool)
    edge[1:-1] = inside[1:] != inside[:-1]
    edge[offsets] = True
    starts = np.flatnonzero(edge[:-1] & inside)
    ends = np.flatnonzero(edge[1:] & inside) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of each value over the whole value."""
    x = x ^ (x >> _HALF)
    x *= _SPREAD
    x ^= x >> _HALF
    return x


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of two neighbouring stretches from the hashes of each."""
    x = left * _FACTOR
    x += right
    x ^= x >> _HALF
    x *= _SPREAD
    x ^= x >> _HALF
    return x


def window_hashes(symbols: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` neighbouring symbols, by joining runs of doubling length."""
    n = max(0, len(symbols) - length + 1)
    out, covered, level = None, 0, symbols
    for bit in range(length.bit_length()):
        size = 1 << bit
        if length & size:
            part = level[covered : covered + n]
            out = part if out is None else joined(out, part)
            covered += size
        if length >> (bit + 1):
            level = joined(level[:-size], level[size:]) if len(level) > size else level[:0]
    return out[:n]


_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}
_BASE = 0x5851F42D4C957F2D


def _power_table(kind: str, base: int, n: int) -> np.ndarray:
    if len(_powers[kind]) < n:
        steps = np.full(max(n, 1 << 20), base, np.uint64)
        steps[0] = 1
        _powers[kind] = np.multiply.accumulate(steps)
    return _powers[kind][:n]


class ByteSums:
    """Running sums of a polynomial over the bytes, which give the hash of any stretch at once."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * _power_table("up", _BASE, len(data)), out=self.sums[1:])
        self.shift = _power_table("down", pow(_BASE, -1, 1 << 64), len(data) + 1)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.shift[starts] + (ends - starts).astype(np.uint64) * _FACTOR)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash per word."""
    return ByteSums(data).hashes(starts, ends)


def stretches(offsets: np.ndarray, most: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``most`` bytes together, one text at least."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        yield first, min(last, n)
        first = last
