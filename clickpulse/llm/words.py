"""Words of whole texts as arrays: where each word lies and a 64-bit hash of it.

A word is a run of bytes other than the white space U+0020 and U+0009 to U+000D. Texts are handled
a few at a time as one run of UTF-8 bytes, so that finding and hashing words costs a few array
passes instead of a Python call per word. Working memory follows ``BLOCK_BYTES`` or the longest
single text, whichever is larger.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Texts are grouped into blocks of about this many bytes; a longer text is a block of its own.
BLOCK_BYTES = 1 << 20

_U64 = np.uint64
_MASK = (1 << 64) - 1
_BYTE_BASE = 0x9E3779B97F4A7C15 | 1
_WORD_BASE = 0xC2B2AE3D27D4EB4F | 1

_VALUE = np.random.default_rng(20240229).integers(1, _MASK, 256, dtype=_U64, endpoint=True)
_VALUE_LOWER = _VALUE.copy()
_VALUE_LOWER[ord("A"):ord("Z") + 1] = _VALUE[ord("a"):ord("z") + 1]


class _Powers:
    """Powers of an odd base modulo 2^64 and of its inverse, extended on demand."""

    def __init__(self, base: int) -> None:
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, _U64)

    def to(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = 1 << n.bit_length()
            self.up = np.cumprod(np.concatenate([np.ones(1, _U64), np.full(size, self.base, _U64)]))
            self.down = np.cumprod(np.concatenate([np.ones(1, _U64), np.full(size, self.inverse, _U64)]))
        return self.up, self.down


_BYTES, _WORDS = _Powers(_BYTE_BASE), _Powers(_WORD_BASE)


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    h = (h ^ (h >> _U64(32))) * _U64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> _U64(32))) * _U64(0xD6E8FEB86659FD93)
    return h ^ (h >> _U64(32))


@dataclass
class Words:
    """The words of a block of texts; ``row`` counts the texts of the block from 0."""

    first_row: int
    data: np.ndarray       # the block's bytes
    offsets: np.ndarray    # text i is data[offsets[i]:offsets[i + 1]]
    start: np.ndarray      # of each word, in bytes
    end: np.ndarray
    hash: np.ndarray       # uint64
    bounds: np.ndarray     # words of text i are bounds[i]:bounds[i + 1]

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    @property
    def row(self) -> np.ndarray:
        return np.repeat(np.arange(self.rows), np.diff(self.bounds))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``size`` words that lies within one text."""
        n = len(self.hash) - size + 1
        if n <= 0:
            return np.empty(0, np.int64), np.empty(0, _U64)
        up, down = _WORDS.to(len(self.hash) + 1)
        total = np.zeros(len(self.hash) + 1, _U64)
        np.cumsum(self.hash * up[:len(self.hash)], out=total[1:])
        row = self.row
        first = np.flatnonzero(row[:n] == row[size - 1:])
        return first, mix((total[first + size] - total[first]) * down[first])


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its texts; nulls count as empty."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8), offsets.astype(np.int64)


def blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Consecutive texts as (first row, bytes, offsets from 0), about ``limit`` bytes at a time."""
    if not len(column):
        return
    data, offsets = text_bytes(column)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield at, data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at]
        at = to


def words(column: pa.Array, lower: bool = False, limit: int = BLOCK_BYTES) -> Iterator[Words]:
    """The words of every text of a string column; ``lower`` hashes A to Z as a to z."""
    for first_row, data, offsets in blocks(column, limit):
        n = len(data)
        solid = (data != 32) & ((data < 9) | (data > 13))
        edge = np.zeros(n + 1, bool)
        edge[offsets] = True
        before, after = np.ones(n, bool), np.ones(n, bool)
        before[1:], after[:-1] = ~solid[:-1], ~solid[1:]
        start = np.flatnonzero(solid & (before | edge[:-1]))
        end = np.flatnonzero(solid & (after | edge[1:])) + 1
        up, down = _BYTES.to(n + 1)
        total = np.zeros(n + 1, _U64)
        np.cumsum((_VALUE_LOWER if lower else _VALUE)[data] * up[:n], out=total[1:])
        hashes = mix((total[end] - total[start]) * down[start])
        yield Words(first_row, data, offsets, start, end, hashes, np.searchsorted(start, offsets))
