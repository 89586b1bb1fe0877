"""Word hashes of whole Arrow text columns, computed with NumPy on the raw UTF-8 bytes.

A text column is handled as one run of bytes with row offsets, so no Python string is made
per row or word.  Words are hashed a block of bytes at a time, which keeps the working memory
small however long a single text is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD6E8FEB86659FD93  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_CODES = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * _ODD)
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < size:
        steps = np.full(size, _BASE, np.uint64)
        steps[0] = 1
        _powers = np.cumprod(steps, dtype=np.uint64)
        steps[1:] = _INVERSE
        _inverses = np.cumprod(steps, dtype=np.uint64)
    return _powers, _inverses


def byte_table(characters: bytes) -> np.ndarray:
    """A lookup table that is true for the given bytes."""
    table = np.zeros(256, bool)
    table[np.frombuffer(characters, np.uint8)] = True
    return table


#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = byte_table(b" \t\n\x0b\x0c\r")


def utf8_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and its row offsets; a null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(column) or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def byte_slices(offsets: np.ndarray, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold `size` bytes at most together, or a single longer row."""
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, last
        first = last


@dataclass
class Words:
    """Words of a column in order: byte ranges, 64-bit hashes, and each row's range of words."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    row_starts: np.ndarray  # one more entry than rows

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.row_starts) - 1), np.diff(self.row_starts))


def hash_words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = WHITE_SPACE,
               fold_case: bool = True) -> Words:
    """Split every row at separator bytes and hash its words; `fold_case` lower-cases A-Z."""
    inside = ~separators[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside
    edges = offsets[offsets < len(data)]
    before[edges] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = inside
    after[offsets] = False
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    codes = BYTE_CODES.copy()
    if fold_case:
        codes[65:91] = codes[97:123]
    hashes = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + BLOCK_BYTES, "right")))
        low, high = starts[first], ends[last - 1]
        powers, inverses = _power_tables(max(BLOCK_BYTES, int(high - low)) + 1)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(codes[data[low:high]] * powers[:high - low], out=sums[1:])
        begin, end = starts[first:last] - low, ends[first:last] - low
        hashes[first:last] = (sums[end] - sums[begin]) * inverses[begin] + (end - begin).astype(np.uint64)
        first = last
    return Words(starts, ends, mix(hashes), np.searchsorted(starts, offsets))


def hash_windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of `size` neighbouring word hashes, in order."""
    if len(hashes) < size:
        return np.zeros(0, np.uint64)
    total = np.full(len(hashes) - size + 1, size, np.uint64)
    for k in range(size):
        total *= np.uint64(_BASE)
        total += hashes[k:len(hashes) - size + 1 + k]
    return mix(total)


def hash_ranges(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each range of a run of code values, whatever lies around it."""
    powers, inverses = _power_tables(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(mix(codes + np.uint64(1)) * powers[:len(codes)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))
