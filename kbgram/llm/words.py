"""Hashing the words of many texts at once.

A word is a run of bytes other than space and the control characters tab to
carriage return.  All functions work on whole Arrow string columns through
NumPy, so no word ever becomes a Python object.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_GOLD = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD6E8FEB86659FD93
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_SLICE_BYTES = 1 << 20

_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[[9, 10, 11, 12, 13, 32]] = True
_BYTE_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = np.arange(256)
_FOLDED[65:91] += 32
_LOWER_CODES = _BYTE_CODES[_FOLDED]

_powers = np.ones(1, dtype=np.uint64)
_inverse_powers = np.ones(1, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values whose every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n of the hash base and of its inverse, modulo 2 ** 64."""
    global _powers, _inverse_powers
    if len(_powers) <= n:
        size = max(n + 1, _SLICE_BYTES + 1)
        for_base, for_inverse = (np.full(size, b, dtype=np.uint64) for b in (_BASE, _BASE_INVERSE))
        for_base[0] = for_inverse[0] = 1
        _powers, _inverse_powers = np.multiply.accumulate(for_base), np.multiply.accumulate(for_inverse)
    return _powers, _inverse_powers


def text_slices(column: pa.Array, limit: int = _SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of rows holding about ``limit`` bytes of text: first row, end row, the
    bytes, and each text's offset in them.  A null text is empty; a text longer
    than the limit comes alone."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


class Words:
    """The words of a run of texts.

    ``starts`` and ``ends`` are byte positions, ``offsets`` says where each text's
    words begin (one more entry than texts) and ``hashes`` are 64-bit word hashes,
    equal for equal words (of equal ASCII-lower-cased words with ``lower``).  Words are
    also cut at the byte positions ``cuts``."""

    def __init__(self, data: np.ndarray, text_offsets: np.ndarray, lower: bool = False, cuts: np.ndarray | None = None):
        gap = _SEPARATOR[data]
        before, after = np.ones(len(data), dtype=bool), np.ones(len(data), dtype=bool)
        before[1:] = gap[:-1]
        after[:-1] = gap[1:]
        inner = text_offsets[(text_offsets > 0) & (text_offsets < len(data))]
        for at in (inner, cuts if cuts is not None else inner):
            before[at] = True
            after[at - 1] = True
        self.starts = np.flatnonzero(~gap & before)
        self.ends = np.flatnonzero(~gap & after) + 1
        self.offsets = np.searchsorted(self.starts, text_offsets)
        power, inverse = _power_tables(len(data))
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((_LOWER_CODES if lower else _BYTE_CODES)[data] * power[:len(data)], out=sums[1:])
        self.hashes = mix((sums[self.ends] - sums[self.starts]) * inverse[self.starts])


def shingles(hashes: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of every ``size`` consecutive words of each text, the word each starts
    at, and where each text's shingles begin.  A text with fewer words gives one
    shingle of all its words, one without words none."""
    n = len(hashes)
    factors = mix(np.arange(1, size + 1, dtype=np.uint64) * _GOLD) | np.uint64(1)
    values = np.zeros(n, dtype=np.uint64)
    for j in range(min(size, n)):
        values[:n - j] += hashes[j:] * factors[j]
    counts = np.diff(offsets)
    valid = np.ones(n, dtype=bool)
    for back in range(1, size):
        valid[(offsets[1:] - back)[counts >= back]] = False
    for count in range(1, size):
        first = offsets[:-1][counts == count]
        valid[first] = True
        values[first] = np.uint64(count)
        for j in range(count):
            values[first] += hashes[first + j] * factors[j]
    at = np.flatnonzero(valid)
    return mix(values[at]), at, np.searchsorted(at, offsets)


def distinct_per_text(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of each text in ascending order, and where each text's begin."""
    values = values.copy()
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[a:b].sort()
    new = np.ones(len(values), dtype=bool)
    new[1:] = values[1:] != values[:-1]
    new[offsets[:-1][offsets[:-1] < len(values)]] = True
    at = np.flatnonzero(new)
    return values[at], np.searchsorted(at, offsets)
