"""Whole texts of an Arrow batch as one byte array, so tasks can scan and hash them with numpy.

A batch is walked in slices of about a megabyte (one very long text is a slice of its own), which
bounds a task's memory whatever the number of rows in a batch.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 1 << 20
_BLOCK = 1 << 16
_BASE = 0x9E3779B97F4A7C15 | 1


def byte_set(values: Iterable[int]) -> np.ndarray:
    """Table that tells for each byte whether it is one of ``values``."""
    table = np.zeros(256, dtype=bool)
    table[list(values)] = True
    return table


SPACE = byte_set(b" \t\n\v\f\r")
#: Each byte with A to Z in lower case.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base & (2**64 - 1), dtype=np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


_INVERSE = pow(_BASE, -1, 2**64)
_TABLES = {
    base: (_powers(base, _BLOCK), _powers(pow(base, _BLOCK, 2**64), _BLOCK)) for base in (_BASE, _INVERSE)
}


def _power(base: int, exponent: np.ndarray) -> np.ndarray:
    low, high = _TABLES[base]
    return low[exponent & (_BLOCK - 1)] * high[exponent >> 16]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    v = values.astype(np.uint64, copy=True)
    v ^= v >> np.uint64(30)
    v *= np.uint64(0xBF58476D1CE4E5B9)
    v ^= v >> np.uint64(27)
    v *= np.uint64(0x94D049BB133111EB)
    v ^= v >> np.uint64(31)
    return v


class RangeHash:
    """64-bit hash of any byte range, from one pass of prefix sums.

    Equal bytes give equal hashes, but hostile texts can share one too: compare the bytes where that matters.
    """

    def __init__(self, data: np.ndarray):
        terms = data.astype(np.uint64)
        terms += np.uint64(1)
        low, high = _TABLES[_BASE]
        for k, at in enumerate(range(0, len(terms), _BLOCK)):
            part = terms[at : at + _BLOCK]
            part *= low[: len(part)]
            part *= high[k]
        self.sums = np.zeros(len(terms) + 1, dtype=np.uint64)
        np.cumsum(terms, out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * _power(_INVERSE, start))


_SECRET = int.from_bytes(os.urandom(8), "little") | 1
_LONG = 256


def range_keys(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit keys of byte ranges, for stores that take equal keys as equal bytes.

    A number drawn by each process goes into them, so no text can be made up to share the key of another one.
    """
    length = end - start
    keys = mix(length.astype(np.uint64) ^ np.uint64(_SECRET))
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    words = np.ndarray(len(data) + 1, dtype="<u8", buffer=padded, strides=(1,))
    open_, at = np.flatnonzero((length > 0) & (length <= _LONG)), 0
    while len(open_):
        left = length[open_] - at
        unused = (8 * np.maximum(8 - left, 0)).astype(np.uint64)
        word = (words[start[open_] + at] << unused) >> unused
        keys[open_] = mix((keys[open_] ^ word) * np.uint64(_SECRET))
        open_, at = open_[left > 8], at + 8
    for k in np.flatnonzero(length > _LONG).tolist():
        keys[k] = xxhash.xxh3_64_intdigest(data[start[k] : end[k]].tobytes(), seed=_SECRET)
    return keys


def text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, UTF-8 bytes, row bounds in those bytes) for runs of rows; NULL reads as empty."""
    texts = pc.fill_null(column, "").cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, values = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(values, dtype=np.uint8) if values is not None and values.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(bounds, bounds[row] + max_bytes, side="right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield row, end, data[bounds[row] : bounds[end]], bounds[row : end + 1] - bounds[row]
        row = end


def word_ranges(data: np.ndarray, bounds: np.ndarray, apart: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte start and end of every word, and the first word of each row (rows + 1 values).

    Words are runs without the bytes in the table ``apart``: blank, tab, line feed, vertical tab, form feed or carriage return.
    """
    inside = ~apart[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    at = bounds[:-1][bounds[:-1] < len(data)]
    begins[at] = inside[at]
    start = np.flatnonzero(begins)
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    last = bounds[1:][bounds[1:] > 0] - 1
    ends[last] = inside[last]
    end = np.flatnonzero(ends) + 1
    return start, end, np.searchsorted(start, bounds)


def ragged(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Indices start[i], start[i] + 1, ... (length[i] of them) for every i, one after the other."""
    total = np.cumsum(length)
    if not len(total) or not total[-1]:
        return np.zeros(0, dtype=np.int64)
    return np.repeat(start - (total - length), length) + np.arange(total[-1])
