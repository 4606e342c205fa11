"""Vectorised hashes of the words of whole Arrow text columns.

Python tasks get texts as Arrow columns: one byte buffer and an offset per
row. The helpers here find and hash all words of such a column with a few
numpy passes instead of a loop over words. A word is a run of bytes other
than space, tab, line feed, vertical tab, form feed and carriage return; all
of these are single bytes in UTF-8, so no character is ever cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BLOCK = 1 << 21


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and its n + 1 row offsets; nulls become empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    rows = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return whole[rows[0] : rows[-1]], rows - rows[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(1)
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random value per byte, and powers of the multiplier and its inverse."""
    inverse = np.uint64(pow(int(_MULTIPLIER), -1, 1 << 64))
    powers = [np.full(_BLOCK + 1, x) for x in (_MULTIPLIER, inverse)]
    for p in powers:
        p[0] = 1
        np.cumprod(p, out=p)
    return mix(np.arange(1, 257, dtype=np.uint64) * _MULTIPLIER), powers[0], powers[1]


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of data[start:end] for ascending, disjoint ranges."""
    values, powers, inverses = _tables()
    out = np.zeros(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        base = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, base + _BLOCK, "right")))
        if ends[first] - base > _BLOCK:  # one word beyond the block: hash it piece by piece
            total = np.uint64(0)
            for at in range(base, ends[first], _BLOCK):
                piece = data[at : min(at + _BLOCK, ends[first])]
                total = mix(np.array([total + (values[piece] * powers[: len(piece)]).sum(dtype=np.uint64)]))[0]
            out[first] = total
        else:
            piece = data[base : ends[last - 1]]
            sums = np.zeros(len(piece) + 1, np.uint64)
            np.cumsum(values[piece] * powers[: len(piece)], out=sums[1:])
            begin, end = starts[first:last] - base, ends[first:last] - base
            out[first:last] = (sums[end] - sums[begin]) * inverses[begin]
        first = last
    return mix(out)


def words(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the n + 1 word offsets of the rows."""
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not((data == 32) | ((data >= 9) & (data <= 13)), out=inside[1:-1])
    starts = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    edges = rows[(rows > 0) & (rows < len(data))]  # words never cross rows
    starts[edges] = inside[edges + 1]
    ends[edges - 1] = inside[edges]
    begin = np.flatnonzero(starts)
    return begin, np.flatnonzero(ends) + 1, np.searchsorted(begin, rows)


def slices(column: pa.Array, max_bytes: int = 4 << 20) -> Iterator[tuple[int, pa.Array]]:
    """Stretches of rows with at most so many bytes of text, or one row."""
    sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes)
    first = 0
    while first < len(column):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
        yield first, column.slice(first, last - first)
        first = last


def rolling_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all strings of ``size`` bytes; equal strings have equal hashes."""
    values, powers, inverses = _tables()
    out = np.empty(max(0, len(data) - size + 1), np.uint64)
    step = _BLOCK - size
    for at in range(0, len(out), step):
        piece = data[at : at + step + size - 1]
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(values[piece] * powers[: len(piece)], out=sums[1:])
        n = len(piece) - size + 1
        out[at : at + n] = (sums[size:] - sums[:-size]) * inverses[:n]
    return out
