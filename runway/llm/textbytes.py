"""Vectorised work on the UTF-8 bytes of many texts at once: words, lines and their hashes.

Texts of an Arrow column lie back to back in one buffer; all functions here take that
buffer as ``data`` with ``offsets`` (text i is ``data[offsets[i]:offsets[i + 1]]``).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at once. The hashing helpers need about 50 bytes of memory per
# byte; a longer single text is handled alone.
SLICE_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_MASK = (1 << 64) - 1


def text_slices(column: pa.Array, limit: int = SLICE_BYTES, rows: int = 1 << 20) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of at most ``rows`` consecutive texts of about ``limit`` bytes: first row, end row, data, offsets.

    Null is empty. A text longer than the limit makes a run of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, where, values = column.buffers()
    offsets = np.frombuffer(where, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(values, np.uint8) if values else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        end = min(end, len(column), first + rows)
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def is_blank(data: np.ndarray) -> np.ndarray:
    """True for space, tab, line feed, vertical tab, form feed and carriage return."""
    return (data == 32) | ((data >= 9) & (data <= 13))


def spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of each maximal run of ``inside``; a run never crosses texts."""
    edge = np.zeros(len(inside) + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], inside))[:-1] if len(inside) else inside
    after = np.concatenate((inside, [False]))[1:] if len(inside) else inside
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(1)
def _byte_values() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))


@lru_cache(2)
def _powers(size: int, base: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _room(n: int) -> int:
    return max(SLICE_BYTES + 2, 1 << (n + 1).bit_length())


class RollingHash:
    """64-bit polynomial hashes of any substrings of ``data``, from one pass of running sums."""

    def __init__(self, data: np.ndarray):
        room = _room(len(data))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_byte_values()[data] * _powers(room, _BASE)[:len(data)], out=self.sums[1:])
        self.inverse = _powers(room, pow(_BASE, -1, 1 << 64))

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the substrings [start, end), independent of where they lie."""
        value = (self.sums[ends] - self.sums[starts]) * self.inverse[starts]
        return mix(value + (ends - starts).astype(np.uint64))


def windows(values: np.ndarray, group: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every ``n`` consecutive values of one group, with the index of the first."""
    if len(values) < n:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    end = len(values) - n + 1
    total = np.zeros(end, np.uint64)
    for k in range(n):
        total = total * np.uint64(_BASE) + values[k:end + k]
    at = np.flatnonzero(group[:end] == group[n - 1:])
    return mix(total[at]), at


def repeated(keys: np.ndarray) -> np.ndarray:
    """True for each key that occurs at least twice."""
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return np.zeros(len(keys), bool)
    return twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys


def per_group(keys: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Keys made distinct between groups."""
    return mix(keys + group.astype(np.uint64) * np.uint64(0xA24BAED4963EE407))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    out, span = values, 1
    while span * 2 <= width:
        out = np.minimum(out[:-span], out[span:])
        span *= 2
    rest = width - span
    return np.minimum(out[:len(out) - rest], out[rest:]) if rest else out
