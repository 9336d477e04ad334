"""Hashes of words straight from Arrow's text buffers.

A word is a run of bytes other than space and the controls 9 to 13.  Word hashes are 64-bit polynomial
hashes over byte codes, mixed at the end; numpy computes them for all
words of a slice at once, from running sums.  Slices are cut between words, so
a very long text needs no more working memory than many short ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE = 1 << 20
U = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finaliser of SplitMix64)."""
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


BASE = 0x9E3779B97F4A7C15
CODES = mix(np.arange(1, 257, dtype=U) * U(BASE))
# the same codes with A-Z read as a-z
LOWER_CODES = CODES[np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256))]
IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


class Powers:
    """Powers of the base and of its inverse modulo 2**64, kept as far as they were needed."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=U)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            steps = np.full(max(n, SLICE + 1), BASE, dtype=U)
            steps[0] = 1
            back = np.full(len(steps), pow(BASE, -1, 1 << 64), dtype=U)
            back[0] = 1
            self.up, self.down = np.cumprod(steps), np.cumprod(back)
        return self.up[:n], self.down[:n]


POWERS = Powers()


def prefix_hashes(codes: np.ndarray) -> np.ndarray:
    """Running sums P with P[b] - P[a] the hash of codes a to b - 1, shifted by a."""
    up, _ = POWERS.upto(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, dtype=U)
    np.cumsum(codes * up[:-1], out=sums[1:])
    return sums


def range_hashes(sums: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of ranges, equal for equal contents wherever they lie."""
    _, down = POWERS.upto(len(sums))
    return mix((sums[end] - sums[begin]) * down[begin] + (end - begin).astype(U))


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and its rows' limits; null rows are empty."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    limits = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)
    limits = limits[column.offset:column.offset + len(column) + 1].astype(np.int64)
    if data is None:
        return np.zeros(0, dtype=np.uint8), limits
    return np.frombuffer(data, dtype=np.uint8), limits


def _slices(data: np.ndarray, limits: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut the rows' bytes into slices that end between words."""
    at, end = int(limits[0]), int(limits[-1])
    while at < end:
        stop = min(end, at + SLICE)
        while stop < end:
            row = limits[np.searchsorted(limits, stop, "right") - 1]
            spaces = np.flatnonzero(IS_SPACE[data[max(at, stop - 4096):stop]])
            cut = max(int(row), max(at, stop - 4096) + int(spaces[-1]) + 1 if len(spaces) else at)
            if cut > at:
                stop = cut
                break
            stop = min(end, stop + SLICE)
        yield at, stop
        at = stop


def hash_words(column: pa.Array, codes: np.ndarray = CODES) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All words of a string column, in order.

    Returns their hashes, first and last-but-one byte positions in the column's
    buffer, and ``counts``, the number of words of every row.
    """
    data, limits = text_buffer(column)
    found = [(np.zeros(0, dtype=U), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64))]
    for a, b in _slices(data, limits):
        part = data[a:b]
        gap = IS_SPACE[part]
        edge = np.ones(b - a + 1, dtype=bool)
        edge[1:] = False
        edge[limits[(limits >= a) & (limits <= b)] - a] = True
        edge[-1] = True
        before = edge[:-1].copy()
        before[1:] |= gap[:-1]
        after = edge[1:].copy()
        after[:-1] |= gap[1:]
        begin, end = np.flatnonzero(~gap & before), np.flatnonzero(~gap & after) + 1
        found.append((range_hashes(prefix_hashes(codes[part]), begin, end), begin + a, end + a))
    hashes, begin, end = (np.concatenate(x) for x in zip(*found))
    return hashes, begin, end, np.diff(np.searchsorted(begin, limits))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` consecutive items; the order of items counts."""
    if len(hashes) < size:
        return np.zeros(0, dtype=U)
    begin = np.arange(len(hashes) - size + 1)
    return range_hashes(prefix_hashes(hashes), begin, begin + size)
