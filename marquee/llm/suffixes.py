"""Sampled suffixes of byte strings and their comparison through prefix hashes."""

from __future__ import annotations

import numpy as np

from marquee.llm.words import U, range_hashes


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values, by doubling."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def leading_suffixes(sums: np.ndarray, size: int, head: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window of ``size`` bytes the suffix that samples it, and that suffix's key.

    Of the suffixes that start in a window with ``head`` bytes to spare, it is the
    one whose first ``head`` bytes have the smallest hash, the leftmost if equal.
    Equal windows choose the same place and get the same key.  ``sums`` are the
    text's prefix hashes.
    """
    starts = np.arange(len(sums) - head)
    heads = range_hashes(sums, starts, starts + head)
    bits = U(int(len(starts)).bit_length())
    least = sliding_least((heads >> bits << bits) | starts.astype(U), size - head + 1)
    places = (least & ((U(1) << bits) - U(1))).astype(np.int64)
    return places, heads[places]
