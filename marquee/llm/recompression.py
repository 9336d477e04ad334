"""Locally consistent symbols over word sequences, by rounds of recompression.

A round names runs of equal symbols, then pairs of neighbours whose classes are
left and right.  Names and classes are hashes of the content, so every task of a
Spark job gives the same run or pair the same name, and equal word sequences
get equal symbols except near their ends.

How near is tracked exactly: each symbol carries its reach, the range of words that its
existence depends on.  Wherever the words of the reach occur, the symbol occurs.
"""

from __future__ import annotations

import numpy as np

from marquee.llm.words import U, mix, range_hashes

ROUNDS = 2
RUN, PAIR = U(0xD6E8FEB86659FD93), U(0xA0761D6478BD642F)


def _merge(names, first, last, begins):
    """Reaches of merged symbols: those of their parts and of both neighbours."""
    ends = np.append(begins[1:], len(names)) - 1
    left = first[np.maximum(begins - 1, 0)]
    right = last[np.minimum(ends + 1, len(names) - 1)]
    return ends, left, right


def name_runs(names: np.ndarray, first: np.ndarray, last: np.ndarray):
    """Replace every run of equal symbols by one that names the symbol and the run's length."""
    begins = np.flatnonzero(np.append(True, names[1:] != names[:-1]))
    ends, left, right = _merge(names, first, last, begins)
    length = (ends - begins + 1).astype(U)
    named = np.where(length > 1, mix(names[begins] * RUN + length), names[begins])
    return named, left, right


def name_pairs(names: np.ndarray, first: np.ndarray, last: np.ndarray, level: int):
    """Replace neighbours of class left and right by one symbol that names the pair."""
    is_left = (mix(names + U(level)) & U(1)).astype(bool)
    second = np.append(False, is_left[:-1] & ~is_left[1:])
    begins = np.flatnonzero(~second)
    ends, left, right = _merge(names, first, last, begins)
    named = np.where(ends > begins, mix(names[begins] * PAIR + names[ends]), names[begins])
    return named, left, right


def symbols(words: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names of a document's symbols after some rounds, and the first and last word of their reach.

    A document's ends count as neighbours that no window sees: the reach of
    the first and last symbols goes beyond them.
    """
    n = len(words)
    # one unseen symbol on each side
    names = np.concatenate([[U(0)], words, [U(1)]]).astype(U)
    first = last = np.arange(-1, n + 1)
    for level in range(rounds):
        names, first, last = name_runs(names, first, last)
        names, first, last = name_pairs(names, first, last, level)
    return names, first, last


def word_names(sums: np.ndarray) -> np.ndarray:
    places = np.arange(len(sums) - 1)
    return range_hashes(sums, places, places + 1)


def leading_symbols(sums: np.ndarray, size: int, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """For each window of ``size`` words the symbol with the smallest name whose reach it holds.

    Returns the symbol's place and a key, the hash of its reach, which is equal for
    equal windows anywhere.  A
    window without such a symbol (a long run fills it) gets a place of its own, and
    its own hash as the key.  ``sums`` are the document's prefix hashes over words.
    """
    words = word_names(sums)
    names, first, last = symbols(words, rounds)
    starts = np.arange(len(words) - size + 1)
    low = np.searchsorted(first, starts)
    high = np.searchsorted(last, starts + size)  # symbols low to high - 1 lie inside
    count = high - low
    held = count > 0
    best = np.full(len(starts), -1 - starts)
    keys = range_hashes(sums, starts, starts + size)
    if held.any():
        places = U(len(names) - 1)
        bits = U(int(places).bit_length())
        # the low bits hold the place, so that ties go to the left
        table = [(names >> bits << bits) | np.arange(len(names), dtype=U)]
        while 1 << len(table) <= count.max():
            step = 1 << (len(table) - 1)
            table.append(np.minimum(table[-1], np.append(table[-1][step:], np.full(step, ~U(0)))[:len(names)]))
        level = np.frexp(count[held].astype(float))[1] - 1
        table = np.stack(table)
        smallest = np.minimum(table[level, low[held]], table[level, high[held] - (1 << level)])
        best[held] = (smallest & ((U(1) << bits) - U(1))).astype(np.int64)
        at = best[held]
        keys[held] = range_hashes(sums, first[at], last[at])
    return best, keys
