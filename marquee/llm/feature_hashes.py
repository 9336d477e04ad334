"""CRC-32 checksums of all runs of one to three words, for many texts at once.

The checksum of a run follows from that of the run that is shorter by its last word, of
the last word, and of its length.  A head vocabulary holds the checksums of the most frequent
words and of their pairs; those of other words are computed from their bytes.
Either way a checksum is exact, so the head only saves work.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from marquee.llm.words import text_buffer

BYTES = np.arange(256)
LOWER = np.where((BYTES >= 65) & (BYTES <= 90), BYTES + 32, BYTES).astype(np.uint8)
IN_WORD = (BYTES >= 0x80) | ((BYTES >= 0x30) & (BYTES <= 0x39)) | ((BYTES >= 0x61) & (BYTES <= 0x7A))
# the checksum register after one more byte, by its low byte
STEP = np.array([~zlib.crc32(bytes([b]), 0xFFFFFFFF) & 0xFFFFFFFF for b in BYTES], dtype=np.uint32)
AT_ONCE = 1 << 16
KEY_BYTES = 8
KEY_MASKS = np.array([(1 << 8 * n) - 1 for n in range(KEY_BYTES + 1)] + [0], dtype=np.uint64)
LONG = 31


def byte_step(sums: np.ndarray, data: np.ndarray | int = 0) -> np.ndarray:
    return STEP[(sums ^ data) & np.uint32(255)] ^ (sums >> np.uint32(8))


def shift_tables() -> np.ndarray:
    """What each byte of a checksum becomes after 0 to ``LONG`` + 1 more bytes, by [bytes, place, value]."""
    tables = [np.array([[b << 8 * place for b in range(256)] for place in range(4)], dtype=np.uint32)]
    for _ in range(LONG + 1):
        tables.append(byte_step(tables[-1]))
    return np.concatenate(tables, axis=None)


SHIFTED = shift_tables()


def shift(sums: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The part that text before them has in the checksum of ``size`` more bytes."""
    at, found = size.astype(np.int64) * 1024, np.zeros(len(sums), dtype=np.uint32)
    for place in range(4):
        found ^= SHIFTED.take(at + 256 * place + ((sums >> np.uint32(8 * place)) & np.uint32(255)))
    return found


@dataclass
class Words:
    """Words of some texts: where they lie in the lower-cased bytes, and the text of each."""

    data: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    text: np.ndarray
    counts: np.ndarray

    def keys(self) -> np.ndarray:
        """Words of up to 8 bytes as integers, one to one; 0 for longer ones."""
        eight = np.ndarray(len(self.data) - KEY_BYTES, dtype="<u8", buffer=self.data, strides=(1,))
        return eight[self.begin] & KEY_MASKS[np.minimum(self.end - self.begin, KEY_BYTES + 1)]

    def slices(self) -> Iterator[Words]:
        """The same words in slices of a bounded size, each led by the two words before it."""
        for at in range(0, len(self.begin), AT_ONCE):
            part = slice(max(0, at - 2), at + AT_ONCE)
            yield Words(self.data, self.begin[part], self.end[part], self.text[part], self.counts)


def split_words(column: pa.Array) -> Words:
    """Words of a string column: runs of letters and digits, and of all characters beyond ASCII."""
    raw, limits = text_buffer(column)
    first = int(limits[0])
    limits = limits - first
    data = np.zeros(int(limits[-1]) + KEY_BYTES, dtype=np.uint8)  # room to read 8 bytes anywhere
    np.take(LOWER, raw[first:first + int(limits[-1])], out=data[:int(limits[-1])])
    inside = np.concatenate([[False], IN_WORD[data[:int(limits[-1])]], [False]])
    cut = np.zeros(len(inside) - 1, dtype=bool)
    cut[limits] = True
    begin = np.flatnonzero(inside[1:] & (cut | ~inside[:-1]))
    end = np.flatnonzero(inside[:-1] & (cut | ~inside[1:]))
    counts = np.diff(np.searchsorted(begin, limits))
    return Words(data, begin, end, np.repeat(np.arange(len(counts), dtype=np.int32), counts), counts)


def word_checksums(words: Words, at: np.ndarray) -> np.ndarray:
    """Checksums of the words at ``at``, from their bytes."""
    begin, size = words.begin[at], (words.end - words.begin)[at]
    state, left = np.full(len(at), 0xFFFFFFFF, dtype=np.uint32), np.arange(len(at))
    for i in range(LONG):
        left = left[size[left] > i]
        if not len(left):
            break
        state[left] = byte_step(state[left], words.data[begin[left] + i])
    state = ~state
    for i in np.flatnonzero(size > LONG):
        state[i] = zlib.crc32(words.data[begin[i]:begin[i] + size[i]])
    return state


class Head:
    """Checksums of frequent words and of the pairs of the most frequent ones.

    ``words`` are their keys, most frequent first.  Each word has one slot that its key
    leads to; where two words meet in one, the more frequent stays.
    """

    SLOT_BITS, PAIRED = 16, 512

    def __init__(self, words: np.ndarray):
        words = words.astype(np.uint64)
        _, first = np.unique(self.slots(words), return_index=True)
        words = words[np.sort(first)]
        texts = [int(key).to_bytes(KEY_BYTES, "little").rstrip(b"\0") for key in words]
        slots = self.slots(words)
        self.keys = np.zeros(1 << self.SLOT_BITS, dtype=np.uint64)
        self.ranks = np.zeros(1 << self.SLOT_BITS, dtype=np.int32)
        self.sums = np.zeros(1 << self.SLOT_BITS, dtype=np.uint32)
        self.keys[slots], self.ranks[slots] = words, np.arange(len(words))
        self.sums[slots] = np.array(list(map(zlib.crc32, texts)), dtype=np.uint32)
        self.pairs = np.array([zlib.crc32(a + b" " + b) for a in texts[:self.PAIRED] for b in texts[:self.PAIRED]],
                              dtype=np.uint32)
        self.paired = min(self.PAIRED, len(texts))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.SLOT_BITS)).astype(np.int64)

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranks and checksums of words by their keys; the rank is -1 for words of the tail."""
        slots = self.slots(keys)
        known = (self.keys.take(slots) == keys) & (keys != 0)
        return np.where(known, self.ranks.take(slots), -1), self.sums.take(slots)


def run_checksums(words: Words, head: Head) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Checksums of all runs of one to three words, with the text that each belongs to."""
    for number, part in enumerate(words.slices()):
        new = min(2, len(part.begin)) if number else 0
        rank, single = head.look_up(part.keys())
        tail = np.flatnonzero(rank < 0)
        single[tail] = word_checksums(part, tail)
        size = part.end - part.begin
        spaced = single ^ shift(np.full(len(size), zlib.crc32(b" "), np.uint32), np.minimum(size, LONG))

        def follow(before: np.ndarray, at: np.ndarray) -> np.ndarray:
            """Checksums of runs that go on, after a space, with the words at ``at``."""
            sums = spaced[at] ^ shift(before, np.minimum(size[at], LONG) + 1)
            for i in np.flatnonzero(size[at] > LONG):
                word = part.data[part.begin[at[i]]:part.end[at[i]]]
                sums[i] = zlib.crc32(word, zlib.crc32(b" ", int(before[i])))
            return sums

        second = 1 + np.flatnonzero(part.text[1:] == part.text[:-1])
        third = 2 + np.flatnonzero(part.text[2:] == part.text[:-2])
        double, left, right = np.zeros(len(size), dtype=np.uint32), rank[second - 1], rank[second]
        frequent = (left >= 0) & (right >= 0) & (left < head.paired) & (right < head.paired)
        double[second[frequent]] = head.pairs[left[frequent] * head.paired + right[frequent]]
        rare = second[~frequent]
        double[rare] = follow(single[rare - 1], rare)
        for at, sums in ((np.arange(len(single)), single), (second, double[second]),
                         (third, follow(double[third - 1], third))):
            fresh = at >= new
            yield sums[fresh], part.text[at[fresh]]
