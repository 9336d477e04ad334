"""A compact file format for token ids: fixed-width bit packing in blocks.

Every id takes ``width`` bits, the fewest that hold the vocabulary.  64 ids fill
exactly ``width`` 64-bit words, so numpy packs and unpacks whole columns of
such groups at a time.  Ids are stored in blocks of 4,096, each starting at a
recorded offset; a reader fetches only the blocks that a range touches.

Layout: packed blocks | doc_id int64[n] | start int64[n+1] |
block offset int64[b+1] | trailer (documents, blocks, width, magic).
"""

from __future__ import annotations

import struct

import numpy as np

LANES = 64
BLOCK = 4096
TRAILER = struct.Struct("<qqq8s")
MAGIC = b"IDPACK01"


def bits_for(vocabulary: int) -> int:
    return max(1, (vocabulary - 1).bit_length())


def pack(ids: np.ndarray, width: int) -> bytes:
    """Pack ids, padded with zeros to a multiple of 64."""
    lanes = np.zeros((-(-len(ids) // LANES), LANES), dtype=np.uint64)
    lanes.reshape(-1)[:len(ids)] = ids
    words = np.zeros((len(lanes), width), dtype=np.uint64)
    for lane in range(LANES):
        word, shift = divmod(lane * width, 64)
        words[:, word] |= lanes[:, lane] << np.uint64(shift)
        if shift + width > 64:
            words[:, word + 1] |= lanes[:, lane] >> np.uint64(64 - shift)
    return words.astype("<u8").tobytes()


def unpack(data: bytes, width: int) -> np.ndarray:
    """All ids of a packed buffer, with its padding."""
    words = np.frombuffer(data, dtype="<u8").reshape(-1, width)
    lanes = np.empty((len(words), LANES), dtype=np.uint32)
    mask = np.uint64((1 << width) - 1)
    for lane in range(LANES):
        word, shift = divmod(lane * width, 64)
        value = words[:, word] >> np.uint64(shift)
        if shift + width > 64:
            value = value | (words[:, word + 1] << np.uint64(64 - shift))
        lanes[:, lane] = value & mask
    return lanes.reshape(-1)


class PackedWriter:
    """Writes documents' ids one after another to an open output stream."""

    def __init__(self, out, vocabulary: int):
        self.out, self.width = out, bits_for(vocabulary)
        self.docs: list[int] = []
        self.starts, self.offsets = [0], [0]
        self.held: list[np.ndarray] = []
        self.n_held = 0

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        self.docs.append(doc_id)
        self.starts.append(self.starts[-1] + len(ids))
        self.held.append(ids)
        self.n_held += len(ids)
        if self.n_held >= 64 * BLOCK:
            self._write(self.n_held // BLOCK * BLOCK)

    def _write(self, count: int) -> None:
        ids = np.concatenate(self.held) if self.held else np.zeros(0, np.uint32)
        data = pack(ids[:count], self.width)
        self.out.write(data)
        full = BLOCK * self.width // 8
        begin = self.offsets[-1]
        self.offsets += [min(begin + full * (i + 1), begin + len(data))
                         for i in range(-(-count // BLOCK))]
        self.held, self.n_held = [ids[count:]], len(ids) - count

    def finish(self) -> int:
        """Write what is left and the index; returns the number of ids."""
        self._write(self.n_held)
        for column in (self.docs, self.starts, self.offsets):
            self.out.write(np.asarray(column, dtype="<i8").tobytes())
        self.out.write(TRAILER.pack(len(self.docs), len(self.offsets) - 1, self.width, MAGIC))
        return self.starts[-1]


class PackedReader:
    """Random access to the documents of one packed file."""

    def __init__(self, source):
        self.source = source
        size = source.size()
        n_docs, n_blocks, self.width, magic = TRAILER.unpack(
            source.read_at(TRAILER.size, size - TRAILER.size))
        if magic != MAGIC:
            raise ValueError("not a packed id file")
        lengths = [n_docs, n_docs + 1, n_blocks + 1]
        index = np.frombuffer(source.read_at(8 * sum(lengths), size - TRAILER.size - 8 * sum(lengths)),
                              dtype="<i8")
        self.doc_ids, self.starts, self.offsets = np.split(index, np.cumsum(lengths)[:-1])

    def ids(self, first: int, last: int) -> np.ndarray:
        """Ids first to last - 1 of the file, reading only the blocks that hold them."""
        if first >= last:
            return np.zeros(0, dtype=np.uint32)
        block, end = first // BLOCK, -(-last // BLOCK)
        begin = int(self.offsets[block])
        data = self.source.read_at(int(self.offsets[end]) - begin, begin)
        return unpack(data, self.width)[first - block * BLOCK:last - block * BLOCK]

    def document(self, place: int) -> np.ndarray:
        return self.ids(int(self.starts[place]), int(self.starts[place + 1]))
