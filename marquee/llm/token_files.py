"""Token-id output: encode documents, write them to packed files in id order, read them back."""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.files import new_file, open_input, open_output, shared_folder
from marquee.llm.inputs import saved, shuffle_width
from marquee.llm.packing import PackedReader, PackedWriter

# the characters that Unicode calls white space
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SEGMENT = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
SPACES = frozenset(re.findall(f"[{SPACE}]", "".join(map(chr, range(0x3001)))))
REMEMBERED = 1_000_000
READ_AT_ONCE = 1 << 20


class SegmentEncoder:
    """Encodes texts with a byte-level tokenizer, each distinct segment once.

    The tokenizer's split pattern never lets a piece run from a visible
    character into white space, so a text can be cut before every run of white
    space that follows a word without changing its ids.  Words repeat often;
    their ids are remembered up to a fixed number of segments, the oldest half leaving first.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.vocabulary = self.tokenizer.get_vocab_size()
        # a character of a byte-level token stands for one byte
        self.lengths = np.zeros(self.vocabulary, dtype=np.int64)
        for token, number in self.tokenizer.get_vocab(with_added_tokens=False).items():
            self.lengths[number] = len(token)
        self.known: dict[str, bytes] = {}

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype=np.uint32)

    def _learn(self, segments: list[str]) -> None:
        """Encode new segments, those from white space to a visible character in one piece."""
        whole = [s for s in segments if s[0] in SPACES and s[-1] not in SPACES]
        if whole:
            ids = self._ids("".join(whole))
            ends = np.cumsum([len(s.encode()) for s in whole])
            cuts = (4 * np.searchsorted(np.cumsum(self.lengths[ids]), ends, "right")).tolist()
            data = ids.tobytes()
            self.known.update(zip(whole, [data[a:b] for a, b in zip([0, *cuts], cuts)]))
        for segment in segments if len(whole) < len(segments) else ():
            if segment not in self.known:
                self.known[segment] = self._ids(segment).tobytes()

    def encode(self, text: str) -> np.ndarray:
        segments = SEGMENT.findall(text)
        found = list(map(self.known.get, segments))
        if None in found:
            if len(self.known) > REMEMBERED:
                self.known = dict(islice(self.known.items(), REMEMBERED // 2, None))
                found = map(self.known.get, segments)
            self._learn(list(dict.fromkeys(s for s, ids in zip(segments, found) if ids is None)))
            found = map(self.known.__getitem__, segments)
        return np.frombuffer(b"".join(found), dtype=np.uint32)


@lru_cache(maxsize=1)
def encoder_at(path: str) -> SegmentEncoder:
    """One encoder for all tasks of a Python worker, so that each finds the words of those before it."""
    return SegmentEncoder(path)


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int = 0) -> DataFrame:
    """Encode every text and write packed id files; returns the list of files.

    Documents are range-partitioned and sorted by doc_id, so the files hold
    consecutive ranges in ascending order; ``end_id`` closes each document.  The
    result has ``file``, ``first_id``, ``n_docs``, ``n_ids`` and ``base``, the
    number of ids in all files before it.  Files that a failed attempt left
    are not in it.

    A null or empty text gives only the end id.  Repeated doc_ids stay separate
    documents; a null doc_id is refused by the format and must be removed first.
    An empty table gives an empty list.
    """
    folder = shared_folder(docs.sparkSession, "token-files")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = (b for b in batches if b.num_rows)
        first = next(batches, None)
        if first is None:
            return
        encoder = encoder_at(tokenizer)
        name = new_file(folder, ".ids")
        end = np.array([end_id], dtype=np.uint32)
        with open_output(name) as out:
            writer = PackedWriter(out, encoder.vocabulary)
            batch = first
            while batch is not None:
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    ids = encoder.encode(text.as_py() or "")
                    writer.add(doc_id, np.concatenate([ids, end]))
                batch = next(batches, None)
            total = writer.finish()
        yield pa.RecordBatch.from_pydict({"file": [name], "first_id": [writer.docs[0]],
                                          "n_docs": [len(writer.docs)], "n_ids": [total]})

    files = saved(docs.select("doc_id", "text")
                  .repartitionByRange(shuffle_width(docs.sparkSession), "doc_id")
                  .sortWithinPartitions("doc_id")
                  .mapInArrow(write, "file string, first_id long, n_docs long, n_ids long"),
                  "token-file-list")
    # one row per file
    return files.withColumn("base", F.sum("n_ids").over(Window.orderBy("first_id")) - F.col("n_ids"))


def read_token_files(files: DataFrame) -> DataFrame:
    """Per document of the listed files: doc_id, start, n_tokens and ids_crc32.

    ``start`` counts the ids of all documents before it; the checksum is over
    the ids as little-endian unsigned 32-bit integers.
    """

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for name, base in zip(frame["file"], frame["base"]):
                with open_input(name) as source:
                    yield from _documents(PackedReader(source), base)

    return (files.select("file", "base").repartition(shuffle_width(files.sparkSession))
            .mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def _documents(reader: PackedReader, base: int) -> Iterator[pd.DataFrame]:
    starts, place = reader.starts, 0
    while place < len(reader.doc_ids):
        stop = max(place + 1, int(np.searchsorted(starts, starts[place] + READ_AT_ONCE, "right")) - 1)
        ids = reader.ids(int(starts[place]), int(starts[stop])).astype("<u4", copy=False)
        cuts = starts[place:stop + 1] - starts[place]
        yield pd.DataFrame({
            "doc_id": reader.doc_ids[place:stop], "start": base + starts[place:stop],
            "n_tokens": np.diff(cuts),
            "ids_crc32": [zlib.crc32(ids[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]})
        place = stop
