"""Byte-level BPE over long texts: overlapping chunks, stitched where they agree.

A text up to ``CHUNK`` characters is encoded where it is read.  Longer ones are cut
into chunks that overlap, and many tasks pre-tokenise them at once.  A chunk
may start inside a pre-token, but from the first boundary that it shares with
the chunk before it both see the same pre-tokens.  The text is cut at these
boundaries, so each piece can be encoded alone, again by many tasks.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK = 50_000
OVERLAP = 1_000
# a pre-token's end depends on at most this many characters after it
LOOK_AHEAD = 3


@lru_cache(maxsize=2)
def encoding(ranks_file: str) -> tiktoken.Encoding:
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def small_frames(frames: Iterator[pd.DataFrame], rows: int = 500) -> Iterator[pd.DataFrame]:
    """The same rows in small frames, which bounds a task's working memory."""
    for frame in frames:
        for at in range(0, len(frame), rows):
            yield frame.iloc[at:at + rows].copy()


def boundaries(text: str) -> np.ndarray:
    """Where pre-tokens start in a text."""
    return np.fromiter((m.start() for m in regex.finditer(PATTERN, text)), dtype=np.int32)


def stitch(chunks: list[str], starts: list[np.ndarray], size: int) -> list[str]:
    """Cut a text at pre-token boundaries near its chunks' edges.

    Chunk i holds the text from i * size on, with an overlap into the next one.  A
    chunk's boundaries near its end can differ from the text's, so only earlier
    ones count, and none after white space, whose split depends on what follows.
    Where two chunks share no such boundary in their overlap (one pre-token fills
    it), the piece goes on to a later chunk and its boundaries are found again
    with more text.
    """
    pieces: list[str] = []
    held, held_at, known = chunks[0], 0, starts[0]
    for i in range(1, len(chunks)):
        edge = i * size
        sure = known[known + held_at < held_at + len(held) - LOOK_AHEAD] + held_at
        shared = np.intersect1d(sure[sure >= edge], starts[i] + edge)
        cut = next((int(at) for at in shared if not held[at - held_at - 1].isspace()), None)
        if cut is not None:
            pieces.append(held[:cut - held_at])
            held, held_at = chunks[i][cut - edge:], cut
            known = starts[i][starts[i] + edge >= cut] + edge - cut
        else:
            held = held[:edge - held_at] + chunks[i]
            known = boundaries(held)
    return [*pieces, held]


def encode_documents(docs: DataFrame, ranks_file: str, chunk: int = CHUNK,
                     overlap: int = OVERLAP) -> DataFrame:
    """Token ids of every text: doc_id and ``ids``, little-endian unsigned 32-bit integers.

    The ids equal those of encoding the whole text at once, without special tokens.
    A null or empty text gives no ids; its row stays.  Rows that repeat a doc_id
    stay separate.  Other columns are ignored.
    """

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = encoding(ranks_file)
        for frame in small_frames(frames):
            frame["ids"] = [coder.encode_to_numpy(t, disallowed_special=()).astype("<u4").tobytes()
                            for t in frame.pop("text")]
            yield frame

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for doc_id, text in zip(frame["doc_id"], frame["text"]):
                row = f"{doc_id}-{hashlib.sha256(text.encode()).hexdigest()}"
                yield pd.DataFrame([(row, doc_id, i, text[at:at + chunk + overlap])
                                    for i, at in enumerate(range(0, len(text), chunk))],
                                   columns=["row", "doc_id", "part", "text"])

    def split(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            frame["starts"] = [boundaries(t).tobytes() for t in frame["text"]]
            yield frame

    def join(frame: pd.DataFrame) -> pd.DataFrame:
        copies = int((frame["part"] == 0).sum())  # rows that repeat both doc_id and text
        frame = frame.drop_duplicates("part").sort_values("part")
        pieces = stitch(list(frame["text"]),
                        [np.frombuffer(s, dtype=np.int32) for s in frame["starts"]], chunk)
        return pd.DataFrame({"row": frame["row"].iloc[0], "doc_id": frame["doc_id"].iloc[0],
                             "copies": copies, "part": range(len(pieces)), "text": pieces})

    def gather(frame: pd.DataFrame) -> pd.DataFrame:
        ids = b"".join(frame.sort_values("part")["ids"])
        return pd.DataFrame({"doc_id": frame["doc_id"].iloc[:1], "ids": [ids]}).loc[
            lambda one: one.index.repeat(frame["copies"].iloc[0])]

    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    short = docs.where(F.length("text") <= chunk).mapInPandas(encode, "doc_id long, ids binary")
    key = "row string, doc_id long"
    long = (docs.where(F.length("text") > chunk)
            .mapInPandas(cut, f"{key}, part int, text string").repartition("row", "part")
            .mapInPandas(split, f"{key}, part int, text string, starts binary")
            .groupBy("row").applyInPandas(join, f"{key}, copies int, part int, text string")
            .repartition("row", "part")
            .mapInPandas(encode, f"{key}, copies int, part int, ids binary")
            .groupBy("row").applyInPandas(gather, "doc_id long, ids binary"))
    return short.unionByName(long)


def decode_ids(coded: DataFrame, ranks_file: str) -> DataFrame:
    """Add ``decoded``, the bytes that the ids of each row stand for."""

    def decode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = encoding(ranks_file)
        for frame in small_frames(frames):
            frame["decoded"] = [coder.decode_bytes(np.frombuffer(ids, dtype="<u4").tolist())
                                for ids in frame["ids"]]
            yield frame

    return coded.mapInPandas(decode, "doc_id long, ids binary, decoded binary")


def id_digests(decoded: DataFrame, keep_ids: bool = False) -> DataFrame:
    """Per row: number of ids, and SHA-256 of the ids and of the decoded bytes."""
    return decoded.select("doc_id", *["ids"] * keep_ids, (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
