"""Token counts of whole texts, however long, without keeping their ids.

A text up to ``SIZE`` bytes is encoded where it is read.  A longer one is cut
into chunks that overlap by ``OVERLAP`` bytes; many tasks encode them and note
where tokens start.  Two neighbouring chunks are spliced at the first place in
their overlap where both start a token and where the tokenizer always starts one,
whatever surrounds it.  A text with an overlap without such a place is cut again into
larger chunks with wider overlaps.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.chunked_bpe import PATTERN, small_frames
from marquee.llm.inputs import saved

SIZE = 100_000
OVERLAP = 1_000
WIDEN = 8
# No pre-token runs from a letter, digit or other visible character into a different kind that follows.
# Only an apostrophe can join letters after it, so places after punctuation are left out.
SURE_START = regex.compile(r"(?<=\p{L})(?!\p{L})|(?<=\p{N})(?!\p{N})|(?<=\S)(?=\s)")


def byte_alphabet() -> dict[str, int]:
    """The printable characters that stand for the 256 bytes in byte-level vocabulary files.

    Printable Latin-1 characters stand for themselves, the other bytes for
    the characters from 256 on, in order.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteLevelTokenizer:
    """A byte-level BPE tokenizer file (.json), with the byte length of every token.

    Its added tokens count as one token wherever their text occurs, as the file's
    own library has it.  The ranks are read into a faster encoder of the same kind.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        split, alphabet = config["pre_tokenizer"] or {}, byte_alphabet()
        if (split.get("type"), split.get("use_regex", True), split.get("add_prefix_space"),
                config["normalizer"]) != ("ByteLevel", True, False, None):
            raise ValueError(f"{path} is not a plain byte-level tokenizer")
        added = {token["content"]: token["id"] for token in config["added_tokens"]}
        ranks = {bytes(map(alphabet.__getitem__, token)): rank
                 for token, rank in config["model"]["vocab"].items() if token not in added}
        self.coder = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=added)
        known = {**ranks, **{content.encode(): rank for content, rank in added.items()}}
        self.lengths = np.zeros(max(known.values()) + 1, dtype=np.int64)
        self.lengths[list(known.values())] = list(map(len, known))
        self.longest_added = max(map(len, map(str.encode, added)), default=0)

    def ids(self, text: str) -> np.ndarray:
        return self.coder.encode_to_numpy(text, allowed_special="all")

    def starts(self, text: str) -> np.ndarray:
        """The byte at which each token starts."""
        lengths = self.lengths[self.ids(text)]
        return np.cumsum(lengths) - lengths


@lru_cache(maxsize=2)
def tokenizer_at(path: str) -> ByteLevelTokenizer:
    return ByteLevelTokenizer(path)


def character_start(data: bytes, at: int) -> int:
    """The first byte from ``at`` on that starts a UTF-8 character."""
    while at < len(data) and data[at] & 0xC0 == 0x80:
        at += 1
    return at


def chunk_limits(data: bytes, size: int, overlap: int) -> list[tuple[int, int]]:
    """Begin and end of overlapping chunks; the last one always reaches past its overlap."""
    begins = [character_start(data, at) for at in range(0, max(1, len(data) - overlap), size)]
    ends = [character_start(data, at + overlap) for at in begins[1:]]
    return list(zip(begins, [*ends, len(data)]))


def splice_places(starts: np.ndarray, chunk: bytes, begin: int, end: int, margin: int) -> np.ndarray:
    """Sure token starts in bytes begin to end of a chunk, with the number of tokens before each.

    The last ``margin`` bytes are left out, since an added token could be cut off there.
    """
    text = chunk[begin:end].decode()
    at = np.fromiter((m.start() for m in SURE_START.finditer(text)), dtype=np.int64)
    sizes = np.array([len(c.encode()) for c in text], dtype=np.int64)
    at = begin + np.concatenate([[0], np.cumsum(sizes)])[at]
    at = at[at <= end - margin]
    tokens = np.searchsorted(starts, at)
    here = starts[np.minimum(tokens, len(starts) - 1)] == at
    return np.stack([at[here], tokens[here]])


def spliced_count(heads: list[np.ndarray], tails: list[np.ndarray], tokens: list[int]) -> int | None:
    """Tokens of a text from its chunks' overlaps, or None where two chunks share no place.

    ``heads`` and ``tails`` hold places in the text with the number of their chunk's tokens before them.
    """
    total = sum(tokens)
    for i, (tail, head) in enumerate(zip(tails, heads[1:])):
        _, left, right = np.intersect1d(tail[0], head[0], return_indices=True)
        if not len(left):
            return None
        total -= tokens[i] - int(tail[1][left[0]]) + int(head[1][right[0]])
    return total


def count_chunks(texts: DataFrame, tokenizer: str, size: int, overlap: int) -> DataFrame:
    """Token counts of long texts (``digest``, ``text``); null where an overlap is too narrow."""

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for digest, text in zip(frame["digest"], frame["text"]):
                data = text.encode()
                limits = chunk_limits(data, size, overlap)
                for part, (begin, end) in enumerate(limits):
                    shared = limits[part + 1][0] if part + 1 < len(limits) else end
                    yield pd.DataFrame({"digest": [digest], "part": part, "begin": begin, "next": shared,
                                        "head": limits[part - 1][1] if part else begin, "chunk": [data[begin:end]]})

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = tokenizer_at(tokenizer)
        for frame in small_frames(frames, 50):
            rows = []
            for row in frame.itertuples():
                starts = coder.starts(row.chunk.decode())
                found = [splice_places(starts, row.chunk, a - row.begin, b - row.begin, coder.longest_added)
                         + [[row.begin], [0]]
                         for a, b in ((row.begin, row.head), (row.next, row.begin + len(row.chunk)))]
                rows.append((row.digest, row.part, len(starts), *(places.tobytes() for places in found)))
            yield pd.DataFrame(rows, columns=["digest", "part", "tokens", "head", "tail"])

    def splice(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("part")
        heads, tails = ([np.frombuffer(places, dtype=np.int64).reshape(2, -1) for places in frame[name]]
                        for name in ("head", "tail"))
        return pd.DataFrame({"digest": frame["digest"].iloc[:1],
                             "n_tokens": pd.array([spliced_count(heads, tails, list(frame["tokens"]))], "Int64")})

    return (texts.mapInPandas(cut, "digest string, part int, begin long, next long, head long, chunk binary")
            .repartition("digest", "part")
            .mapInPandas(encode, "digest string, part int, tokens long, head binary, tail binary")
            .groupBy("digest").applyInPandas(splice, "digest string, n_tokens long"))


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 512, size: int = SIZE,
                 overlap: int = OVERLAP) -> DataFrame:
    """Per row of ``docs``: doc_id, n_bytes, n_tokens, and whether the text has more than ``limit`` tokens.

    ``tokenizer`` names a byte-level tokenizer file.  Counts are those of the whole text
    without begin or end tokens; an added token's text counts as that token.  A null
    or empty text has none.  Rows that repeat a doc_id each get their count, and a long
    text that many rows share is encoded once.  Other columns are ignored; an
    empty table gives an empty result.
    """

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = tokenizer_at(tokenizer)
        for frame in small_frames(frames):
            frame["n_tokens"] = [len(coder.ids(text)) for text in frame.pop("text")]
            yield frame

    text = F.coalesce("text", F.lit(""))
    docs = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    short = docs.where(F.col("n_bytes") <= size).mapInPandas(count, "doc_id long, n_bytes long, n_tokens long")
    long = docs.where(F.col("n_bytes") > size).withColumn("digest", F.sha2("text", 256))
    left, counted = long.dropDuplicates(["digest"]).select("digest", "text"), []
    while not counted or not left.isEmpty():
        tried = saved(count_chunks(left, tokenizer, size, overlap), "token-counts")
        counted.append(tried.where("n_tokens is not null"))
        left = left.join(tried.where("n_tokens is null"), "digest", "left_semi")
        size, overlap = size * WIDEN, overlap * WIDEN
    found = long.drop("text").join(reduce(DataFrame.unionByName, counted), "digest").drop("digest")
    return short.unionByName(found.select(*short.columns)).withColumn("over_limit", F.col("n_tokens") > limit)
