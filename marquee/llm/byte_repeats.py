"""Removal of byte strings that occur more than once, by hashes of sampled suffixes.

Prefix hashes give the hash of any range of bytes at once.  Suffixes are sampled
so that every window holds one, and grouped by the hash of their first bytes.
Within a group, hashes of all bytes that their windows cover are compared, then,
where these differ, hashes of single windows.  The bytes themselves are not compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marquee.llm.repeats import covered, repeated_spans
from marquee.llm.suffixes import leading_suffixes
from marquee.llm.words import CODES, prefix_hashes, text_buffer

WINDOW = 400
HEAD = 200


def byte_sums(column: pa.Array) -> Iterator[np.ndarray]:
    data, limits = text_buffer(column)
    return (prefix_hashes(CODES[data[a:b]]) for a, b in zip(limits, limits[1:]))


def drop_repeated_bytes(docs: DataFrame, size: int = WINDOW, head: int = HEAD) -> DataFrame:
    """Remove each byte of a ``size``-byte string that also starts anywhere else.

    ``docs`` needs doc_id and text; other columns are ignored.  Texts are taken as
    UTF-8; strings do not cross documents, and repeats within one document
    count.  Returns doc_id, n_bytes, n_removed, n_spans (removed runs) and kept,
    the other bytes in one piece, which can cut a character.  Strings are
    judged on the input.  A null text is empty.
    """
    docs = docs.select("doc_id", "text")
    spans = repeated_spans(docs, size, byte_sums, lambda sums: leading_suffixes(sums, size, head), False)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, limits = text_buffer(batch.column(1))
            removed, runs, kept = [], [], []
            for a, b, found in zip(limits, limits[1:], batch.column(2)):
                gone = covered(b - a, found, size)
                removed.append(int(gone.sum()))
                runs.append(int((gone & ~np.append(False, gone)[:-1]).sum()))
                kept.append(data[a:b][~gone].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(limits)), pa.array(removed, pa.int64()),
                 pa.array(runs, pa.int64()), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return (docs.join(spans, "doc_id", "left").select("doc_id", "text", "spans")
            .mapInArrow(keep, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))
