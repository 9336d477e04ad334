"""Removal of long passages that an earlier document already has, by recompression.

Rounds of recompression turn equal word sequences into equal symbols.  Every
window of words is sampled by a symbol inside it, so documents that share a
window share a symbol; the samples are then compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.inputs import join_found
from marquee.llm.recompression import leading_symbols
from marquee.llm.repeats import covered, repeated_spans
from marquee.llm.words import hash_words, prefix_hashes

WINDOW = 50


def word_sums(column: pa.Array) -> Iterator[np.ndarray]:
    hashes, _, _, counts = hash_words(column)
    ends = np.cumsum(counts)
    return (prefix_hashes(hashes[a:b]) for a, b in zip(ends - counts, ends))


def drop_repeated_passages(docs: DataFrame, size: int = WINDOW) -> DataFrame:
    """Remove each word of a ``size``-word window that also occurs in an earlier document.

    ``docs`` needs doc_id and text; other columns are ignored.  Earlier means a
    smaller doc_id; repeats within one document stay.  Returns doc_id, n_words,
    n_removed and kept, the other words joined by one space.  Windows are judged
    on the input.  A null or empty text has no words; texts shorter than a window
    keep all.  Rows that repeat a doc_id count as one document.
    """
    docs = docs.select("doc_id", "text")
    spans = repeated_spans(docs, size, word_sums, lambda sums: leading_symbols(sums, size), True)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, found in zip(batch.column(1), batch.column(2)):
                words = (text.as_py() or "").encode().split()
                if found.is_valid:
                    gone = covered(len(words), found, size)
                    removed.append(int(gone.sum()))
                    kept.append(b" ".join([words[i] for i in np.flatnonzero(~gone)]))
                else:
                    removed.append(0)
                    kept.append(b" ".join(words))
                sizes.append(len(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())], names=["doc_id", "n_words", "n_removed", "kept"])

    return (docs.join(spans, "doc_id", "left").select("doc_id", "text", "spans")
            .mapInArrow(keep, "doc_id long, n_words long, n_removed long, kept string"))


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """The documents with repeated passages cut out; the others' texts stay as they are.

    Every row stays, with its other columns.  Rows that repeat both doc_id and text are cut alike.
    """
    kept = drop_repeated_passages(docs).where("n_removed > 0").select("doc_id", "kept").dropDuplicates(["doc_id"])
    text = F.coalesce("kept", "doc.text")
    return join_found(docs, kept, "left").select(F.col("doc").withField("text", text).alias("doc")).select("doc.*")
