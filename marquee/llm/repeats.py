"""Which fixed-size windows of texts occur elsewhere, settled from coarse to fine.

Every text is covered by samples: neighbouring windows that chose the same place
share one.  A sample has a ``key``, equal for all windows that chose such a place
anywhere, and a ``context``, the hash of everything its windows cover.  Samples of one
text with equal contexts, as a line repeated many times has them, are one row: its
``low`` and ``high`` tell the first place, ``more`` lists the starts of the others.

* A key that occurs once has no repeated window.
* Samples with equal contexts repeat each other window by window.
* Only where one key has several contexts are single windows compared.

All three are joins and aggregates whose groups Spark combines before a shuffle
or splits after it, so a passage that a third of all texts share is no burden.
Equal means equal in two 64-bit hashes, of the key's part and of the whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.inputs import saved, small_parts
from marquee.llm.words import range_hashes

# from an Arrow column: for every row its items' prefix hashes
Reader = Callable[[pa.Array], Iterator[np.ndarray]]
# from prefix hashes: for every window the place it chose and the place's key
Sampler = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


def further_places(contexts: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Of each distinct context its first sample, and a list of the other samples' starts or null."""
    order = np.argsort(contexts, kind="stable")
    ordered = contexts[order]
    begins = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    others = np.delete(low[order], begins)
    # begins count the samples before them, of which one per context is no other place
    ends = np.append(begins, len(order)) - np.arange(len(begins) + 1)
    single = np.append(ends[1:] == ends[:-1], False)
    return order[begins], pa.ListArray.from_arrays(pa.array(ends, pa.int32(), mask=single), pa.array(others, pa.int32()))


def all_places(spans: pa.StructArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last windows of all places of the spans, and the span that each belongs to."""
    low, high = (spans.field(name).to_numpy() for name in ("low", "high"))
    more, rows = spans.field("more"), np.arange(len(low))
    if more.null_count == len(more):
        return low, high, rows
    again, of = pc.list_flatten(more).to_numpy(), pc.list_parent_indices(more).to_numpy()
    return np.append(low, again), np.append(high, again + (high - low)[of]), np.append(rows, of)


def repeated_spans(docs: DataFrame, size: int, read: Reader, sample: Sampler,
                   earlier_only: bool) -> DataFrame:
    """Per document the spans of windows that repeat: doc_id and spans.

    ``docs`` has doc_id and text.  A span is a struct of the first windows'
    and last windows' starts, ``low`` and ``high``, and the further first windows ``more``
    of places with the same content, or null.  With ``earlier_only`` a window
    repeats if it occurs in a document with a smaller doc_id, otherwise if it
    occurs anywhere else.  Documents without repeats have no row.
    """

    def samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_parts(batches):
            found, others = [], []
            for row, sums in enumerate(read(batch.column(1))):
                if len(sums) > size:
                    places, keys = sample(sums)
                    low = np.flatnonzero(np.append(True, places[1:] != places[:-1]))
                    high = np.append(low[1:], len(places)) - 1
                    contexts = range_hashes(sums, low, high + size)
                    first, more = further_places(contexts, low)
                    found.append((np.full(len(first), row), keys[low[first]], contexts[first], low[first], high[first]))
                    others.append(more)
            if found:
                row, keys, contexts, low, high = map(np.concatenate, zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row)), pa.array(keys.view(np.int64)),
                     pa.array(contexts.view(np.int64)), pa.array(low, pa.int32()), pa.array(high, pa.int32()),
                     pa.concat_arrays(others)],
                    names=["doc_id", "key", "context", "low", "high", "more"])

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_parts(batches):
            batch = batch.filter(batch.column(2).is_valid())
            for doc_id, sums, todo in zip(batch.column(0), read(batch.column(1)), batch.column(2)):
                low, high, of = all_places(todo.values)
                keys = todo.values.field("key").to_numpy()[of]
                count = high - low + 1
                at = np.repeat(low - np.append(0, np.cumsum(count)[:-1]), count) + np.arange(count.sum())
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(doc_id, len(at)), pa.array(np.repeat(keys, count)),
                     pa.array(range_hashes(sums, at, at + size).view(np.int64)), pa.array(at, pa.int32())],
                    names=["doc_id", "key", "window", "at"])

    # sampled anew for each of its two uses, which takes less than writing and reading all samples
    found = docs.mapInArrow(samples, "doc_id long, key long, context long, low int, high int, more array<int>")
    # a text's own further places count where repeats within it do
    copies = F.count("*") if earlier_only else F.count("*") + F.count("more")
    # written first, so that Spark can split a key with very many samples in the join
    several = saved(found.groupBy("key").agg(copies.alias("n")).where("n > 1").select("key"), "shared-keys")
    found = saved(found.join(several.hint("merge"), "key", "left_semi"), "shared-samples")
    contexts = saved(found.groupBy("key", "context").agg(
        F.min(F.struct("doc_id", "low", "high", "more")).alias("first"), copies.alias("n")), "contexts")
    shared = (found.join(contexts.where("n > 1").select("key", "context", "first"), ["key", "context"])
              .select("doc_id", "low", "high", "more", "key", "first"))
    settled = shared.where("doc_id > first.doc_id") if earlier_only else shared
    # a context is looked at window by window once, or as often as its first document has it
    open_ones = contexts.select("first.*", "key")
    if earlier_only:
        again = shared.where("doc_id = first.doc_id and not (low = first.low and more <=> first.more)").drop("first")
        open_ones = open_ones.unionByName(again)
    else:
        open_ones = open_ones.withColumn("more", F.lit(None).cast("array<int>"))
    mixed = contexts.groupBy("key").agg(F.count("*").alias("kinds")).where("kinds > 1").select("key")
    todo = (open_ones.join(mixed, "key").groupBy("doc_id")
            .agg(F.collect_list(F.struct("low", "high", "more", "key")).alias("todo")))
    single = saved(docs.join(todo, "doc_id", "left").select("doc_id", "text", "todo")
                   .mapInArrow(windows, "doc_id long, key long, window long, at int"), "windows")
    # copies are combined before the shuffle, and Spark can split a window with very many in the join
    each = single.groupBy("key", "window")
    if earlier_only:
        seen = (each.agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
                .where("first_id < last_id").drop("last_id"))
    else:
        seen = each.agg(F.count("*").alias("n")).where("n > 1").drop("n")
    hits = single.join(saved(seen, "repeated-windows"), ["key", "window"])
    if earlier_only:
        hits = hits.where("doc_id > first_id")
    spans = settled.select("doc_id", "low", "high", "more").unionByName(
        hits.select("doc_id", F.col("at").alias("low"), F.col("at").alias("high"),
                    F.lit(None).cast("array<int>").alias("more")))
    return spans.groupBy("doc_id").agg(F.collect_list(F.struct("low", "high", "more")).alias("spans"))


def covered(length: int, spans: pa.Scalar, size: int) -> np.ndarray:
    """Which of a text's items the windows of its spans cover."""
    edges = np.zeros(length + 1, dtype=np.int64)
    if spans.is_valid:
        low, high, _ = all_places(spans.values)
        np.add.at(edges, low, 1)
        np.add.at(edges, high + size, -1)
    return np.cumsum(edges[:-1]) > 0
