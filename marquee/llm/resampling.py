"""Importance resampling: draw documents so that their words and phrases match a target collection.

All runs of one to three words of every text fall into a fixed number of buckets.
A bucket's gain is the logarithm of its share in the target over its
share in the documents.  A document scores the sum of its features' gains plus a random
term that its id fixes; taking the highest scores draws without replacement by
importance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.feature_hashes import Head, run_checksums, split_words
from marquee.llm.inputs import saved, shuffle_width, small_parts

BUCKETS = 10_000
HEAD_WORDS = 1 << 15
FLUSH_AT = 1 << 20


def frequent_words(texts: DataFrame, size: int = HEAD_WORDS) -> Head:
    """Head vocabulary of the ``size`` most frequent words of up to 8 bytes, counted over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
        for part in small_parts(batches):
            new, times = np.unique(split_words(part.column(0)).keys(), return_counts=True)
            keys, at = np.unique(np.concatenate([keys, new]), return_inverse=True)
            counts = np.bincount(at, np.concatenate([counts, times])).astype(np.int64)
            if len(keys) > FLUSH_AT:
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["word", "n"])
                keys, counts = keys[:0], counts[:0]
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["word", "n"])

    words = (texts.mapInArrow(count, "word long, n long").where("word != 0")
             .groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(size).collect())
    return Head(np.array([row.word for row in words], dtype=np.int64).view(np.uint64))


def bucket_totals(texts: DataFrame, head: Head, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    known = texts.sparkSession.sparkContext.broadcast(head)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, dtype=np.int64)
        for part in small_parts(batches):
            for sums, _ in run_checksums(split_words(part.column(0)), known.value):
                totals += np.bincount(sums % np.uint32(buckets), minlength=buckets)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["bucket", "n"])

    # one row per bucket at most
    rows = (texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect())
    found = np.zeros(buckets, dtype=np.int64)
    for row in rows:
        found[row.bucket] = row.n
    return found


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Logarithm of each bucket's share in the target over that in the documents, in thousandths.

    One is added to every bucket, so that none is empty.
    """
    s_all, t_all = int(documents.sum()) + len(documents), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all)))
                     for s, t in zip(documents.tolist(), target.tolist())], dtype=np.int64)


def weigh(docs: DataFrame, head: Head, gains: np.ndarray) -> DataFrame:
    """Per document: doc_id, its numbers of words and features, and the sum of its features' gains."""
    known = docs.sparkSession.sparkContext.broadcast((head, gains))

    def weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head, gains = known.value
        for part in small_parts(batches):
            words = split_words(part.column(1))
            features, weight = np.zeros((2, part.num_rows), dtype=np.int64)
            for sums, text in run_checksums(words, head):
                features += np.bincount(text, minlength=part.num_rows)
                # sums of whole numbers, exact in double precision
                weight += np.bincount(text, gains[sums % np.uint32(len(gains))], part.num_rows).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(words.counts.astype(np.int64)), pa.array(features), pa.array(weight)],
                ["doc_id", "n_words", "n_features", "weight"])

    return docs.mapInArrow(weights, "doc_id long, n_words long, n_features long, weight long")


def numbered(rows: DataFrame, order: list) -> DataFrame:
    """Add ``place``, counted from 1 in the given order over all rows.

    A range sort deals the rows to slices that are numbered at the same time; the
    sizes of the slices before it give each slice its start.
    """
    slices = saved(rows.repartitionByRange(shuffle_width(rows.sparkSession), *order)
                   .withColumn("slice", F.spark_partition_id()), "slices")
    before = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (slices.groupBy("slice").agg(F.count("*").alias("size"))
              .select("slice", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start")))
    inside = F.row_number().over(Window.partitionBy("slice").orderBy(*order))
    return (slices.withColumn("place", inside).join(starts, "slice")
            .withColumn("place", F.col("place") + F.col("start")).drop("slice", "start"))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words towards ``target``.

    ``docs`` needs doc_id and text, ``target`` text; other columns are ignored.  Returns for every
    row of ``docs``: doc_id, n_features, weight, score and rank, which counts the drawn ones from the
    highest score on (ties: smaller doc_id) and is null for the others.

    Words are runs of ASCII letters, digits and all other characters beyond ASCII, with A-Z
    read as a-z.  A null or empty text has no features and weight 0.  Rows that repeat a
    doc_id are documents of their own with the same random term.  An empty target gives
    every bucket the same share; without documents the result is empty.
    """
    texts = docs.select("text")
    head = frequent_words(texts)
    gains = bucket_gains(bucket_totals(texts, head), bucket_totals(target.select("text"), head))
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10)
    chance = (drawn.cast("double") + 0.5) / float(1 << 32)
    scored = saved(weigh(docs.select("doc_id", "text"), head, gains)
                   .withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance))))
                   .withColumn("eligible", F.col("n_words") >= least_words), "scores")
    wanted = scored.where("eligible").count() * percent // 100
    return (numbered(scored, [F.desc("eligible"), F.desc("score"), F.asc("doc_id")])
            .select("doc_id", "n_features", "weight", "score",
                    F.when(F.col("place") <= wanted, F.col("place")).cast("long").alias("rank")))
