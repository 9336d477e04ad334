"""Hard negatives: for each anchor and positive, the unlike vectors that score just below the positive.

Vectors are compared by exact inner products of whole numbers.  Several candidates' components are
packed into one wide number, each in a field of its own and biased so that no field
goes below zero.  One multiplication for each component of the anchor then serves all of
them, and the fields of the sum hold their scores.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.inputs import saved

SCALE = 256
BLOCK = 8_000
ANCHORS_AT_ONCE = 200
# whole numbers up to this many bits are exact in double precision, which multiplies fastest
EXACT_BITS = 53
WIDE_FIELDS = 8
LONGEST = np.iinfo(np.int64).max


def whole_rows(column: pd.Series) -> np.ndarray:
    """A matrix of components, scaled and rounded down; whole numbers in double precision."""
    return np.floor(SCALE * np.stack(column.to_numpy()).astype(np.float64))


def packed_products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products of all anchors with all rows, both of whole numbers.

    Fields are as wide as the largest biased product needs.  Where none fits into
    double precision, Python's unbounded integers take its place; products beyond a long's range
    then become its limit.
    """
    size = anchors.shape[1]
    if not (size and len(anchors) and len(rows)):
        return np.zeros((len(anchors), len(rows)), dtype=np.int64)
    bias, anchor_bias = int(-rows.min()), int(-anchors.min())
    largest = size * (int(rows.max()) + bias) * (int(anchors.max()) + anchor_bias)
    width = max(1, largest.bit_length())
    fields = EXACT_BITS // width
    if fields:
        kind, integer = np.float64, np.int64
    else:
        kind, integer, fields = object, object, WIDE_FIELDS
        rows, anchors = (np.array([[int(x) for x in row] for row in m], dtype=object) for m in (rows, anchors))
    groups = -(-len(rows) // fields)
    biased = np.zeros((groups * fields, size), dtype=kind)
    biased[:len(rows)] = rows + bias
    packed = sum(biased[i * groups:(i + 1) * groups] * (1 << width * i) for i in range(fields))
    totals = ((anchors + anchor_bias) @ packed.T).astype(integer)
    mask = (1 << width) - 1
    products = np.concatenate([(totals >> width * i) & mask for i in range(fields)], axis=1)[:, :len(rows)]
    row_sums, anchor_sums = (m.sum(axis=1).astype(integer) for m in (rows, anchors))
    products = products - anchor_bias * row_sums - (bias * anchor_sums + size * bias * anchor_bias)[:, None]
    return products if integer is np.int64 else np.clip(products, -LONGEST, LONGEST).astype(np.int64)


def products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """:func:`packed_products`, with unusually large vectors apart so that they slow no others."""
    limit = 2.0 ** ((EXACT_BITS - 3 - anchors.shape[1].bit_length()) // 2)
    found = np.zeros((len(anchors), len(rows)), dtype=np.int64)
    parts = [[np.flatnonzero(is_large == large) for large in (False, True)]
             for is_large in (np.abs(m).max(axis=1, initial=0) >= limit for m in (anchors, rows))]
    for some in parts[0]:
        for others in parts[1]:
            found[np.ix_(some, others)] = packed_products(anchors[some], rows[others])
    return found


def highest(scores: np.ndarray, k: int, allowed: np.ndarray) -> np.ndarray:
    """Places of the k highest allowed scores, equal ones in their order."""
    places = np.flatnonzero(allowed)
    if len(places) > k:
        places = places[scores[places] >= np.partition(scores[places], -k)[-k]]
    return places[np.argsort(-scores[places], kind="stable")[:k]]


def meetings(rows: DataFrame, anchors: DataFrame, keys: Sequence[str], block: int) -> DataFrame:
    """Both tables dealt to groups so that each anchor meets every row with equal ``keys`` in one group.

    Rows and anchors of one key are cut into blocks, and every pair of blocks is a group:
    (keys, ``row_block``, ``anchor_block``).
    """
    sizes = (rows.groupBy(*keys).agg(F.ceil(F.count("*") / block).alias("row_blocks"))
             .join(anchors.groupBy(*keys).agg(F.ceil(F.count("*") / block).alias("anchor_blocks")), list(keys)))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n))
    dealt = [(rows.withColumn("asks", F.lit(False)), own("row_blocks"), every("anchor_blocks")),
             (anchors.withColumn("asks", F.lit(True)), every("row_blocks"), own("anchor_blocks"))]
    held, asked = (df.join(sizes, list(keys)).withColumn("row_block", a).withColumn("anchor_block", b)
                   .drop("row_blocks", "anchor_blocks") for df, a, b in dealt)
    return held.unionByName(asked, allowMissingColumns=True).groupBy(*keys, "row_block", "anchor_block")


def first_ranked(found: DataFrame, by: Sequence[str], score: str, other: str, k: int) -> DataFrame:
    """The k best rows of each group with their ``rank``: by score, ties by smaller id."""
    order = Window.partitionBy(*by).orderBy(F.desc(score), other)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   least: int = 30, most: int = 90, block: int = BLOCK) -> DataFrame:
    """Rows of another label that score ``least`` to ``most`` percent of an anchor's positive.

    ``vectors`` needs vec_id, embedding and label; other columns are ignored.  A vector's components are
    multiplied by 256 and rounded down, and scores are their inner products.  An anchor's positives are the
    ``positives`` highest other rows of its label.  Returns up to ``negatives`` rows for each anchor and
    positive: anchor_id, positive_id, rank, negative_id, positive_score and negative_score.
    Ties go to the smaller vec_id.

    Rows with a null label, vector or component, or an infinite or NaN component, take no part.
    Vectors of different lengths do not meet.  Of rows that repeat a vec_id the one with the
    smallest label, then vector, counts.  An empty table gives an empty result.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = (vectors.where(finite & F.col("label").isNotNull()).groupBy("vec_id")
            .agg(F.min(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.*")
            .withColumn("dims", F.size("embedding")))
    rows = saved(rows.withColumn("is_anchor", F.coalesce(is_anchor, F.lit(False))), "vectors")
    anchors, rows = rows.where("is_anchor").drop("is_anchor"), rows.drop("is_anchor")

    def scored(frame: pd.DataFrame):
        """Anchors of a group in slices, with all their scores, and the group's other rows by vec_id."""
        asked, held = frame[frame["asks"]], frame[~frame["asks"]].sort_values("vec_id")
        if len(asked) and len(held):
            matrix = whole_rows(held["embedding"])
            for at in range(0, len(asked), ANCHORS_AT_ONCE):
                some = asked.iloc[at:at + ANCHORS_AT_ONCE]
                yield from zip(some.itertuples(), products(whole_rows(some["embedding"]), matrix),
                               [(held["vec_id"].to_numpy(), held["label"].to_numpy())] * len(some))

    def like(frame: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"anchor_id": [], "positive_id": [], "score": []}, dtype="int64")]
        for anchor, scores, (ids, _) in scored(frame):
            best = highest(scores, positives, ids != anchor.vec_id)
            found.append(pd.DataFrame({"anchor_id": anchor.vec_id, "positive_id": ids[best], "score": scores[best]}))
        return pd.concat(found)

    def unlike(frame: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame(dict.fromkeys(names, []), dtype="int64")]
        for anchor, scores, (ids, labels) in scored(frame):
            for positive in anchor.positives:
                score = int(positive["score"])
                low, high = -(-least * score // 100), most * score // 100
                best = highest(scores, negatives, (labels != anchor.label) & (scores >= low) & (scores <= high))
                found.append(pd.DataFrame(dict(zip(names, (anchor.vec_id, positive["positive_id"], score,
                                                           ids[best], scores[best])))))
        return pd.concat(found)

    names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
    pairs = meetings(rows, anchors, ["dims", "label"], block).applyInPandas(
        like, "anchor_id long, positive_id long, score long")
    chosen = saved(first_ranked(pairs, ["anchor_id"], "score", "positive_id", positives)
                   .groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "score")).alias("positives")),
                   "positives")
    asks = anchors.join(chosen, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id")
    found = meetings(rows, asks, ["dims"], block).applyInPandas(unlike, ", ".join(f"{name} long" for name in names))
    return (first_ranked(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
