"""Nearest vectors by cosine, found by counting collisions on sorted projections.

Every block of vectors is projected onto fixed random directions, and each
projection is kept as a sorted array.  A query looks at a window around its own
value in each array; vectors inside the window collide with it.  Windows widen
step by step, reusing the counts so far, which stands for rehashing with ever larger
buckets.  Once enough vectors have collided on enough directions, exactly these are
compared with the query.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.vectors import comparable, unit_rows

DIRECTIONS = 128
COLLISIONS = 0.7
CHECKED = 0.1
LEAST_CHECKED = 500
FIRST_REACH = 1.0
WIDEN = 1.15
BLOCK = 8_000
QUERY_BLOCK = 1_000


class CollisionIndex:
    """Sorted projections of one block of unit vectors."""

    def __init__(self, rows: np.ndarray, directions: int = DIRECTIONS):
        self.rows = rows
        axes = np.random.default_rng(rows.shape[1]).standard_normal((rows.shape[1], directions))
        self.axes = axes
        values = rows @ axes
        self.order = np.argsort(values, axis=0, kind="stable").T.copy()
        self.values = np.take_along_axis(values.T, self.order, axis=1)

    def candidates(self, query: np.ndarray, wanted: int) -> np.ndarray:
        """At least ``wanted`` rows that collide with a query on most directions, or all rows."""
        n = len(self.rows)
        if wanted >= n:
            return np.arange(n)
        centre = query @ self.axes
        need, reach = int(COLLISIONS * len(centre)), FIRST_REACH
        counts = np.zeros(n, dtype=np.int64)
        low = high = np.array([np.searchsorted(v, c) for v, c in zip(self.values, centre)])
        while True:
            wider_low = np.array([np.searchsorted(v, c - reach) for v, c in zip(self.values, centre)])
            wider_high = np.array([np.searchsorted(v, c + reach, "right")
                                   for v, c in zip(self.values, centre)])
            rings = [o[a:b] for o, a, b in zip(self.order, wider_low, low)]
            rings += [o[a:b] for o, a, b in zip(self.order, high, wider_high)]
            counts += np.bincount(np.concatenate(rings), minlength=n)
            found = np.flatnonzero(counts >= need)
            if len(found) >= wanted:
                return found
            low, high, reach = wider_low, wider_high, reach * WIDEN

    def nearest(self, query: np.ndarray, k: int, own: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Places and cosines of the best k + 1 rows found, so that the query's own can be left out."""
        found = self.candidates(query, k + 1 + max(LEAST_CHECKED, int(CHECKED * len(self.rows))))
        rough = self.rows[found] @ query
        if len(found) > k + 1:
            found = found[rough >= np.partition(rough, -k - 1)[-k - 1] - 1e-12]
        # summed row by row, so that equal vectors score the same to the last bit
        scores = (self.rows[found] * query).sum(axis=1)
        best = np.argsort(-scores, kind="stable")[:k + 1]
        return found[best], scores[best]


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5, block: int = BLOCK,
                    query_block: int = QUERY_BLOCK) -> DataFrame:
    """The k nearest other vectors of every query row: query_id, rank, vec_id and score.

    ``vectors`` needs vec_id and embedding.  All vectors are indexed, in blocks;
    every block of queries meets every block of vectors, and the best of each
    block are ranked together by cosine, ties by smaller vec_id.  A query with
    fewer than k others gets all of them.  Vectors without a direction take no
    part, vectors of different lengths do not meet, and rows that repeat a vec_id
    are one vector.  An empty table gives an empty result.
    """
    rows = comparable(vectors.select("vec_id", "embedding")).dropDuplicates(["vec_id"])
    queries = rows.where(is_query)
    blocks, query_blocks = (max(1, -(-df.count() // size)) for df, size
                            in ((rows, block), (queries, query_block)))
    place = F.xxhash64("vec_id")
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    index = rows.select("*", F.lit(False).alias("asks"), F.pmod(place, F.lit(blocks)).alias("block"),
                        every(query_blocks).alias("query_block"))
    asks = (queries.select("*", F.lit(True).alias("asks"), every(blocks).alias("block"))
            .withColumn("query_block", F.pmod(place, F.lit(query_blocks))))

    def search(frame: pd.DataFrame) -> pd.DataFrame:
        asked, held = frame[frame["asks"]], frame[~frame["asks"]].sort_values("vec_id")
        found = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []})]
        if len(asked) and len(held):
            index, ids = CollisionIndex(unit_rows(held["embedding"])), held["vec_id"].to_numpy()
            for query_id, query in zip(asked["vec_id"], unit_rows(asked["embedding"])):
                places, scores = index.nearest(query, k)
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[places], "score": scores}))
        return pd.concat(found)

    found = (index.unionByName(asks).groupBy("dims", "block", "query_block")
             .applyInPandas(search, "query_id long, vec_id long, score double")
             .where("query_id != vec_id"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
