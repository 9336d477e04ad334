"""Connected groups of linked ids, by joins and aggregates, or within one block."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.inputs import saved


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For every id in ``links`` (columns a and b): id and component_id.

    component_id is the smallest id that links reach, itself included.  Each
    round hangs every id's larger neighbours, then its smaller ones, on its
    smallest neighbour, until nothing changes; the number of rounds grows with the logarithm of
    the longest path.  No round holds more links than the first, and minima are
    formed before the shuffle, so an id with very many links is no burden.  An
    empty table gives an empty result.
    """
    edges = saved(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        # larger neighbours move to the smallest one
        edges = (edges.select(F.col("b").alias("a"), F.col("a").alias("b")).join(smallest, "a")
                 .where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        # smaller neighbours, and the id itself, move to the smallest one
        smallest = edges.groupBy("a").agg(F.min("b").alias("least"))
        moved = edges.join(smallest, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = saved(moved.unionByName(smallest.select("a", F.col("least").alias("b"))).distinct(), "links")
    tops = edges.select(F.col("b").alias("id")).distinct().select("id", F.col("id").alias("component_id"))
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id")).unionByName(tops)


def group_roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest place that links a-b reach from every place."""
    roots = np.arange(size)
    while True:
        before = roots.copy()
        least = np.minimum(roots[a], roots[b])
        np.minimum.at(roots, a, least)
        np.minimum.at(roots, b, least)
        roots = roots[roots]
        if (roots == before).all():
            return roots
