"""Near-duplicate embeddings, found with a forest of random-projection trees.

Each tree splits space again and again across random directions.  Vectors close
to a split go to both sides.  How close follows from how far apart linked vectors
can be, so near pairs seldom part however dense a group is, and many different
trees make it rarer still.  A node that a split would hardly thin out, such as one
tight group, stays whole.  Vectors are compared only within leaves.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.inputs import saved, shuffle_width
from marquee.llm.links import group_roots, smallest_reachable
from marquee.llm.vectors import comparable, unit_rows

TREES = 8
# width of the overlap at a split, in standard deviations of the farthest linked pair's projected distance
OVERLAP = 1.5
CUTS = np.linspace(0.2, 0.8, 13)
# a split must leave at most this share of a node's pairs to compare
WORTH = 0.9
LEAF = 2_000
BLOCK = 2_000
PAIRS = 200_000
SAMPLE = 20_000
LEAST_COSINE = 0.93


class Tree:
    """Random splits of unit vectors, placed by a sample.

    The nodes of a level are numbered from the left; node i splits into 2i and
    2i + 1, or moves to 2i as a whole.  ``gap`` is the largest distance of vectors
    that should meet; on a random axis it shrinks by the root of the dimensions.
    """

    def __init__(self, sample: np.ndarray, depth: int, seed: int, gap: float):
        draw = np.random.default_rng(seed)
        axes = draw.standard_normal((depth, sample.shape[1]))
        self.axes = axes / np.linalg.norm(axes, axis=1, keepdims=True)
        reach = OVERLAP / 2 * gap / np.sqrt(sample.shape[1])
        self.limits: list[np.ndarray] = []
        rows, nodes = np.arange(len(sample)), np.zeros(len(sample), dtype=np.int64)
        for level, axis in enumerate(self.axes):
            values = sample[rows] @ axis
            order = np.lexsort((values, nodes))
            cuts = np.searchsorted(nodes[order], np.arange((1 << level) + 1))
            limits = np.full((1 << level, 2), np.inf)
            for node, (a, b) in enumerate(pairwise(cuts)):
                if b > a:
                    limits[node] = self._limits(values[order[a:b]], reach)
            self.limits.append(limits)
            rows, nodes = self._step(rows, nodes, values, limits)

    @property
    def splits(self) -> bool:
        return any(np.isfinite(limits).any() for limits in self.limits)

    @staticmethod
    def _limits(values: np.ndarray, reach: float) -> tuple[float, float]:
        """Where the right side begins and the left side ends, for sorted values.

        The cut is the one that leaves the fewest pairs, which passes beside dense
        groups; infinite limits keep everything on the left.
        """
        cuts = np.quantile(values, CUTS)
        left = np.searchsorted(values, cuts + reach, "right") / len(values)
        right = 1 - np.searchsorted(values, cuts - reach, "left") / len(values)
        pairs = left ** 2 + right ** 2
        best = pairs.argmin()
        return (cuts[best] - reach, cuts[best] + reach) if pairs[best] <= WORTH else (np.inf, np.inf)

    @staticmethod
    def _step(rows, nodes, values, limits):
        left, right = values <= limits[nodes, 1], values >= limits[nodes, 0]
        return (np.concatenate([rows[left], rows[right]]),
                np.concatenate([2 * nodes[left], 2 * nodes[right] + 1]))

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows and the leaves they fall into; a row can appear several times."""
        rows, nodes = np.arange(len(vectors)), np.zeros(len(vectors), dtype=np.int64)
        for axis, limits in zip(self.axes, self.limits):
            rows, nodes = self._step(rows, nodes, (vectors @ axis)[rows], limits)
        return rows, nodes


def leaf_bits(forest: list[Tree], vectors: np.ndarray, upto: int) -> np.ndarray:
    """Packed bits for each vector: which of the forest's first ``upto`` leaves it is in."""
    width = 1 << len(forest[0].axes)
    table = np.zeros((len(vectors), len(forest) * width), dtype=bool)
    for number, tree in enumerate(forest):
        rows, leaves = tree.leaves(vectors)
        table[rows, number * width + leaves] = True
    return np.packbits(table[:, :upto], axis=1)


def compare_block(frame: pd.DataFrame, forest: list[Tree], least: float) -> pd.DataFrame:
    """Links within one leaf or between two of its blocks.

    Returns for every linked vector its number of links to others and their copies,
    counting a pair only in the first leaf that holds both, and the smallest vec_id of
    its local group.
    """
    frame = frame.sort_values("vec_id")
    units = unit_rows(frame["embedding"])
    own, first, second = (frame[c].to_numpy() for c in ("own", "first", "second"))
    left, right = np.flatnonzero(own == first[0]), np.flatnonzero(own == second[0])
    a, b = np.nonzero(units[left] @ units[right].T >= least)
    a, b = left[a], right[b]
    if first[0] == second[0]:
        a, b = a[a < b], b[a < b]
    width = 1 << len(forest[0].axes)
    earlier = leaf_bits(forest, units, int(frame["tree"].iloc[0]) * width + int(frame["leaf"].iloc[0]))
    copies, counts = frame["copies"].to_numpy(dtype=float), np.zeros(len(frame))
    for at in range(0, len(a), PAIRS):
        some_a, some_b = a[at:at + PAIRS], b[at:at + PAIRS]
        new = ~(earlier[some_a] & earlier[some_b]).any(axis=1)
        some_a, some_b = some_a[new], some_b[new]
        counts += np.bincount(some_a, copies[some_b], len(frame)) + np.bincount(some_b, copies[some_a], len(frame))
    ids, linked = frame["vec_id"].to_numpy(), np.union1d(a, b)
    return pd.DataFrame({"vec_id": ids[linked], "n_links": counts[linked].astype(np.int64),
                         "root": ids[group_roots(len(frame), a, b)[linked]]})


def near_vectors(vectors: DataFrame, least: float = LEAST_COSINE, trees: int = TREES,
                 leaf: int = LEAF, sample: int = SAMPLE, block: int = BLOCK) -> DataFrame:
    """Near-duplicate groups: vec_id, n_links, component_id and kept for every row.

    ``vectors`` needs vec_id, embedding and label.  Two vectors link when their
    labels are equal and not null and their cosine in double precision is at
    least ``least``.  The trees are fitted on at most ``sample`` vectors; all
    vectors are sorted into them.  What one leaf holds of a label is compared
    in blocks of about ``block`` rows, each pair of blocks in a task of its own, so a leaf
    of any size is compared in full.  Of equal vectors with equal labels only the first is
    compared, with the number of its copies; the others take over its result.

    Vectors without a direction, and those with a null label, keep their row and
    link with nothing.  Rows that repeat a vec_id are one vector.  An empty table
    gives an empty result.
    """
    spark = vectors.sparkSession
    copy_key = ["dims", "label", "hash_a", "hash_b"]
    every = saved(comparable(vectors.select("vec_id", "embedding", "label")).where("label is not null")
                  .dropDuplicates(["vec_id"])
                  .select("*", F.xxhash64("embedding").alias("hash_a"), F.hash("embedding").alias("hash_b")), "vectors")
    rows = saved(every.groupBy(*copy_key).agg(F.min(F.struct("vec_id", "embedding")).alias("first"),
                                              F.count("*").alias("copies"))
                 .select("first.*", *copy_key, "copies"), "different-vectors")
    n_rows = rows.count()
    gap = float(np.sqrt(max(0.0, 2 - 2 * least)))
    fitted = rows.orderBy(F.xxhash64("vec_id")).limit(sample).select("embedding", "dims").toPandas()
    depth = max(0, int(np.ceil(np.log2(max(n_rows, 1) / leaf))))
    depth = min(depth, int(np.log2(len(fitted) // 50 + 1)))
    forests = {int(dims): [Tree(unit_rows(group["embedding"]), depth, seed, gap) for seed in range(trees)]
               for dims, group in fitted.groupby("dims")}
    # a tree without any split compares all pairs by itself
    forests = {dims: next(([tree] for tree in forest if not tree.splits), forest) for dims, forest in forests.items()}
    known = spark.sparkContext.broadcast(forests)

    def forest(dims: int) -> list[Tree]:
        # a length that the sample missed is rare: its vectors share one leaf
        return known.value.get(dims) or [Tree(np.zeros((1, dims)), 0, 0, gap)]

    def place(frames):
        for frame in frames:
            for dims, group in frame.groupby("dims"):
                units = unit_rows(group["embedding"])
                for number, tree in enumerate(forest(dims)):
                    places, leaves = tree.leaves(units)
                    yield group.iloc[places].assign(tree=number, leaf=leaves)

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        return compare_block(frame, forest(int(frame["dims"].iloc[0])), least)

    keys = ["dims", "label", "tree", "leaf"]
    compared = rows.select("vec_id", "embedding", "dims", "label", "copies")
    placed = compared.mapInPandas(place, f"{compared._jdf.schema().toDDL()}, tree int, leaf long")
    sizes = placed.groupBy(*keys).agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    blocked = (placed.join(sizes, keys)
               .withColumn("own", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
               .withColumn("other", other)
               .withColumn("first", F.least("own", "other")).withColumn("second", F.greatest("own", "other")))
    # a fixed number of partitions, since small leaves still cost time to compare
    found = saved(blocked.drop("other", "blocks")
                  .repartition(shuffle_width(spark), *keys, "first", "second").groupBy(*keys, "first", "second")
                  .applyInPandas(compare, "vec_id long, n_links long, root long"), "near-vectors")
    groups = smallest_reachable(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    firsts = (rows.select("vec_id", *copy_key, "copies").join(counts, "vec_id", "left")
              .join(groups.withColumnRenamed("id", "vec_id"), "vec_id", "left")
              .select(*copy_key, (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component_id", "vec_id").alias("component_id")))
    results = every.select("vec_id", *copy_key).join(firsts, copy_key).select("vec_id", "n_links", "component_id")
    component = F.coalesce("component_id", "vec_id")
    return (vectors.select("vec_id").join(results, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    component.alias("component_id"), (F.col("vec_id") == component).alias("kept")))
