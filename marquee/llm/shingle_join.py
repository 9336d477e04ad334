"""Similar documents by the Jaccard similarity of their word shingles.

Several global orders of all shingles exist, each by another hash.  Similar
sets mostly begin with the same shingle under any one order.  A candidate group
shares its first shingle under each of ``TOGETHER`` orders at once, and there are so many
such tests that a pair at the least similarity fails all of them with a
probability of at most ``MISSED``.  Whole sets then verify the candidates.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.inputs import join_found, saved, shuffle_width
from marquee.llm.links import group_roots, smallest_reachable
from marquee.llm.words import LOWER_CODES, U, hash_words, mix, prefix_hashes, range_hashes

SHINGLE = 3
LEAST_PERCENT = 90
TOGETHER, LEAST_GROUPS, MISSED = 4, 20, 6e-10
BLOCK = 500
COLUMNS = 4096
ROWS = 500


def shingle_sets(column: pa.Array, size: int = SHINGLE) -> Iterator[np.ndarray]:
    """Every row's distinct shingles, sorted; a text with fewer words has one for all of them."""
    hashes, _, _, counts = hash_words(column, LOWER_CODES)
    ends = np.cumsum(counts)
    for a, b in zip(ends - counts, ends):
        if a == b:
            yield np.zeros(0, dtype=U)
        else:
            begin = np.arange(max(1, b - a - size + 1))
            yield np.unique(range_hashes(prefix_hashes(hashes[a:b]), begin, np.minimum(begin + size, b - a)))


def group_count(percent: int) -> int:
    """How many groups of orders find a pair at this similarity, but for the odds of ``MISSED``."""
    alike = min(percent, LEAST_PERCENT) / 100
    return max(LEAST_GROUPS, ceil(log(MISSED) / log(1 - alike ** TOGETHER)))


def shingle_orders(groups: int) -> np.ndarray:
    return mix(np.arange(1, TOGETHER * groups + 1, dtype=U)) | U(1)


def first_shingles(shingles: np.ndarray, orders: np.ndarray) -> np.ndarray:
    """Keys of a set: for each group of orders, the first shingles under all of them."""
    least = np.full(len(orders), ~U(0))
    for at in range(0, len(shingles), 10_000):
        least = np.minimum(least, (shingles[at:at + 10_000, None] * orders).min(axis=0))
    keys = np.arange(len(orders) // TOGETHER, dtype=U)
    for column in least.reshape(-1, TOGETHER).T:
        keys = mix(keys ^ column)
    return keys


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles every two sets have in common.

    Only shingles that several sets have matter; a product of 0/1 matrices counts
    them, some thousands at a time.
    """
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, place, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    number = np.cumsum(times > 1) - 1
    several = times[place] > 1
    owner, number = owner[several], number[place[several]]
    order = np.argsort(number, kind="stable")
    owner, number = owner[order], number[order]
    both = np.zeros((len(sets), len(sets)))
    last = number[-1] + 1 if len(number) else 0
    for at in range(0, last, COLUMNS):
        a, b = np.searchsorted(number, [at, at + COLUMNS])
        has = np.zeros((len(sets), min(COLUMNS, last - at)), dtype=np.float32)
        has[owner[a:b], number[a:b] - at] = 1
        both += has @ has.T
    return both


def link_block(sets: list[np.ndarray], asks: np.ndarray, percent: int) -> np.ndarray:
    """The smallest place that links reach from every place of a block.

    Links are sought between the rows that ask and all rows.
    """
    both, sizes = shared_counts(sets), np.array([len(s) for s in sets])
    linked = 100 * both >= percent * (sizes[:, None] + sizes - both)
    a, b = np.nonzero(np.triu(linked & (asks[:, None] | asks), 1))
    return group_roots(len(sets), a, b)


def loose_pairs(links: DataFrame, block: int) -> DataFrame:
    """Pairs of blocks in which a split group's loose documents meet all of its others.

    ``links`` has pivot, doc_id and root; a document is loose if its root is not the
    pivot.  Loose and settled documents have blocks of their own of about ``block``
    rows.  Returns pivot, part (a pair with at least one loose block), doc_id and
    asks, which is true for loose documents.
    """
    others = links.where("doc_id != pivot").select("pivot", "doc_id", (F.col("root") != F.col("pivot")).alias("asks"))
    blocks = lambda asks: F.ceil(F.count_if(asks) / block).cast("long")
    cuts = (others.groupBy("pivot").agg(F.count("*").alias("n"), blocks(F.col("asks")).alias("loose"),
                                        blocks(~F.col("asks")).alias("settled"))
            .where((F.col("n") >= block) & (F.col("loose") > 0)).drop("n"))
    total, hashed = F.col("loose") + F.col("settled"), F.xxhash64("doc_id")
    own = F.when(F.col("asks"), F.pmod(hashed, "loose")).otherwise(
        F.col("loose") + F.pmod(hashed, F.greatest("settled", F.lit(1))))
    met = F.sequence(F.lit(0).cast("long"), F.when(F.col("asks"), total).otherwise(F.col("loose")) - 1)
    return (others.join(cuts, "pivot").withColumn("own", own).withColumn("met", F.explode(met))
            .select("pivot", (F.least("own", "met") * total + F.greatest("own", "met")).alias("part"),
                    "doc_id", "asks"))


def similar_documents(docs: DataFrame, percent: int = LEAST_PERCENT, size: int = SHINGLE,
                      block: int = BLOCK) -> DataFrame:
    """Groups of similar documents: doc_id, n_shingles and component_id.

    ``docs`` needs doc_id and text; other columns are ignored.  Two documents link
    when 100 * shared >= percent * all of their distinct shingles; component_id is
    the smallest doc_id that links reach.  Only A-Z is lower-cased.  Texts
    without words have no shingles and link with nothing.  Documents with equal sets stand in for
    each other.  A candidate group larger than ``block`` is split; its first document goes
    to every part.  Documents that do not connect to it there are cut into blocks, and each
    block meets every other block and part in a task of its own.
    """
    docs = docs.select("doc_id", "text")
    orders = shingle_orders(group_count(percent))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                sets = list(shingle_sets(part.column(1), size))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column(0), "n_shingles": [len(s) for s in sets],
                    "set_key": [mix(s).sum().astype(np.int64) for s in sets],
                    "keys": [first_shingles(s, orders).astype(np.int64) if len(s) else None for s in sets]})

    sketches = saved(docs.mapInArrow(
        sketch, "doc_id long, n_shingles long, set_key long, keys array<long>"), "sketches")
    some = sketches.where("n_shingles > 0")
    equal = some.groupBy("n_shingles", "set_key").agg(F.min("doc_id").alias("first_id"))
    copies = some.join(equal, ["n_shingles", "set_key"]).select("doc_id", "first_id", "keys")
    keyed = copies.where("doc_id = first_id").select("doc_id", F.explode("keys").alias("key"))
    groups = keyed.groupBy("key").agg(F.min("doc_id").alias("pivot"), F.max("doc_id").alias("last"))
    members = (keyed.join(groups.where("pivot < last"), "key").select("pivot", "doc_id").distinct())
    sizes = members.groupBy("pivot").agg(F.ceil(F.count("*") / block).cast("int").alias("parts"))
    members = saved(members.join(sizes, "pivot"), "members")

    def candidate_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                sets = [s.tobytes() for s in shingle_sets(part.column(1), size)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sets, pa.binary())],
                                                 names=["doc_id", "shingles"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (pivot, _), rows in _groups(batches):
            ids = [row[2] for row in rows]
            roots = link_block([np.frombuffer(row[4], dtype=U) for row in rows],
                               np.array([row[3] for row in rows]), percent)
            yield pa.RecordBatch.from_pydict({"pivot": pa.array([pivot] * len(ids), pa.int64()), "doc_id": ids,
                                              "root": [ids[r] for r in roots]})

    # texts are shuffled once, at any size, so that a run's cost grows in step with its input
    wanted = members.select("doc_id").distinct()
    sets = saved(docs.join(wanted.hint("merge"), "doc_id", "left_semi").select("doc_id", "text")
                 .mapInArrow(candidate_sets, "doc_id long, shingles binary"), "candidate-sets")

    def compare(places: DataFrame) -> DataFrame:
        """Links within each part of each candidate group."""
        return (sets.join(places.hint("merge"), "doc_id").select("pivot", "part", "doc_id", "asks", "shingles")
                .repartition(shuffle_width(docs.sparkSession), "pivot", "part")
                .sortWithinPartitions("pivot", "part", "doc_id")
                .mapInArrow(link, "pivot long, doc_id long, root long"))

    own = F.when(F.col("doc_id") == F.col("pivot"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(
        F.array(F.pmod(F.xxhash64("doc_id"), "parts").cast("int")))
    placed = members.select("pivot", "doc_id", F.explode(own).alias("part"), "parts")
    links = saved(compare(placed.select("pivot", "part", "doc_id", F.lit(True).alias("asks"))), "similar")
    loose = loose_pairs(links, block)
    found = links if loose.isEmpty() else links.unionByName(compare(loose))
    joined = (found.select(F.col("doc_id").alias("a"), F.col("root").alias("b"))
              .unionByName(copies.select(F.col("doc_id").alias("a"), F.col("first_id").alias("b"))))
    components = smallest_reachable(joined).withColumnRenamed("id", "doc_id")
    return (sketches.select("doc_id", "n_shingles").join(components, "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[int, int], list[tuple]]]:
    """Rows of sorted batches, gathered by their first two columns."""
    key, rows = None, []
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            if row[:2] != key:
                if rows:
                    yield key, rows
                key, rows = row[:2], []
            rows.append(row)
    if rows:
        yield key, rows


def one_of_each_group(docs: DataFrame, percent: int = LEAST_PERCENT, size: int = SHINGLE) -> DataFrame:
    """The documents without those that links connect to one with a smaller doc_id.

    Rows that repeat a doc_id stay or leave together.
    """
    others = similar_documents(docs, percent, size).where("doc_id != component_id").select("doc_id")
    return join_found(docs, others, "left_anti").select("doc.*")
