"""Mixing sources to target weights along a time-varying curriculum.

Every source has a weight schedule over training time 0..1 that runs linearly
from ``opening`` to ``closing`` times its mean weight.  The integral of the
schedule is the share of the source's words that training has asked for by a
given time; inverting it turns a document's place in its source's running word
count into a training position, and a range sort by position gives the
training order.

Only DataFrame functions are used.  Running word counts are summed in slices
of a source first, so a source that holds most of the rows is spread over many
tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.inputs import join_found, saved

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
REPEATS = 2
SLICES = 4096


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   share: float = SHARE, repeats: int = REPEATS) -> DataFrame:
    """One row per source: ``source``, ``source_size`` and ``target`` words.

    Sources in code point order, null last, take the weights in turn and share
    ``share`` times all words by weight.  No target exceeds ``repeats`` times
    its source's size; what a full source cannot take is shared again by weight
    among the others.  That is the level L at which the sum of
    min(limit, weight * L) meets the demand: with sources ordered by
    limit / weight the full ones come first, so running sums find L directly.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    fill = Window.orderBy("full_at", "place")
    everything = Window.partitionBy(F.lit(0))
    place = (F.col("place") - 1) % len(weights) + 1
    rows = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("place", F.row_number().over(order))
            .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place.cast("int")))
            .withColumn("limit", F.col("source_size") * F.lit(float(repeats)))
            .withColumn("full_at", F.col("limit") / F.col("weight")))
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    after = fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    spare = (F.sum("source_size").over(everything) * F.lit(share)
             - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
    rows = rows.withColumn("level", spare / F.sum("weight").over(after))
    # the first source that its level does not fill fixes the level of all later ones
    level = F.min(F.when(F.col("level") <= F.col("full_at"),
                         F.struct("full_at", "place", "level"))).over(everything)["level"]
    target = F.least(F.col("limit"), F.col("weight") * F.coalesce(level, F.lit(float("inf"))))
    return rows.select("source", "source_size", target.alias("target"))


def demand_time(share: Column, opening: Column, closing: Column) -> Column:
    """The time by which a schedule has asked for ``share`` of its words.

    The schedule o + (c - o) t, with o + c = 2, has the integral
    o t + (c - o) t^2 / 2; the form below inverts it without cancellation.
    """
    slope = closing - opening
    root = F.sqrt(F.greatest(F.lit(0.0), opening * opening + slope * share * 2))
    return F.least(F.lit(1.0), F.coalesce(F.try_divide(share * 2, opening + root), F.lit(0.0)))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                repeats: int = REPEATS, opening: tuple[float, ...] = (1.5, 1.0, 0.5)) -> DataFrame:
    """Training positions and word quotas of all documents, in training order.

    ``docs`` needs doc_id, source and text; other columns are ignored.  Returns
    doc_id, source, size, source_size, target, taken, copies and positions.
    ``taken`` counts words with repeats; a source's sum meets its target within
    one word, because the document at the edge gives an excerpt.  ``copies``
    rounds that to whole documents.  ``positions`` (0 to 1) are
    the times of the document's uses; the n-th source opens at ``opening[n]``
    times its mean weight and closes at 2 minus that.

    Null and empty texts have size 0, take nothing and keep their row; a null
    source is a source of its own; repeated rows count as separate documents.
    An empty table gives an empty result.  Reruns agree, since order comes from
    a hash of doc_id.
    """
    sizes = saved(docs.select(
        "doc_id", "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    ), "sizes")
    order = F.xxhash64("doc_id")
    rows = sizes.withColumns({"order": order, "slice": F.shiftright(order, 52)})
    targets = source_targets(sizes, weights, share, repeats)
    by_source = Window.orderBy(F.col("source").asc_nulls_last())
    early = F.element_at(F.array(*map(F.lit, opening)),
                         ((F.row_number().over(by_source) - 1) % len(opening) + 1).cast("int"))
    targets = targets.withColumn("early", early)
    slices = (rows.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
              .withColumn("before", F.sum("slice_size").over(
                  Window.partitionBy("source").orderBy("slice")) - F.col("slice_size")))
    slices = (slices.alias("s").join(targets.alias("t"), F.expr("s.source <=> t.source"))
              .select("s.source", "slice", "before", "source_size", "target", "early"))
    inside = (Window.partitionBy("source", "slice").orderBy("order", "doc_id")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = (rows.withColumn("upto", F.sum("size").over(inside)).alias("r")
              .join(slices.alias("s"), F.expr("r.source <=> s.source and r.slice = s.slice"))
              .select("r.doc_id", "r.source", "r.size", "s.source_size", "s.target", "s.early",
                      (F.col("s.before") + F.col("r.upto") - F.col("r.size")).alias("start")))
    whole = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    edge = F.round(F.col("target")).cast("long") - whole * F.col("source_size")
    extra = F.greatest(F.lit(0), F.least(F.col("size"), edge - F.col("start")))
    taken = (whole * F.col("size") + extra).cast("long")
    copies = F.coalesce(F.round(F.try_divide(taken, "size")), F.lit(0)).cast("int")

    def used_at(copy: Column) -> Column:
        share_before = F.try_divide(F.col("start") + copy * F.col("source_size"), "target")
        return demand_time(F.least(F.lit(1.0), F.coalesce(share_before, F.lit(0.0))),
                           F.col("early"), 2 - F.col("early"))

    uses = F.sequence(F.lit(0), F.greatest(F.lit(0), copies - 1))
    return (placed.select(
        "doc_id", "source", "size", "source_size", "target", taken.alias("taken"),
        copies.alias("copies"), F.transform(uses, used_at).alias("positions"))
        .orderBy(F.col("positions")[0], "doc_id"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents that the mix takes, as often as it takes them, in training order.

    Keeps the columns of ``docs``; documents with no words leave.  Rows that repeat a
    doc_id are used as often as all of them together; one of them stands for the others.
    """
    uses = mix_sources(docs).where("copies > 0").select("doc_id", F.explode("positions").alias("position"))
    return (join_found(docs.dropDuplicates(["doc_id"]), uses)
            .orderBy("position", "doc_id").select("doc.*"))
