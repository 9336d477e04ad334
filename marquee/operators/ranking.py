"""Rankings: numbered rows per period, top-k per period and over everything.

Ties never share a rank: rows are ordered by audience (descending), then
title by code points, then release date with nulls last, plus any further
tie-breaks a report names.  ``row_number`` followed by ``rank <= k`` lets
Spark insert a partial per-group limit before the shuffle, so each map task
sends at most ``k`` rows per period however large a period is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions import thousands
from marquee.schemas import AREA_PERIOD

def base_order() -> list[Column]:
    """Audience descending, title by code points, release date with nulls last."""
    return [F.col("audience").desc(), F.col("title").asc(), F.col("open_date").asc_nulls_last()]


def rank_order(*extra: str) -> list[Column]:
    return base_order() + [F.col(c).asc() for c in extra]


def rank_rows(df: DataFrame, by: Sequence[str] = AREA_PERIOD,
              order: Sequence[Column] | None = None) -> DataFrame:
    """Add ``rank``: 1, 2, 3 ... within each ``by`` group, no gaps, no shared ranks."""
    w = Window.partitionBy(*by).orderBy(*(order or base_order()))
    return df.withColumn("rank", F.row_number().over(w))


def number_rows(df: DataFrame, by: Sequence[str] = AREA_PERIOD,
                order: Sequence[Column] | None = None, slices: int | None = None) -> DataFrame:
    """Add ``rank`` 1, 2, 3 ... within each ``by`` group, spreading large groups over many tasks.

    A window numbers each group inside one task, so a group holding a large
    share of the rows would be sorted and numbered by a single task.  Here
    rows are range-partitioned on (group, order) instead: a large group falls
    into many consecutive slices, each task numbers its slice, and the slice
    sizes (one row per slice and group) give each slice its starting offset.

    The slice of every row is checkpointed to ``spark.checkpoint.dir`` before
    it is used twice, so the numbering and the slice sizes read the same
    assignment even when tasks are retried or an executor is lost.
    """
    order = list(order or base_order())
    spark = df.sparkSession
    n = int(slices or spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *[F.col(c).asc_nulls_first() for c in by], *order)
              .withColumn("_slice", F.spark_partition_id())
              .checkpoint())
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_slice", *by).orderBy(*order)))
    before = (Window.partitionBy(*by).orderBy("_slice")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = (ranged.groupBy("_slice", *by).agg(F.count(F.lit(1)).alias("_size"))
               .select("_slice", *[F.col(c).alias(f"_by_{c}") for c in by],
                       F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset")))
    cond = [F.col("_slice") == F.col("_off_slice")] + [
        F.col(c).eqNullSafe(F.col(f"_by_{c}")) for c in by]
    offsets = offsets.withColumnRenamed("_slice", "_off_slice")
    numbered = local.join(offsets, cond, "inner")
    return (numbered.withColumn("rank", (F.col("_offset") + F.col("_local")).cast("int"))
            .drop("_slice", "_off_slice", "_local", "_offset", *[f"_by_{c}" for c in by]))


def top_per_period(df: DataFrame, k: int | None = 10, by: Sequence[str] = AREA_PERIOD,
                   order: Sequence[Column] | None = None) -> DataFrame:
    """The first ``k`` ranked rows of each group; groups with fewer rows keep them all."""
    ranked = rank_rows(df, by, order)
    return ranked if k is None else ranked.filter(F.col("rank") <= F.lit(int(k)))


def top_overall(df: DataFrame, k: int = 10, order: Sequence[Column] | None = None) -> DataFrame:
    """The first ``k`` rows of the whole frame, numbered 1..k after the cut.

    ``orderBy`` + ``limit`` plans as a take-ordered: each task keeps its own
    top ``k`` and only those reach the final merge.
    """
    order = list(order or base_order())
    cut = df.orderBy(*order).limit(int(k))
    return cut.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def with_audience_text(df: DataFrame) -> DataFrame:
    return df.withColumn("audience_text", thousands("audience"))


def quarter_ranking(totals: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` titles by audience per area and quarter, with display text."""
    return (with_audience_text(top_per_period(totals, k))
            .select("area_code", "year", "quarter", "rank", "title", "open_date",
                    "audience", "audience_text"))


def quarter_ranking_by_code(totals_by_code: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` films per area and quarter over totals keyed by movie code."""
    return (with_audience_text(top_per_period(totals_by_code, k, order=rank_order("movie_code")))
            .select("area_code", "year", "quarter", "rank", "movie_code", "title",
                    "open_date", "audience", "audience_text"))


def combined_ranking(totals: DataFrame, year: int, quarters: Sequence[int] = (1, 2, 3),
                     k: int = 10) -> DataFrame:
    """Top ``k`` per area over several quarters, stacking quarter rows without adding.

    Identical (title, release date, audience) triples collapse, so a film in
    two quarters competes as two rows unless both match.
    """
    rows = (totals.filter((F.col("year") == year) & F.col("quarter").isin(list(quarters)))
            .select("area_code", "title", "open_date", "audience").distinct())
    return (with_audience_text(top_per_period(rows, k, by=["area_code"]))
            .select("area_code", "rank", "title", "open_date", "audience", "audience_text"))


def combined_ranking_summed(totals: DataFrame, year: int,
                            quarters: Sequence[int] = (1, 2, 3), k: int = 10) -> DataFrame:
    """Top ``k`` titles per area by audience summed over several quarters.

    The release date is that of the title's row with the earliest first week
    (ties: earlier quarter).
    """
    rows = (totals.filter((F.col("year") == year) & F.col("quarter").isin(list(quarters)))
            .groupBy("area_code", "title")
            .agg(F.sum("audience").alias("audience"),
                 F.min_by("open_date", F.struct("first_week", "quarter")).alias("open_date")))
    return (with_audience_text(top_per_period(rows, k, by=["area_code"]))
            .select("area_code", "rank", "title", "open_date", "audience", "audience_text"))
