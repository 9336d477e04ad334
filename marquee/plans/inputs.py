"""Building blocks shared by the jobs: facts, the page batch, totals, the dimension."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import dedup, ranking, rollup
from marquee.schemas import AREA_PERIOD, FACT_COLUMNS, FACT_KEY
from marquee.sources import detail_pages as detail_src
from marquee.sources import tables
from marquee.sources.weekly_pages import PageBatch

SAMPLE_K = 30


def deduplicated_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored fact history with replays and repeats removed (one row per week and title)."""
    return dedup.drop_replayed_weeks(tables.weekly_facts(spark, folder))


def page_batch(spark: SparkSession, folder: str, limit: int | None = None) -> PageBatch:
    return PageBatch(tables.weekly_pages(spark, folder), limit)


def new_fact_rows(batch_rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Typed page rows not yet stored: one per fact key, smallest (request date, position).

    Rows of the chosen pages are unique per (area, date, position), so the
    ordering is total.  The stored side is projected to the key before the
    anti-join; the period columns in the key let a partitioned fact table
    prune partitions.
    """
    best = dedup.first_per_key(batch_rows, FACT_KEY, [("request_date", True), ("pos", True)])
    known = stored.select(*[F.col(name).alias(f"_{name}") for name in FACT_KEY])
    # null-safe, since the week is null where its range cannot be read
    same = reduce(and_, [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in FACT_KEY])
    return best.join(known, same, "left_anti").select(*FACT_COLUMNS)


def totals_from(stored: DataFrame, page_rows: DataFrame, key: str = "title") -> DataFrame:
    """Period totals over stored facts plus page rows, one shuffle for de-dup and rollup."""
    combined = dedup.gathered(dedup.combined_fact_rows(stored, page_rows), [*AREA_PERIOD, key])
    return rollup.rollup_totals(dedup.dedup_combined(combined, key), key)


def period_totals(spark: SparkSession, folder: str, key: str = "title") -> DataFrame:
    """Per-area quarterly totals from the stored facts plus the usable page batch."""
    return totals_from(tables.weekly_facts(spark, folder), page_batch(spark, folder).rows, key)


def movie_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return detail_src.movie_dimension(tables.detail_pages(spark, folder))


def top_sample(totals: DataFrame, k: int = SAMPLE_K) -> DataFrame:
    """The ``k`` titles with the largest audience per area and quarter."""
    return ranking.top_per_period(totals, k).select(
        "area_code", "year", "quarter", "rank", "title", "sales", "screens")
