"""Per-title quarterly rollups of fact rows, legacy totals and their merge.

Sums are exact 64-bit sums.  Values taken from the first or last week use
``min_by`` / ``max_by`` on the week, which are ordinary aggregates: Spark
computes them partially on each map task and merges after the shuffle, and
the answer does not depend on the order rows arrive in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions import range_start
from marquee.operators.dedup import first_per_key
from marquee.schemas import AREA_PERIOD, AREA_PERIOD_TITLE, FACT_KEY, TOTALS_COLUMNS


def _key(key: str) -> list[str]:
    return AREA_PERIOD + [key]


def period_sums(facts: DataFrame, key: str = "title") -> DataFrame:
    """Audience, sales and screens summed per (area, year, quarter, ``key``), with weeks."""
    return (facts.groupBy(*_key(key))
            .agg(F.sum("audience").alias("audience"), F.sum("sales").alias("sales"),
                 F.sum("screens").alias("screens"), F.count(F.lit(1)).alias("weeks")))


def period_latest(facts: DataFrame, key: str = "title") -> DataFrame:
    """Cumulative audience and week range of the latest week, nulls included."""
    return (facts.groupBy(*_key(key))
            .agg(F.max_by(F.struct("audience_cum", "show_range"), "week_start").alias("_l"),
                 F.max("week_start").alias("last_week"))
            .select(*_key(key), "_l.audience_cum", "_l.show_range", "last_week"))


def period_first(facts: DataFrame, key: str = "title") -> DataFrame:
    """Release date and code of the earliest week, with that week."""
    other = "movie_code" if key == "title" else "title"
    return (facts.groupBy(*_key(key))
            .agg(F.min_by(F.struct(other, "open_date"), "week_start").alias("_f"),
                 F.min("week_start").alias("first_week"))
            .select(*_key(key), f"_f.{other}", "_f.open_date", "first_week"))


def rollup_totals(facts: DataFrame, key: str = "title") -> DataFrame:
    """The period totals of de-duplicated fact rows in one aggregate.

    One row per (area, year, quarter, ``key``): sums, the latest week's
    cumulative audience and week range, the earliest week's code (or title)
    and release date, and the first and last weeks.
    """
    other = "movie_code" if key == "title" else "title"
    agg = (facts.groupBy(*_key(key))
           .agg(F.sum("audience").alias("audience"), F.sum("sales").alias("sales"),
                F.sum("screens").alias("screens"),
                F.max_by(F.struct("audience_cum", "show_range"), "week_start").alias("_l"),
                F.min_by(F.struct(other, "open_date"), "week_start").alias("_f"),
                F.min("week_start").alias("first_week"),
                F.max("week_start").alias("last_week")))
    flat = agg.select(*_key(key), f"_f.{other}", "_f.open_date", "audience", "_l.audience_cum",
                      "sales", "screens", "_l.show_range", "first_week", "last_week")
    if key == "title":
        return flat.select(*TOTALS_COLUMNS)
    return flat.select("area_code", "year", "quarter", "movie_code", "title", "open_date",
                       "audience", "audience_cum", "sales", "screens", "show_range",
                       "first_week", "last_week")


def legacy_clean(totals: DataFrame) -> DataFrame:
    """Stored legacy totals collapsed to one row per (area, year, quarter, title).

    Exact repeats count once.  Remaining rows of a key add their sums; the
    cumulative audience and week range come from the latest week range (ties:
    larger cumulative audience); code and release date from the smallest code
    (ties: earlier release date, null last).  ``n_source`` counts the distinct
    rows combined.  The distinct is an aggregate combined map-side, so copies
    of a row collapse on each task before any shuffle.
    """
    distinct = totals.distinct()
    return (distinct.groupBy(*AREA_PERIOD_TITLE)
            .agg(F.sum("audience").alias("audience"), F.sum("sales").alias("sales"),
                 F.sum("screens").alias("screens"),
                 F.max_by(F.struct("audience_cum", "show_range"),
                          F.struct("show_range", "audience_cum")).alias("_l"),
                 F.min_by(F.struct("movie_code", "open_date"),
                          F.struct("movie_code", F.col("open_date").isNull(), "open_date"))
                 .alias("_f"),
                 F.count(F.lit(1)).alias("n_source"))
            .select(*AREA_PERIOD_TITLE, "_f.movie_code", "_f.open_date", "audience",
                    "_l.audience_cum", "sales", "screens", "_l.show_range", "n_source"))


def legacy_as_totals(totals: DataFrame) -> DataFrame:
    """Cleaned legacy rows in period-totals shape: no first week, last week from the range."""
    return (legacy_clean(totals)
            .withColumn("first_week", F.lit(None).cast("date"))
            .withColumn("last_week", range_start("show_range"))
            .select(*TOTALS_COLUMNS))


def merge_totals(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a batch rollup into existing totals, both in period-totals shape.

    Expressed as one aggregate over the union rather than a full outer join:
    keys on one side pass through unchanged; keys on both add their sums,
    take the cumulative audience, week range and last week from the batch and
    the code, release date and first week from the existing row.  Each side
    must hold one row per key.
    """
    tagged = (existing.select(*TOTALS_COLUMNS, F.lit(0).alias("_side"))
              .unionByName(batch.select(*TOTALS_COLUMNS, F.lit(1).alias("_side"))))
    return (tagged.groupBy(*AREA_PERIOD_TITLE)
            .agg(F.sum("audience").alias("audience"), F.sum("sales").alias("sales"),
                 F.sum("screens").alias("screens"),
                 F.max_by(F.struct("audience_cum", "show_range", "last_week"), "_side")
                 .alias("_l"),
                 F.min_by(F.struct("movie_code", "open_date", "first_week"), "_side")
                 .alias("_f"))
            .select(*AREA_PERIOD_TITLE, "_f.movie_code", "_f.open_date", "audience",
                    "_l.audience_cum", "sales", "screens", "_l.show_range",
                    "_f.first_week", "_l.last_week"))


def weeks_to_add(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Typed week rows that stored totals do not count yet, one per title and week.

    A week counts as stored when it is not later than the start of its title's
    ``show_range``.  Rows without a readable week are left out.
    """
    weeks = first_per_key(rows.where("week_start is not null"), FACT_KEY, [("request_date", False), ("pos", False)])
    through = stored.select(*AREA_PERIOD_TITLE, range_start("show_range").alias("_through"))
    return (weeks.join(through, AREA_PERIOD_TITLE, "left")
            .where("_through is null or week_start > _through").drop("_through"))


def add_weeks(stored: DataFrame, weeks: DataFrame) -> DataFrame:
    """Stored totals plus new weeks: one row per title of either, with ``weeks_added``.

    Sums add up.  Lifetime audience and week range come from the latest new
    week, code and release date from the stored row, or the earliest week of a new
    title.  ``stored`` holds one row per title; its ``rank_before`` is carried along.
    """
    columns = [*AREA_PERIOD_TITLE, "movie_code", "open_date", "audience", "audience_cum", "sales", "screens",
               "show_range"]
    long_ago = F.lit("0001-01-01").cast("date")
    rows = (stored.select(*columns, "rank_before", long_ago.alias("week"), F.lit(0).alias("new"))
            .unionByName(weeks.select(*columns, F.lit(None).cast("int").alias("rank_before"),
                                      F.col("week_start").alias("week"), F.lit(1).alias("new"))))
    return (rows.groupBy(*AREA_PERIOD_TITLE)
            .agg(F.min_by(F.struct("movie_code", "open_date"), F.struct("new", "week")).alias("_first"),
                 F.max_by(F.struct("audience_cum", "show_range"), F.struct("new", "week")).alias("_last"),
                 *[F.sum(name).alias(name) for name in ("audience", "sales", "screens")],
                 F.sum("new").alias("weeks_added"), F.max("rank_before").alias("rank_before"))
            .select(*AREA_PERIOD_TITLE, "_first.*", "audience", "_last.audience_cum", "sales", "screens",
                    "_last.show_range", "weeks_added", "rank_before"))
