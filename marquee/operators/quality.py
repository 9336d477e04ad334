"""Data-quality reports over facts, totals and raw pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.schemas import AREA_PERIOD_TITLE


def title_collisions(facts: DataFrame) -> DataFrame:
    """Titles carrying two or more movie codes within one area and quarter.

    A group holds the rows of one title in one area and quarter, so the code
    set gathered per group is bounded by the weeks of a quarter.
    """
    return (facts.groupBy(*AREA_PERIOD_TITLE)
            .agg(F.array_sort(F.collect_set("movie_code")).alias("codes"),
                 F.count(F.lit(1)).alias("rows"))
            .withColumn("n_codes", F.size("codes").cast("bigint"))
            .filter(F.col("n_codes") >= 2)
            .select(*AREA_PERIOD_TITLE, "n_codes", "codes", "rows"))


def audience_cum_drops(facts: DataFrame) -> DataFrame:
    """Weeks whose lifetime audience is below the previous week's for the same film.

    Rows collapse to one per (area, code, week) carrying the greatest figure;
    a window per (area, code) then compares each week with the previous one
    present.  A window group holds one film's weeks in one area, bounded by
    the calendar rather than by the data volume.
    """
    weekly = (facts.filter(F.col("audience_cum").isNotNull())
              .groupBy("area_code", "movie_code", "week_start")
              .agg(F.max("audience_cum").alias("audience_cum")))
    w = Window.partitionBy("area_code", "movie_code").orderBy("week_start")
    return (weekly.withColumn("prev_cum", F.lag("audience_cum").over(w))
            .filter(F.col("audience_cum") < F.col("prev_cum"))
            .select("area_code", "movie_code", "week_start", "audience_cum", "prev_cum",
                    (F.col("prev_cum") - F.col("audience_cum")).alias("drop")))


def duplicate_fetches(parsed_pages: DataFrame) -> DataFrame:
    """Requests fetched two or more times: usable and distinct copies, and the page a load uses.

    Bodies are compared by digest in one aggregate, so each is decoded once
    and none is shuffled.
    """
    usable = F.col("reason").isNull()
    return (parsed_pages.select("area_code", "request_date", "reason", "fetched_at", "page_id",
                                F.sha2("body", 256).alias("digest"))
            .groupBy("area_code", "request_date")
            .agg(F.count("*").alias("fetches"), F.count_if(usable).alias("usable"),
                 F.count_distinct("digest").alias("distinct_bodies"),
                 F.min(F.when(usable, F.struct("fetched_at", "page_id"))).alias("chosen"))
            .where("fetches >= 2")
            .select("area_code", "request_date", "fetches", "usable", "distinct_bodies",
                    F.col("chosen.page_id").alias("chosen_page_id")))
