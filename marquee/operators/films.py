"""Whole runs of films over all areas and quarters, and their next week's audience."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.dedup import combined_fact_rows, first_per_key

FILM_WEEK = ["area_code", "movie_code", "week_start"]


def counted_weeks(stored: DataFrame, page_rows: DataFrame) -> DataFrame:
    """One row per area, film and week from stored facts and typed page rows.

    A week counts once even if two quarters requested it: the smallest request
    date, then list position, stored rows before page rows, the earliest load or
    fetch, the largest audience and sales.  Rows without a readable week are left out.
    """
    rows = (combined_fact_rows(stored, page_rows).where("week_start is not null")
            .select(*FILM_WEEK, "title", "audience", "sales", "screens", "request_date", "pos", "_src", "_ts",
                    (-F.col("audience")).alias("_less_audience"), (-F.col("sales")).alias("_less_sales")))
    order = ["request_date", "pos", "_src", "_ts", "_less_audience", "_less_sales", "title", "screens"]
    return (first_per_key(rows, FILM_WEEK, [(name, False) for name in order])
            .select(*FILM_WEEK, "title", "audience", "sales", "screens"))


def usual_titles(weeks: DataFrame) -> DataFrame:
    """Each film's most frequent spelling over its counted weeks; ties: the smallest."""
    return (weeks.groupBy("movie_code", "title").agg((-F.count("*")).alias("less"))
            .groupBy("movie_code").agg(F.min(F.struct("less", "title")).alias("most"))
            .select("movie_code", "most.title"))


def film_runs(weeks: DataFrame) -> DataFrame:
    """One row per film over :func:`counted_weeks`: opening, peak, length, sums and legs.

    ``weeks`` is read three times, so it should be a written table.  Every part is first
    summed per film and week, area or title, so a film on most charts is no burden.
    ``title`` is the most frequent spelling; ``legs`` is the total over the opening audience.
    """
    per_week = weeks.groupBy("movie_code", "week_start").agg(
        F.sum("audience").alias("audience"), F.sum("sales").alias("sales"))
    runs = per_week.groupBy("movie_code").agg(
        F.min("week_start").alias("first_week"), F.max("week_start").alias("last_week"),
        F.count("*").alias("weeks"), F.sum("audience").alias("audience"), F.sum("sales").alias("sales"),
        F.min_by("audience", "week_start").alias("opening_audience"),
        F.min(F.struct((-F.col("audience")).alias("less"), "week_start")).alias("peak"))
    areas = weeks.select("movie_code", "area_code").distinct().groupBy("movie_code").agg(F.count("*").alias("areas"))
    return (runs.join(areas, "movie_code").join(usual_titles(weeks), "movie_code")
            .select("movie_code", "title", "first_week", "last_week", "weeks", "areas",
                    "audience", "sales", "opening_audience", F.col("peak.week_start").alias("peak_week"),
                    (-F.col("peak.less")).alias("peak_audience"),
                    F.try_divide(F.col("audience").cast("double"), F.col("opening_audience")).alias("legs")))


def weekly_chart(weeks: DataFrame) -> DataFrame:
    """Every week's films over all areas by audience, with last week's rank and the film's run so far.

    ``weeks`` are :func:`counted_weeks`; it is read twice.  Areas are summed first, so
    the numbering sees one row per film and week.  Ties go by title, then code.
    """
    films = (weeks.groupBy("week_start", "movie_code")
             .agg(*[F.sum(name).alias(name) for name in ("audience", "sales", "screens")], F.count("*").alias("areas"))
             .join(usual_titles(weeks), "movie_code"))
    chart = Window.partitionBy("week_start").orderBy(F.desc("audience"), "title", "movie_code")
    run = Window.partitionBy("movie_code").orderBy("week_start")
    before = F.when(F.lag("week_start").over(run) == F.date_sub("week_start", 7),
                    F.lag(F.struct("rank", "audience")).over(run))
    return (films.withColumn("rank", F.row_number().over(chart)).withColumn("before", before)
            .select("week_start", "rank", "movie_code", "title", "audience", "sales", "screens", "areas",
                    F.col("before.rank").alias("last_rank"),
                    (F.try_divide(F.col("audience").cast("double"), F.col("before.audience")) - 1)
                    .alias("audience_change"),
                    F.row_number().over(run).cast("long").alias("weeks"),
                    F.sum("audience").over(run).alias("audience_to_date")))


def weekly_drift(weeks: DataFrame, before: dt.date) -> float:
    """Median change of log audience from one charted week to the next, up to ``before``.

    Changes are rounded to hundredths, so the median needs one count per value at most.
    """
    run = Window.partitionBy("area_code", "movie_code").orderBy("week_start")
    change = F.round(_log_audience() - F.lag(_log_audience()).over(run), 2)
    follows = F.lag("week_start").over(run) == F.date_sub("week_start", 7)
    known = weeks.where(F.col("week_start") < F.lit(before)).select(F.when(follows, change).alias("change"))
    return known.agg(F.percentile("change", F.lit(0.5))).first()[0] or 0.0


def next_week_audience(weeks: DataFrame, start: dt.date, recent: int = 4) -> DataFrame:
    """Forecast of the week after every charted one, for target weeks from ``start`` on.

    Weekly figures scatter widely around a slowly falling level.  The level is the
    mean log audience of the film's last ``recent`` charted weeks in the area, each
    carried forward by the drift that weeks before ``start`` show over all films.
    Nothing is drawn at random, so reruns agree.  ``audience`` is the actual
    figure, null where the film is not charted in the target week.
    """
    drift = F.lit(weekly_drift(weeks, start))
    run = Window.partitionBy("area_code", "movie_code").orderBy("week_start")
    week = F.datediff("week_start", F.lit(start)) / 7
    level = F.avg(_log_audience() - drift * week).over(run.rowsBetween(1 - recent, 0))
    target = F.date_add("week_start", 7)
    return (weeks.select("area_code", "movie_code", target.alias("target_week"),
                         F.col("audience").alias("last_audience"),
                         F.when(F.lead("week_start").over(run) == target, F.lead("audience").over(run)).alias("audience"),
                         F.expm1(F.greatest(level + drift * (week + 1), F.lit(0.0))).alias("predicted"))
            .where(F.col("target_week") >= F.lit(start)))


def _log_audience():
    return F.log1p(F.greatest("audience", F.lit(0)).cast("double"))
