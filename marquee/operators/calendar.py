"""The request calendar and the request manifest.

Charts are requested on days 1, 8, 15, 22 and 29 of each month, never on a
month's last day.  A request date fixes the period its week belongs to.
The calendar is generated per area with ``sequence`` over month starts, so
it is built on the executors as a generator, not collected or cross-joined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions import monday_on_or_before, target_date_text
from marquee.operators.ranking import number_rows

STEP_DAYS = 7


def request_dates(year: int | F.Column, months: Sequence[int]) -> F.Column:
    """Array of request dates of the given months: every 7th day from the 1st,
    strictly before the month's last day."""
    y = year if isinstance(year, F.Column) else F.lit(int(year))
    starts = [F.make_date(y, F.lit(int(m)), F.lit(1)) for m in months]
    per_month = [F.sequence(s, F.date_sub(F.last_day(s), 1), F.expr(f"INTERVAL {STEP_DAYS} DAYS"))
                 for s in starts]
    return F.flatten(F.array(*per_month))


def request_calendar(areas: DataFrame, year: int = 2019,
                     months: Sequence[int] = tuple(range(1, 10))) -> DataFrame:
    """Every area gets every request date of the months, with period and target text."""
    return (areas.select("area_code").distinct()
            .select("area_code", F.explode(request_dates(year, months)).alias("request_date"))
            .select("area_code", "request_date",
                    F.year("request_date").alias("year"),
                    F.quarter("request_date").alias("quarter"),
                    monday_on_or_before("request_date").alias("week_start"),
                    target_date_text("request_date").alias("target_text")))


def request_manifest(calendar: DataFrame, codes: DataFrame, base: str) -> DataFrame:
    """Request URLs: one weekly chart request per area and date, one detail request per code.

    Only the public query parameters are rendered; keys are added by the
    fetcher and never appear here.
    """
    weekly = calendar.select(
        F.lit("weekly").alias("kind"),
        F.concat(F.col("area_code"), F.lit("|"), F.col("target_text")).alias("target"),
        F.concat(F.lit(base), F.lit("weekly?targetDt="), F.col("target_text"),
                 F.lit("&weekGb=0&wideAreaCd="), F.col("area_code")).alias("url"))
    detail = codes.select("movie_code").distinct().select(
        F.lit("detail").alias("kind"), F.col("movie_code").alias("target"),
        F.concat(F.lit(base), F.lit("detail?movieCd="), F.col("movie_code")).alias("url"))
    return weekly.unionByName(detail)


def missing_requests(calendar: DataFrame, parsed_pages: DataFrame) -> DataFrame:
    """Calendar (area, date) pairs with no usable page, with the attempts made."""
    req = ["area_code", "request_date"]
    attempts = (parsed_pages.groupBy(*req)
                .agg(F.count(F.lit(1)).alias("attempts"),
                     F.count_if(F.col("reason").isNull()).alias("_usable")))
    return (calendar.select(*req).join(attempts, req, "left")
            .filter(F.coalesce(F.col("_usable"), F.lit(0)) == 0)
            .select(*req, F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts")))


def open_calls(calendar: DataFrame, charted: DataFrame, codes: DataFrame, known: DataFrame) -> DataFrame:
    """Calls without an answer yet: chart requests not in ``charted``, codes not in ``known``."""
    request = ["area_code", "request_date"]
    weekly = calendar.select(*request).join(charted.select(*request), request, "left_anti")
    detail = (codes.select("movie_code").where("movie_code != ''").distinct()
              .join(known.select("movie_code"), "movie_code", "left_anti"))
    return (weekly.withColumn("kind", F.lit("weekly"))
            .unionByName(detail.withColumn("kind", F.lit("detail")), allowMissingColumns=True))


def daily_plan(calls: DataFrame, limit: int) -> DataFrame:
    """Calls numbered in the order to make them, ``limit`` a day: charts by date and area, then details."""
    order = [F.desc("kind"), F.asc("request_date"), F.asc("area_code"), F.asc("movie_code")]
    return (number_rows(calls, by=[], order=order)
            .select(F.col("rank").cast("long").alias("call_no"), F.ceil(F.col("rank") / limit).cast("int").alias("day"),
                    "kind", "area_code", "request_date", "movie_code"))
