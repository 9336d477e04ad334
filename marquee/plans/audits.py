"""Audit, calendar and summary jobs."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import month_length as days_in_month
from marquee.functions import range_end, range_start
from marquee.functions import target_date_text as date_text
from marquee.operators import calendar, dedup, quality, rollup, sketches
from marquee.operators.relational import known_rows, new_rows
from marquee.plans import inputs
from marquee.schemas import FACT_COLUMNS
from marquee.session import fresh_dir
from marquee.sources import detail_pages as detail_src
from marquee.sources import tables
from marquee.sources import weekly_pages as page_src

CALENDAR_YEAR = 2024
CALENDAR_MONTHS = (6, 7, 8, 9)
# A URL prefix for rendered requests; keys are added by the fetcher, never here.
DEFAULT_BASE_URL = "https://boxoffice.example.org/api/"


def drop_replayed_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """The stored fact history with each week counted once per title."""
    return inputs.deduplicated_facts(spark, folder)


def replay_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per area and quarter: rows stored, kept, dropped, and weeks requested twice."""
    return dedup.replay_audit(tables.weekly_facts(spark, folder))


def period_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Exact sums of audience, sales and screens per title, area and quarter, with weeks."""
    return rollup.period_sums(inputs.deduplicated_facts(spark, folder))


def period_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative audience and week range of each title's latest week."""
    return rollup.period_latest(inputs.deduplicated_facts(spark, folder))


def period_first(spark: SparkSession, folder: str) -> DataFrame:
    """Release date and code of each title's earliest week."""
    return rollup.period_first(inputs.deduplicated_facts(spark, folder))


def title_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Titles standing for several movie codes within an area and quarter."""
    return quality.title_collisions(inputs.deduplicated_facts(spark, folder))


def audience_cum_check(spark: SparkSession, folder: str) -> DataFrame:
    """Weeks whose reported lifetime audience dropped below the previous week's."""
    return quality.audience_cum_drops(inputs.deduplicated_facts(spark, folder))


def approx_distinct_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct titles per quarter across all areas."""
    return sketches.distinct_titles(tables.weekly_facts(spark, folder))


def approx_audience_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of weekly audience per quarter."""
    return sketches.audience_quantiles(inputs.deduplicated_facts(spark, folder))


def approx_top_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Titles with at least 1% of their quarter's chart slots, with slot counts."""
    return sketches.top_titles(inputs.deduplicated_facts(spark, folder))


def week_range(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct week range with its start and end dates."""
    return (tables.weekly_facts(spark, folder).select("show_range").distinct()
            .select("show_range", range_start("show_range").alias("week_start"),
                    range_end("show_range").alias("week_end")))


def month_length(spark: SparkSession, folder: str) -> DataFrame:
    """Days in the month of each stored request date."""
    return (tables.weekly_facts(spark, folder).select("request_date").distinct()
            .select("request_date", days_in_month("request_date").alias("days")))


def target_date_text(spark: SparkSession, folder: str) -> DataFrame:
    """Each requested date as the yyyyMMdd text a request carries."""
    return (tables.weekly_pages(spark, folder).select("request_date").distinct()
            .select("request_date", date_text("request_date").alias("target_text")))


def request_calendar(spark: SparkSession, folder: str, year: int = 2019,
                     months=tuple(range(1, 10))) -> DataFrame:
    """Chart requests per area for the months, with the period each fixes."""
    return calendar.request_calendar(tables.weekly_pages(spark, folder), year, months)


def request_manifest(spark: SparkSession, folder: str, base: str = DEFAULT_BASE_URL) -> DataFrame:
    """Request URLs for the weekly calendar of June-September 2024 and per movie code."""
    cal = calendar.request_calendar(tables.weekly_pages(spark, folder), CALENDAR_YEAR,
                                    CALENDAR_MONTHS)
    return calendar.request_manifest(cal, tables.weekly_facts(spark, folder), base)


def missing_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar requests of June-September 2024 with no usable page, with attempts."""
    pages = tables.weekly_pages(spark, folder)
    cal = calendar.request_calendar(pages, CALENDAR_YEAR, CALENDAR_MONTHS)
    return calendar.missing_requests(cal, inputs.page_batch(spark, folder).parsed)


def fetch_plan(spark: SparkSession, folder: str, first: dt.date = dt.date(2019, 1, 1),
               last: dt.date = dt.date(2024, 9, 30), limit: int = 3000) -> DataFrame:
    """Every call still to make for a complete chart history and movie dimension, day by day.

    A chart is complete if its request is stored or has a usable page, a movie if
    the dimension holds its code.  ``limit`` is the source's daily number of calls.
    """
    facts = tables.weekly_facts(spark, folder)
    batch = page_src.PageBatch(tables.weekly_pages(spark, folder), below=fresh_dir(spark, "plan"))
    request = ["area_code", "request_date"]
    areas = facts.select("area_code").unionByName(batch.parsed.select("area_code")).distinct()
    months = reduce(DataFrame.unionByName, [calendar.request_calendar(areas, year, range(1, 13))
                                            for year in range(first.year, last.year + 1)])
    codes = reduce(DataFrame.unionByName, [df.select("movie_code") for df in (
        facts, tables.quarter_totals(spark, folder), tables.running_totals(spark, folder), batch.rows)])
    calls = calendar.open_calls(months.where(F.col("request_date").between(first, last)),
                                facts.select(*request).unionByName(batch.usable.select(*request)).distinct(),
                                codes, inputs.movie_dimension(spark, folder))
    return calendar.daily_plan(calls, limit)


def duplicate_fetches(spark: SparkSession, folder: str) -> DataFrame:
    """Requests fetched more than once, with usable and distinct copies and the one used."""
    return quality.duplicate_fetches(page_src.parse_pages(tables.weekly_pages(spark, folder)))


def known_titles(spark: SparkSession, folder: str) -> DataFrame:
    """New batch rows whose title is already stored for their area and quarter."""
    stored = tables.weekly_facts(spark, folder)
    rows = known_rows(inputs.new_fact_rows(inputs.page_batch(spark, folder).rows, stored), stored)
    return rows.select(*FACT_COLUMNS)


def new_titles(spark: SparkSession, folder: str) -> DataFrame:
    """New batch rows whose title is not yet stored for their area and quarter."""
    stored = tables.weekly_facts(spark, folder)
    rows = new_rows(inputs.new_fact_rows(inputs.page_batch(spark, folder).rows, stored), stored)
    return rows.select(*FACT_COLUMNS)


def weekly_json_source(spark: SparkSession, folder: str) -> DataFrame:
    """Usable weekly pages parsed with an explicit schema, chart list kept nested."""
    return page_src.json_source(tables.weekly_pages(spark, folder))


def flatten_weekly(spark: SparkSession, folder: str, limit: int | None = None) -> DataFrame:
    """One row per chart entry of every usable page, retries included."""
    flat = page_src.flatten(page_src.usable_pages(page_src.parse_pages(
        tables.weekly_pages(spark, folder))), limit)
    return flat.drop("fetched_at")


def page_limit(spark: SparkSession, folder: str, limit: int | None = 17) -> DataFrame:
    """Flattened entries capped at each page's first ``limit`` (17 by default)."""
    return flatten_weekly(spark, folder, limit)


def typed_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Flattened entries that pass the entry rules, as typed weekly rows."""
    flat = page_src.flatten(page_src.usable_pages(page_src.parse_pages(
        tables.weekly_pages(spark, folder))))
    return page_src.typed(page_src.with_entry_reason(flat)).drop("fetched_at")


def detail_json_source(spark: SparkSession, folder: str) -> DataFrame:
    """Usable movie detail fetches as typed records."""
    return detail_src.json_source(tables.detail_pages(spark, folder))


def totals_scan(spark: SparkSession, folder: str, year: int | None = None,
                quarters=None) -> DataFrame:
    """Stored legacy totals of the chosen periods (all by default), declared types."""
    return tables.totals_scan(spark, folder, year, quarters)
