"""Weekly chart responses: parsing, validation, retry choice and flattening.

A page is *usable* when its status is 200 and its body is a JSON object whose
``boxOfficeResult`` carries a ``showRange`` string and a
``weeklyBoxOfficeList`` array.  Everything else is a page reject with the
first reason that applies.  Among usable pages for one area and date, the
earliest fetch (then the smallest page id) is the one a load uses; its
entries are validated one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions import blank_to_null, parse_open_date, range_start
from marquee.functions.text import whole_number
from marquee.functions.json import decode_once, is_one_value, is_string
from marquee.schemas import CORRUPT, ENTRY_FIELDS, WEEKLY_BODY
from marquee.sources.snapshots import write_and_read

PAGE_REASONS = ("http_status", "parse", "shape")
ENTRY_REASONS = ("movie_code", "title", "audience", "sales", "screens")

PAGE_COLUMNS = ["page_id", "area_code", "request_date", "fetched_at"]


def parse_pages(pages: DataFrame) -> DataFrame:
    """Every page with ``reason`` (null when usable), ``show_range`` and ``entries``.

    The body is decoded once with an explicit schema; nothing is inferred.
    """
    j = "_page"
    parsed = pages.select("*", decode_once(F.from_json(
        F.col("body"), WEEKLY_BODY, {"columnNameOfCorruptRecord": CORRUPT})).alias(j))
    result = F.col(f"{j}.boxOfficeResult")
    # decoding turns other values into text; an ordinary range needs no second look
    is_text = (result.showRange.rlike(r"\A[0-9]+~[0-9]+\z")
               | is_string(F.col("body"), "$.boxOfficeResult.showRange"))
    reason = (F.when(F.col("http_status") != 200, F.lit("http_status"))
              .when(~is_one_value(F.col("body")), F.lit("parse"))
              .when(result.isNull() | result.showRange.isNull()
                    | result.weeklyBoxOfficeList.isNull() | ~is_text, F.lit("shape")))
    return (parsed
            .withColumn("reason", reason)
            .withColumn("show_range", result.showRange)
            .withColumn("entries", result.weeklyBoxOfficeList)
            .drop(j))


def usable_pages(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNull()).drop("reason")


def page_rejects(parsed: DataFrame) -> DataFrame:
    return (parsed.filter(F.col("reason").isNotNull())
            .select("page_id", "area_code", "request_date",
                    F.lit(None).cast("int").alias("pos"), "reason"))


def json_source(pages: DataFrame) -> DataFrame:
    """Usable pages as typed records with their chart list kept nested."""
    return (usable_pages(parse_pages(pages))
            .select("page_id", "area_code", "request_date", "fetched_at", "show_range",
                    F.size("entries").cast("int").alias("n_entries"), "entries"))


def choose_retries(usable: DataFrame) -> DataFrame:
    """Keep the one page a load uses per area and date: earliest fetch, then smallest id.

    Each task first keeps one page per request, so only those are shuffled, and
    each body is decoded once.
    """
    first = Window.partitionBy("area_code", "request_date").orderBy("fetched_at", "page_id")
    return usable.withColumn("_place", F.row_number().over(first)).where("_place = 1").drop("_place")


def flatten(pages_with_entries: DataFrame, limit: int | None = None) -> DataFrame:
    """One row per chart entry with its 0-based position and the page's fields.

    ``limit`` keeps only each page's leading entries; it is applied to the
    array before exploding so dropped entries are never materialised.
    """
    entries = F.col("entries")
    if limit is not None:
        entries = F.slice(entries, 1, int(limit))
    return (pages_with_entries
            .select("page_id", "area_code", "request_date", "fetched_at", "show_range",
                    F.posexplode(entries).alias("pos", "_e"))
            .select("page_id", "area_code", "request_date", "fetched_at", "show_range",
                    F.col("pos").cast("int").alias("pos"),
                    *[F.col(f"_e.{n}").alias(n) for n in ENTRY_FIELDS]))


def entry_reason():
    """First failing entry rule, or null when the entry can be loaded."""
    return (F.when(blank_to_null("movieCd").isNull(), F.lit("movie_code"))
            .when(blank_to_null("movieNm").isNull(), F.lit("title"))
            .when(~whole_number("audiCnt"), F.lit("audience"))
            .when(~whole_number("salesAmt"), F.lit("sales"))
            .when(~whole_number("scrnCnt"), F.lit("screens")))


def with_entry_reason(flat: DataFrame) -> DataFrame:
    return flat.withColumn("reason", entry_reason())


def entry_rejects(flat_with_reason: DataFrame) -> DataFrame:
    return (flat_with_reason.filter(F.col("reason").isNotNull())
            .select("page_id", "area_code", "request_date", "pos", "reason"))


def typed(flat_with_reason: DataFrame) -> DataFrame:
    """Entries that pass the rules, converted to typed weekly rows (no de-duplication)."""
    return (flat_with_reason.filter(F.col("reason").isNull())
            .select("page_id", "pos", "area_code",
                    F.year("request_date").alias("year"),
                    F.quarter("request_date").alias("quarter"),
                    "request_date", "show_range",
                    range_start("show_range").alias("week_start"),
                    F.col("movieCd").alias("movie_code"),
                    F.col("movieNm").alias("title"),
                    parse_open_date("openDt").alias("open_date"),
                    F.col("audiCnt").try_cast("bigint").alias("audience"),
                    F.when(whole_number("audiAcc"), F.col("audiAcc").try_cast("bigint"))
                    .alias("audience_cum"),
                    F.col("salesAmt").try_cast("bigint").alias("sales"),
                    F.col("scrnCnt").try_cast("bigint").alias("screens"),
                    "fetched_at"))


class PageBatch:
    """One batch of weekly pages, split into the parts a load needs.

    The attributes are lazy plans over ``parsed``, so each consumer reads only the
    columns it needs.  Jobs that use more than one of them should have the parsed
    pages written ``below`` a folder; otherwise each use decodes the bodies again.
    """

    def __init__(self, pages: DataFrame, limit: int | None = None, below: str | None = None):
        self.parsed = parse_pages(pages)
        if below:
            self.parsed = write_and_read(self.parsed.drop("body"), below)
        self.usable = usable_pages(self.parsed)
        self.chosen = choose_retries(self.usable)
        self.entries = with_entry_reason(flatten(self.chosen, limit))
        self.rows = typed(self.entries)

    def rejects(self) -> DataFrame:
        """Page rejects of the whole batch plus entry rejects of the pages in use."""
        return page_rejects(self.parsed).unionByName(entry_rejects(self.entries))

    def touched_periods(self) -> DataFrame:
        """Distinct (year, quarter) of the request dates of usable pages."""
        return (self.usable.select(F.year("request_date").alias("year"),
                                   F.quarter("request_date").alias("quarter"))
                .distinct())

    def touched_period_list(self) -> list[tuple[int, int]]:
        """The touched periods on the driver: at most a few quarters per batch, so
        they can become a pushed filter on the stored tables."""
        return [(r.year, r.quarter) for r in self.touched_periods().collect()]
