"""Parsing and validation of weekly chart responses built in the test."""

from __future__ import annotations

import datetime as dt

from marquee.plans import inputs
from marquee.sources.weekly_pages import PageBatch, json_source
from marquee.schemas import WEEKLY_FACTS
from tests.fixtures import entry, page_body, pages_frame

REQ = dt.date(2024, 7, 1)
AT = dt.datetime(2024, 7, 2, 10)
RANGE = "20240701~20240707"


def test_rejects_and_reasons(spark):
    pages = pages_frame(spark, [
        (1, "A", REQ, AT, 500, None),
        (2, "B", REQ, AT, 200, "{oops"),
        (3, "C", REQ, AT, 200, '{"other":1}'),
        (4, "D", REQ, AT, 200, page_body(RANGE, [entry("1", "It's", audience="x1"),
                                                 entry("2", "Ok")])),
        (5, "E", REQ, AT, 200, None),
        (6, "F", REQ, AT, 200, page_body(RANGE, [])),
    ])
    batch = PageBatch(pages)
    got = sorted((r.page_id, r.pos, r.reason) for r in batch.rejects().collect())
    assert got == [(1, None, "http_status"), (2, None, "parse"), (3, None, "shape"),
                   (4, 0, "audience"), (5, None, "parse")]
    assert [r.title for r in batch.rows.collect()] == ["Ok"]
    assert {r.page_id: r.n_entries for r in json_source(pages).collect()} == {4: 2, 6: 0}


def test_entry_rules_in_order(spark):
    body = page_body(RANGE, [entry(None, "No code"), entry("", "Empty code"),
                             entry("3", None), entry("4", "T", audience=" 1"),
                             entry("5", "T", sales="1,000"), entry("6", "T", screens="-"),
                             entry("7", "Good", cum="n/a", open_dt=" ")])
    batch = PageBatch(pages_frame(spark, [(1, "A", REQ, AT, 200, body)]))
    assert [r.reason for r in batch.rejects().orderBy("pos").collect()] == [
        "movie_code", "movie_code", "title", "audience", "sales", "screens"]
    good = batch.rows.collect()
    assert len(good) == 1 and good[0].audience_cum is None and good[0].open_date is None


def test_title_twice_keeps_first_and_rest(spark):
    body = page_body(RANGE, [entry("1", "Same", audience="10"), entry("2", "Same", audience="20"),
                             entry("3", "Other", audience="30")])
    batch = PageBatch(pages_frame(spark, [(1, "A", REQ, AT, 200, body)]))
    empty = spark.createDataFrame([], "area_code string, year int, quarter int, "
                                      "week_start date, title string")
    rows = inputs.new_fact_rows(batch.rows, empty).orderBy("pos").collect()
    assert [(r.title, r.pos, r.audience) for r in rows] == [("Same", 0, 10), ("Other", 2, 30)]


def test_page_limit(spark):
    body = page_body(RANGE, [entry(str(i), f"T{i}") for i in range(20)])
    pages = pages_frame(spark, [(1, "A", REQ, AT, 200, body)])
    assert PageBatch(pages).rows.count() == 20
    assert PageBatch(pages, limit=17).rows.count() == 17


def test_earliest_usable_retry_wins(spark):
    early = page_body(RANGE, [entry("1", "Early")])
    late = page_body(RANGE, [entry("2", "Late")])
    pages = pages_frame(spark, [
        (10, "A", REQ, AT + dt.timedelta(hours=5), 200, late),
        (11, "A", REQ, AT, 200, early),
        (12, "A", REQ, AT - dt.timedelta(hours=1), 503, None),
    ])
    batch = PageBatch(pages)
    assert [r.title for r in batch.rows.collect()] == ["Early"]
    assert [r.page_id for r in batch.rejects().collect()] == [12]


def test_large_sales_sum_exactly(spark):
    big = str(3 * 2 ** 31)
    pages = pages_frame(spark, [
        (1, "A", dt.date(2024, 7, 1), AT, 200, page_body(RANGE, [entry("1", "Big", sales=big)])),
        (2, "A", dt.date(2024, 7, 8), AT, 200,
         page_body("20240708~20240714", [entry("1", "Big", sales=big)])),
    ])
    facts = spark.createDataFrame([], WEEKLY_FACTS)
    totals = inputs.totals_from(facts, PageBatch(pages).rows).collect()
    assert totals[0].sales == 6 * 2 ** 31
