"""Edge cases: calendars, degenerate fits, nulls in set operations, empty input."""

from __future__ import annotations

import datetime as dt

from marquee.operators import calendar, relational, stats
from marquee.operators.ranking import quarter_ranking
from marquee.schemas import TOTALS_COLUMNS

D = dt.date.fromisoformat


def test_calendar_2019_counts(spark):
    areas = spark.createDataFrame([("A",), ("B",), ("A",)], "area_code string")
    cal = calendar.request_calendar(areas, 2019, range(1, 10))
    counts = {(r.area_code, r.quarter): r["count"] for r in
              cal.groupBy("area_code", "quarter").count().collect()}
    assert counts == {("A", 1): 14, ("A", 2): 15, ("A", 3): 15,
                      ("B", 1): 14, ("B", 2): 15, ("B", 3): 15}
    weeks = cal.filter("area_code = 'A'").groupBy("quarter").agg({"week_start": "count"})
    assert weeks.count() == 3
    replays = {r.request_date for r in cal.filter("area_code = 'A'").collect()
               if r.request_date.day == 1 and r.request_date.month in (2, 5, 6, 8, 9)}
    assert len(replays) == 5
    row = cal.filter("request_date = DATE'2019-10-01'").collect()
    assert row == []


def test_calendar_2004_leap_year(spark):
    areas = spark.createDataFrame([("A",)], "area_code string")
    cal = {r.request_date: r for r in calendar.request_calendar(areas, 2004, range(1, 13)).collect()}
    assert D("2004-02-29") not in cal and D("2004-02-22") in cal
    assert cal[D("2004-03-29")].week_start == cal[D("2004-04-01")].week_start
    assert (cal[D("2004-03-29")].quarter, cal[D("2004-04-01")].quarter) == (1, 2)
    assert cal[D("2004-10-01")].target_text == "20041001"
    assert cal[D("2004-12-29")].week_start == D("2004-12-27")


def _points(spark, pts):
    return spark.createDataFrame([("A", 2024, 1, i + 1, s, c) for i, (s, c) in enumerate(pts)],
                                 "area_code string, year int, quarter int, rank int, "
                                 "sales bigint, screens bigint")


def test_degenerate_fits(spark):
    one = stats.sales_screens_fit(_points(spark, [(100, 5)])).collect()[0]
    assert (one.n, one.slope_per_million, one.intercept, one.r2) == (1, None, None, None)
    flat_x = stats.line_fit(_points(spark, [(100, 5), (100, 7)])).collect()[0]
    assert flat_x.slope is None and flat_x.pearson_r is None
    flat_y = stats.line_fit(_points(spark, [(100, 5), (300, 5), (700, 5)])).collect()[0]
    assert flat_y.slope == 0.0 and flat_y.intercept == 5.0 and flat_y.pearson_r is None
    sizes = [r.size for r in stats.bubble_scale(_points(spark, [(1, 5), (2, 5)])).collect()]
    assert sizes == [40.0, 40.0]
    scaled = sorted(r.size for r in stats.bubble_scale(_points(spark, [(1, 0), (2, 10), (3, 5)])).collect())
    assert scaled == [40.0, 220.0, 400.0]


def test_nulls_match_in_set_operations(spark):
    ddl = "area_code string, title string, open_date date, audience bigint"
    left = spark.createDataFrame([("A", "X", None, 1), ("A", "Y", D("2024-01-01"), 2)], ddl)
    right = spark.createDataFrame([("A", "X", None, 1), ("A", "Z", None, 3)], ddl)
    joined = {(r.title, r.in_left, r.in_right) for r in
              relational.natural_outer_join(left, right).collect()}
    assert joined == {("X", True, True), ("Y", True, False), ("Z", False, True)}
    assert relational.union_distinct(left, right).count() == 3


def test_empty_input_keeps_schema(spark):
    ddl = ", ".join(f"{c} {t}" for c, t in zip(TOTALS_COLUMNS, [
        "string", "int", "int", "string", "string", "date", "bigint", "bigint", "bigint",
        "bigint", "string", "date", "date"]))
    empty = spark.createDataFrame([], ddl)
    out = quarter_ranking(empty)
    assert out.count() == 0
    assert out.columns == ["area_code", "year", "quarter", "rank", "title", "open_date",
                           "audience", "audience_text"]
    assert stats.sales_screens_fit(empty).count() == 0


def test_merge_adds_known_keys_and_passes_others(spark):
    from marquee.operators.rollup import merge_totals
    ddl = ", ".join(f"{c} {t}" for c, t in zip(TOTALS_COLUMNS, [
        "string", "int", "int", "string", "string", "date", "bigint", "bigint", "bigint",
        "bigint", "string", "date", "date"]))
    existing = spark.createDataFrame([
        ("A", 2024, 1, "Known", "1", D("2024-01-03"), 100, 100, 1000, 10, "20240101~20240107",
         None, D("2024-01-01")),
        ("A", 2024, 1, "Old only", "2", None, 5, 5, 50, 1, "20240101~20240107", None,
         D("2024-01-01"))], ddl)
    batch = spark.createDataFrame([
        ("A", 2024, 1, "Known", "9", D("2024-01-09"), 40, 140, 400, 4, "20240108~20240114",
         D("2024-01-08"), D("2024-01-08")),
        ("A", 2024, 1, "New only", "3", None, 7, 7, 70, 2, "20240108~20240114",
         D("2024-01-08"), D("2024-01-08"))], ddl)
    got = {r.title: r for r in merge_totals(existing, batch).collect()}
    k = got["Known"]
    assert (k.movie_code, k.open_date, k.audience, k.audience_cum, k.sales, k.screens,
            k.show_range, k.first_week, k.last_week) == (
        "1", D("2024-01-03"), 140, 140, 1400, 14, "20240108~20240114", None, D("2024-01-08"))
    assert got["Old only"].audience == 5 and got["New only"].audience == 7


def test_union_tagged_keeps_rows_identical_but_for_label(spark):
    ddl = "sales bigint, screens bigint"
    q1 = spark.createDataFrame([(10, 1), (10, 1)], ddl)
    q2 = spark.createDataFrame([(10, 1)], ddl)
    out = relational.union_tagged({"1분기": q1, "2분기": q2}).collect()
    assert sorted((r.label, r.sales) for r in out) == [("1분기", 10), ("1분기", 10), ("2분기", 10)]


def test_positional_join_keeps_one_sided_positions(spark):
    left = spark.createDataFrame([("A", 1, 10), ("A", 2, 20)], "g string, rank int, sales bigint")
    right = spark.createDataFrame([("A", 1, 5)], "g string, rank int, screens bigint")
    out = sorted(tuple(r) for r in relational.positional_join(left, right, ["g"]).collect())
    assert out == [("A", 1, 10, 5), ("A", 2, 20, None)]
