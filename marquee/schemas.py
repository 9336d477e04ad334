"""Explicit schemas for every boundary: raw responses, stored tables, outputs."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D, TS = T.StringType(), T.LongType(), T.IntegerType(), T.DateType(), T.TimestampType()

# The seven chart-entry fields a load reads; every leaf arrives as a string.
ENTRY_FIELDS = ["movieCd", "movieNm", "openDt", "audiCnt", "audiAcc", "salesAmt", "scrnCnt"]
ENTRY = T.StructType([T.StructField(n, S) for n in ENTRY_FIELDS])

CORRUPT = "_corrupt_record"

WEEKLY_BODY = T.StructType([
    T.StructField("boxOfficeResult", T.StructType([
        T.StructField("showRange", S),
        T.StructField("weeklyBoxOfficeList", T.ArrayType(ENTRY)),
    ])),
    T.StructField(CORRUPT, S),
])

DETAIL_BODY = T.StructType([
    T.StructField("movieInfoResult", T.StructType([
        T.StructField("movieInfo", T.StructType([
            T.StructField("movieCd", S),
            T.StructField("movieNm", S),
            T.StructField("openDt", S),
            T.StructField("genres", T.ArrayType(T.StructType([T.StructField("genreNm", S)]))),
        ])),
    ])),
    T.StructField(CORRUPT, S),
])


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


WEEKLY_PAGES = struct(("page_id", L), ("area_code", S), ("request_date", D),
                      ("fetched_at", TS), ("http_status", I), ("body", S))

DETAIL_PAGES = struct(("fetch_id", L), ("movie_code", S), ("fetched_at", TS),
                      ("http_status", I), ("body", S))

FACT_COLUMNS = ["area_code", "year", "quarter", "request_date", "show_range", "week_start",
                "pos", "movie_code", "title", "open_date", "audience", "audience_cum",
                "sales", "screens"]

WEEKLY_FACTS = struct(("area_code", S), ("year", I), ("quarter", I), ("request_date", D),
                      ("show_range", S), ("week_start", D), ("pos", I), ("movie_code", S),
                      ("title", S), ("open_date", D), ("audience", L), ("audience_cum", L),
                      ("sales", L), ("screens", L), ("loaded_at", TS))

QUARTER_TOTALS = struct(("area_code", S), ("year", I), ("quarter", I), ("title", S),
                        ("movie_code", S), ("open_date", D), ("audience", L),
                        ("audience_cum", L), ("show_range", S), ("sales", L), ("screens", L))

TOTALS_COLUMNS = ["area_code", "year", "quarter", "title", "movie_code", "open_date",
                  "audience", "audience_cum", "sales", "screens", "show_range",
                  "first_week", "last_week"]

TOTALS = struct(*zip(TOTALS_COLUMNS, [S, I, I, S, S, D, L, L, L, L, S, D, D]))
REJECTS = struct(("page_id", L), ("area_code", S), ("request_date", D), ("pos", I), ("reason", S),
                 ("year", I), ("quarter", I))
RANKING = struct(("area_code", S), ("year", I), ("quarter", I), ("rank", I), ("title", S), ("open_date", D),
                 ("audience", L), ("audience_text", S))

PERIOD = ["year", "quarter"]
AREA_PERIOD = ["area_code", "year", "quarter"]
AREA_PERIOD_TITLE = ["area_code", "year", "quarter", "title"]
FACT_KEY = ["area_code", "year", "quarter", "week_start", "title"]

TABLES = {
    "weekly_pages": WEEKLY_PAGES,
    "detail_pages": DETAIL_PAGES,
    "weekly_facts": WEEKLY_FACTS,
    "quarter_totals": QUARTER_TOTALS,
    "running_totals": QUARTER_TOTALS,
}
