"""Small invented inputs built by the tests; every row here is made up."""

from __future__ import annotations

import datetime as dt
import json

from marquee.schemas import DETAIL_PAGES, WEEKLY_FACTS, WEEKLY_PAGES

D = dt.date.fromisoformat

# Invented weekly chart rows: the 02-01 request replays the 01-29 week, two
# films share the title Beta, and Delta, Epsilon and 감마 span quarters.
GOLDEN_WEEKLY = """\
2019-01-22,20190121~20190127,0,101,Alpha,2019-01-23,1000,1000,9000,10
2019-01-22,20190121~20190127,1,102,Beta,2019-01-09,400,5400,3200,6
2019-01-29,20190128~20190203,0,101,Alpha,2019-01-23,1500,2500,13000,12
2019-01-29,20190128~20190203,1,103,감마,2019-01-30,700,700,6000,8
2019-02-01,20190128~20190203,0,101,Alpha,2019-01-23,1500,2500,13000,12
2019-02-01,20190128~20190203,1,103,감마,2019-01-30,700,700,6000,8
2019-03-29,20190325~20190331,0,104,Delta,2019-03-27,1200,1200,10000,11
2019-03-29,20190325~20190331,1,199,Beta,2019-03-28,300,300,2500,3
2019-04-01,20190401~20190407,0,104,Delta,2019-03-27,2000,3200,17000,14
2019-04-01,20190401~20190407,1,105,Epsilon,2019-04-03,900,900,8000,9
2019-04-01,20190401~20190407,2,103,감마,2019-01-30,700,1400,5500,5
2019-07-01,20190701~20190707,0,106,Zeta,2019-07-03,3000,3000,27000,20
2019-07-01,20190701~20190707,1,107,Eta,2019-07-04,1100,1100,9000,7
2019-07-01,20190701~20190707,2,105,Epsilon,2019-04-03,100,1000,800,2
"""

# Invented genre lists per code; 105 has none.
GOLDEN_GENRES = {"101": ["Action", "Comedy"], "102": ["Drama"], "103": ["Drama", "Comedy"],
                 "104": ["Action"], "105": [], "106": ["Action", "Animation"],
                 "107": ["Drama"], "199": ["Horror"]}

LOADED = dt.datetime(2019, 10, 1, 0, 0, 0)


def golden_rows(area: str = "A"):
    rows = []
    for line in GOLDEN_WEEKLY.strip().splitlines():
        rd, rng, pos, code, title, od, aud, cum, sales, scr = line.split(",")
        req = D(rd)
        rows.append((area, req.year, (req.month - 1) // 3 + 1, req, rng,
                     D(f"{rng[:4]}-{rng[4:6]}-{rng[6:8]}"), int(pos), code, title, D(od),
                     int(aud), int(cum), int(sales), int(scr), LOADED))
    return rows


def golden_facts(spark, area: str = "A"):
    return spark.createDataFrame(golden_rows(area), WEEKLY_FACTS)


def page_body(show_range: str, entries: list[dict]) -> str:
    return json.dumps({"boxOfficeResult": {"boxofficeType": "weekly", "showRange": show_range,
                                           "weeklyBoxOfficeList": entries}}, ensure_ascii=False)


def entry(code, title, audience="100", sales="1000", screens="5", cum="100", open_dt="2019-01-02"):
    e = {"movieCd": code, "movieNm": title, "openDt": open_dt, "audiCnt": audience,
         "audiAcc": cum, "salesAmt": sales, "scrnCnt": screens}
    return {k: v for k, v in e.items() if v is not None}


def pages_frame(spark, rows):
    """rows: (page_id, area, request_date, fetched_at, status, body)."""
    return spark.createDataFrame(rows, WEEKLY_PAGES)


def golden_pages(spark, area: str = "A"):
    """The golden weekly rows as landed chart pages, one page per request date."""
    by_date: dict = {}
    for r in golden_rows(area):
        by_date.setdefault((r[3], r[4]), []).append(r)
    out = []
    for i, ((req, rng), rows) in enumerate(sorted(by_date.items())):
        entries = [entry(r[7], r[8], str(r[10]), str(r[12]), str(r[13]), str(r[11]),
                         r[9].isoformat()) for r in sorted(rows, key=lambda x: x[6])]
        out.append((i + 1, area, req, dt.datetime(req.year, req.month, req.day, 12), 200,
                    page_body(rng, entries)))
    return out


def detail_body(code, genres, open_dt="20190101", name="Film"):
    return json.dumps({"movieInfoResult": {"movieInfo": {
        "movieCd": code, "movieNm": name, "openDt": open_dt,
        "genres": [{"genreNm": g} for g in genres]}}}, ensure_ascii=False)


def golden_details(spark):
    rows = [(i + 1, code, dt.datetime(2019, 1, 1), 200, detail_body(code, genres))
            for i, (code, genres) in enumerate(sorted(GOLDEN_GENRES.items()))]
    return spark.createDataFrame(rows, DETAIL_PAGES)
