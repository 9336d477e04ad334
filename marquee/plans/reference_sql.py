"""DuckDB SQL stating what each query returns, used to test the Spark jobs.

The statements read the stored tables as views named ``weekly_pages``,
``detail_pages``, ``weekly_facts`` and ``quarter_totals``.  They restate each
result independently of the Spark code: row-at-a-time definitions with
window functions, no shared operators.  Shared steps are common table
expressions kept as constants below.
"""

from __future__ import annotations

# Weekly pages: usability, retry choice, entry rules and typed rows.
PAGES = """
json_pages AS (
  SELECT page_id, area_code, request_date, fetched_at, http_status, body,
         CASE WHEN body IS NOT NULL AND json_valid(body) THEN body END AS jbody
  FROM weekly_pages
), pages AS (
  SELECT *,
    CASE WHEN http_status <> 200 THEN 'http_status'
         WHEN jbody IS NULL THEN 'parse'
         WHEN json_type(jbody) IS DISTINCT FROM 'OBJECT'
           OR json_type(jbody, '$.boxOfficeResult') IS DISTINCT FROM 'OBJECT'
           OR json_extract_string(jbody, '$.boxOfficeResult.showRange') IS NULL
           OR json_type(jbody, '$.boxOfficeResult.weeklyBoxOfficeList') IS DISTINCT FROM 'ARRAY'
         THEN 'shape' END AS reason
  FROM json_pages
), usable AS (
  SELECT page_id, area_code, request_date, fetched_at,
         json_extract_string(jbody, '$.boxOfficeResult.showRange') AS show_range,
         json_transform(jbody, '{"boxOfficeResult":{"weeklyBoxOfficeList":[{"movieCd":"VARCHAR","movieNm":"VARCHAR","openDt":"VARCHAR","audiCnt":"VARCHAR","audiAcc":"VARCHAR","salesAmt":"VARCHAR","scrnCnt":"VARCHAR"}]}}').boxOfficeResult.weeklyBoxOfficeList AS l
  FROM pages WHERE reason IS NULL
), chosen AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY area_code, request_date
                                 ORDER BY fetched_at, page_id) AS rn
    FROM usable) WHERE rn = 1
), flat_all AS (
  SELECT page_id, area_code, request_date, fetched_at, show_range,
         CAST(unnest(generate_series(0, len(l) - 1)) AS INTEGER) AS pos, unnest(l) AS e
  FROM usable
), flat AS (
  SELECT f.* FROM flat_all f JOIN chosen c USING (page_id)
), checked AS (
  SELECT *,
    CASE WHEN e.movieCd IS NULL OR e.movieCd = '' THEN 'movie_code'
         WHEN e.movieNm IS NULL OR e.movieNm = '' THEN 'title'
         WHEN NOT coalesce(regexp_full_match(e.audiCnt, '[0-9]+'), false) THEN 'audience'
         WHEN NOT coalesce(regexp_full_match(e.salesAmt, '[0-9]+'), false) THEN 'sales'
         WHEN NOT coalesce(regexp_full_match(e.scrnCnt, '[0-9]+'), false) THEN 'screens'
    END AS entry_reason
  FROM flat
), page_rows AS (
  SELECT page_id, pos, area_code,
         CAST(year(request_date) AS INTEGER) AS year,
         CAST(quarter(request_date) AS INTEGER) AS quarter,
         request_date, show_range,
         CAST(try_strptime(substr(show_range, 1, 8), '%Y%m%d') AS DATE) AS week_start,
         e.movieCd AS movie_code, e.movieNm AS title,
         CAST(coalesce(try_strptime(e.openDt, '%Y-%m-%d'), try_strptime(e.openDt, '%Y%m%d')) AS DATE) AS open_date,
         TRY_CAST(e.audiCnt AS BIGINT) AS audience,
         CASE WHEN regexp_full_match(e.audiAcc, '[0-9]+') THEN TRY_CAST(e.audiAcc AS BIGINT) END AS audience_cum,
         TRY_CAST(e.salesAmt AS BIGINT) AS sales,
         TRY_CAST(e.scrnCnt AS BIGINT) AS screens,
         fetched_at
  FROM checked WHERE entry_reason IS NULL
)"""

FACT_COLS = ("area_code, year, quarter, request_date, show_range, week_start, pos, movie_code, "
             "title, open_date, audience, audience_cum, sales, screens")

# Stored facts with replays and repeats removed.
FACTS_DEDUP = f"""
facts_dedup AS (
  SELECT {FACT_COLS} FROM (
    SELECT *, row_number() OVER (PARTITION BY area_code, year, quarter, week_start, title
                                 ORDER BY request_date, pos, loaded_at,
                                          open_date NULLS LAST, audience_cum NULLS LAST, movie_code, audience, sales, screens, show_range) AS rn
    FROM weekly_facts) WHERE rn = 1
)"""


def _totals(key: str, other: str) -> str:
    return f"""
combined AS (
  SELECT {FACT_COLS}, 0 AS src, loaded_at AS ts FROM weekly_facts
  UNION ALL
  SELECT {FACT_COLS}, 1 AS src, fetched_at AS ts FROM page_rows
), kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY area_code, year, quarter, week_start, {key}
                                 ORDER BY request_date, pos, src, ts,
                                          open_date NULLS LAST, audience_cum NULLS LAST, movie_code, audience, sales, screens, show_range) AS rn
    FROM combined) WHERE rn = 1
), totals_{key} AS (
  SELECT area_code, year, quarter, {key},
         arg_min_null({other}, week_start) AS {other},
         arg_min_null(open_date, week_start) AS open_date,
         CAST(sum(audience) AS BIGINT) AS audience,
         arg_max_null(audience_cum, week_start) AS audience_cum,
         CAST(sum(sales) AS BIGINT) AS sales,
         CAST(sum(screens) AS BIGINT) AS screens,
         arg_max_null(show_range, week_start) AS show_range,
         min(week_start) AS first_week, max(week_start) AS last_week
  FROM kept GROUP BY area_code, year, quarter, {key}
)"""


TOTALS = PAGES + "," + _totals("title", "movie_code") + """,
totals AS (
  SELECT area_code, year, quarter, title, movie_code, open_date, audience, audience_cum,
         sales, screens, show_range, first_week, last_week FROM totals_title
)"""

TOTALS_BY_CODE = PAGES + "," + _totals("movie_code", "title")

# Movie detail: usability and the current record per code.
DETAILS = """
json_details AS (
  SELECT fetch_id, movie_code, fetched_at, http_status, body,
         CASE WHEN body IS NOT NULL AND json_valid(body) THEN body END AS jbody
  FROM detail_pages
), details AS (
  SELECT *,
    CASE WHEN http_status <> 200 THEN 'http_status'
         WHEN jbody IS NULL THEN 'parse'
         WHEN json_type(jbody, '$.movieInfoResult.movieInfo') IS DISTINCT FROM 'OBJECT' THEN 'shape'
    END AS reason
  FROM json_details
), detail_records AS (
  SELECT fetch_id, movie_code, fetched_at,
         json_extract_string(jbody, '$.movieInfoResult.movieInfo.movieNm') AS movie_name,
         json_extract_string(jbody, '$.movieInfoResult.movieInfo.openDt') AS open_text,
         coalesce(list_transform(json_transform(jbody, '{"movieInfoResult":{"movieInfo":{"genres":[{"genreNm":"VARCHAR"}]}}}')
                  .movieInfoResult.movieInfo.genres, lambda g: g.genreNm), []::VARCHAR[]) AS genres
  FROM details WHERE reason IS NULL
), dimension AS (
  SELECT movie_code, movie_name AS title,
         CAST(try_strptime(open_text, '%Y%m%d') AS DATE) AS open_date, genres, fetch_id
  FROM (SELECT *, row_number() OVER (PARTITION BY movie_code
                                     ORDER BY fetched_at DESC, fetch_id DESC) AS rn
        FROM detail_records) WHERE rn = 1
)"""

RANK = "ORDER BY audience DESC, title, open_date NULLS LAST"


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


SAMPLE = _with(TOTALS) + f""", sample AS (
  SELECT area_code, year, quarter, rank, title, sales, screens FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY area_code, year, quarter {RANK}) AS INTEGER) AS rank
    FROM totals) WHERE rank <= 30
)"""

LEGACY_CLEAN = """
legacy_distinct AS (SELECT DISTINCT * FROM quarter_totals),
legacy_clean AS (
  SELECT area_code, year, quarter, title,
         arg_min(movie_code, (movie_code, open_date IS NULL, open_date)) AS movie_code,
         arg_min_null(open_date, (movie_code, open_date IS NULL, open_date)) AS open_date,
         CAST(sum(audience) AS BIGINT) AS audience,
         arg_max_null(audience_cum, (show_range, audience_cum)) AS audience_cum,
         CAST(sum(sales) AS BIGINT) AS sales, CAST(sum(screens) AS BIGINT) AS screens,
         arg_max_null(show_range, (show_range, audience_cum)) AS show_range,
         count(*) AS n_source
  FROM legacy_distinct GROUP BY area_code, year, quarter, title
)"""

MERGED = _with(TOTALS, LEGACY_CLEAN) + """, existing AS (
  SELECT area_code, year, quarter, title, movie_code, open_date, audience, audience_cum, sales,
         screens, show_range, CAST(NULL AS DATE) AS first_week,
         CAST(strptime(substr(show_range, 1, 8), '%Y%m%d') AS DATE) AS last_week
  FROM legacy_clean
), merged AS (
  SELECT coalesce(e.area_code, b.area_code) AS area_code, coalesce(e.year, b.year) AS year,
         coalesce(e.quarter, b.quarter) AS quarter, coalesce(e.title, b.title) AS title,
         CASE WHEN e.title IS NULL THEN b.movie_code ELSE e.movie_code END AS movie_code,
         CASE WHEN e.title IS NULL THEN b.open_date ELSE e.open_date END AS open_date,
         CAST(coalesce(e.audience, 0) + coalesce(b.audience, 0) AS BIGINT) AS audience,
         CASE WHEN b.title IS NULL THEN e.audience_cum ELSE b.audience_cum END AS audience_cum,
         CAST(coalesce(e.sales, 0) + coalesce(b.sales, 0) AS BIGINT) AS sales,
         CAST(coalesce(e.screens, 0) + coalesce(b.screens, 0) AS BIGINT) AS screens,
         CASE WHEN b.title IS NULL THEN e.show_range ELSE b.show_range END AS show_range,
         CASE WHEN e.title IS NULL THEN b.first_week ELSE e.first_week END AS first_week,
         CASE WHEN b.title IS NULL THEN e.last_week ELSE b.last_week END AS last_week
  FROM existing e FULL OUTER JOIN totals b
    ON e.area_code = b.area_code AND e.year = b.year AND e.quarter = b.quarter AND e.title = b.title
)"""

# Exact line fits: integer moments in 128-bit integers, converted to doubles
# through their decimal text so the conversion is correctly rounded.
def _fit_moments(src: str, by: str, x: str, y: str) -> str:
    return f"""
moments AS (
  SELECT {by}, count(*) AS n,
         sum(CAST({x} AS HUGEINT)) AS sx, sum(CAST({y} AS HUGEINT)) AS sy,
         count(*) * sum(CAST({x} AS HUGEINT) * CAST({x} AS HUGEINT)) - sum(CAST({x} AS HUGEINT)) * sum(CAST({x} AS HUGEINT)) AS dxx,
         count(*) * sum(CAST({y} AS HUGEINT) * CAST({y} AS HUGEINT)) - sum(CAST({y} AS HUGEINT)) * sum(CAST({y} AS HUGEINT)) AS dyy,
         count(*) * sum(CAST({x} AS HUGEINT) * CAST({y} AS HUGEINT)) - sum(CAST({x} AS HUGEINT)) * sum(CAST({y} AS HUGEINT)) AS dxy
  FROM {src} GROUP BY {by}
), fits AS (
  SELECT *,
    CASE WHEN n >= 2 AND dxx > 0 THEN CAST(CAST(dxy AS VARCHAR) AS DOUBLE) / CAST(CAST(dxx AS VARCHAR) AS DOUBLE) END AS slope,
    CASE WHEN n >= 2 AND dxx > 0 AND dyy > 0 THEN least(greatest(CAST(CAST(dxy AS VARCHAR) AS DOUBLE) / sqrt(CAST(CAST(dxx AS VARCHAR) AS DOUBLE) * CAST(CAST(dyy AS VARCHAR) AS DOUBLE)), -1.0), 1.0) END AS pearson_r
  FROM moments
), lines AS (
  SELECT *, (CAST(CAST(sy AS VARCHAR) AS DOUBLE) - slope * CAST(CAST(sx AS VARCHAR) AS DOUBLE)) / CAST(n AS DOUBLE) AS intercept
  FROM fits
)"""


def _corr(name: str, x: str, y: str) -> str:
    dxx = f"(count(*) * sum(CAST({x} AS HUGEINT) * CAST({x} AS HUGEINT)) - sum(CAST({x} AS HUGEINT)) * sum(CAST({x} AS HUGEINT)))"
    dyy = f"(count(*) * sum(CAST({y} AS HUGEINT) * CAST({y} AS HUGEINT)) - sum(CAST({y} AS HUGEINT)) * sum(CAST({y} AS HUGEINT)))"
    dxy = f"(count(*) * sum(CAST({x} AS HUGEINT) * CAST({y} AS HUGEINT)) - sum(CAST({x} AS HUGEINT)) * sum(CAST({y} AS HUGEINT)))"
    d = "CAST(CAST({} AS VARCHAR) AS DOUBLE)"
    return (f"CASE WHEN count(*) >= 2 AND {dxx} > 0 AND {dyy} > 0 THEN least(greatest("
            f"{d.format(dxy)} / sqrt({d.format(dxx)} * {d.format(dyy)}), -1.0), 1.0) END AS {name}")


AREA_PERIOD = "area_code, year, quarter"

QUARTER_RANKING = _with(TOTALS) + f"""
SELECT area_code, year, quarter, rank, title, open_date, audience, format('{{:,}}', audience) AS audience_text
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY area_code, year, quarter {RANK}) AS INTEGER) AS rank
      FROM totals) WHERE rank <= 10
"""

LOAD_PERIOD_TOTALS = _with(TOTALS) + "SELECT * FROM totals\n"

PERIOD_TOTALS_BY_CODE = _with(TOTALS_BY_CODE) + """
SELECT area_code, year, quarter, movie_code, title, open_date, audience, audience_cum, sales,
       screens, show_range, first_week, last_week FROM totals_movie_code
"""

QUARTER_RANKING_BY_CODE = _with(TOTALS_BY_CODE) + f"""
SELECT area_code, year, quarter, rank, movie_code, title, open_date, audience,
       format('{{:,}}', audience) AS audience_text
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY area_code, year, quarter
                                        {RANK}, movie_code) AS INTEGER) AS rank
      FROM totals_movie_code) WHERE rank <= 10
"""

MERGE_TOTALS = MERGED + "SELECT * FROM merged\n"

TOTALS_SINK = MERGE_TOTALS

HISTORY_RANKING = MERGED + f"""
SELECT area_code, year, quarter, rank, title, open_date, audience, format('{{:,}}', audience) AS audience_text
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY area_code, year, quarter {RANK}) AS INTEGER) AS rank
      FROM merged) WHERE rank <= 10
"""

REBUILD_TOUCHED_PERIODS = _with(TOTALS) + """
SELECT * FROM totals
WHERE (year, quarter) IN (SELECT (CAST(year(request_date) AS INTEGER), CAST(quarter(request_date) AS INTEGER))
                          FROM pages WHERE reason IS NULL)
"""

NEW_ROWS = _with(PAGES) + f""", best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY area_code, year, quarter, week_start, title
                                 ORDER BY request_date, pos) AS rn
    FROM page_rows) WHERE rn = 1
), new_rows AS (
  SELECT {FACT_COLS} FROM best b
  WHERE NOT EXISTS (SELECT 1 FROM weekly_facts f
                    WHERE f.area_code = b.area_code AND f.year = b.year AND f.quarter = b.quarter
                      AND f.week_start = b.week_start AND f.title = b.title)
)"""

KNOWN_TITLES = NEW_ROWS + """
SELECT * FROM new_rows n
WHERE EXISTS (SELECT 1 FROM weekly_facts f WHERE f.area_code = n.area_code AND f.year = n.year
              AND f.quarter = n.quarter AND f.title = n.title)
"""

NEW_TITLES = NEW_ROWS + """
SELECT * FROM new_rows n
WHERE NOT EXISTS (SELECT 1 FROM weekly_facts f WHERE f.area_code = n.area_code AND f.year = n.year
                  AND f.quarter = n.quarter AND f.title = n.title)
"""

LOAD_WEEKLY_FACTS = NEW_ROWS + "SELECT * FROM new_rows\n"
STREAM_WEEKLY_FACTS = LOAD_WEEKLY_FACTS

PAYLOAD_QUARANTINE = _with(PAGES) + """
SELECT page_id, area_code, request_date, CAST(NULL AS INTEGER) AS pos, reason FROM pages WHERE reason IS NOT NULL
UNION ALL
SELECT page_id, area_code, request_date, pos, entry_reason AS reason FROM checked WHERE entry_reason IS NOT NULL
"""

WEEKLY_JSON_SOURCE = _with(PAGES) + """
SELECT page_id, area_code, request_date, fetched_at, show_range, CAST(len(l) AS INTEGER) AS n_entries,
       l AS entries FROM usable
"""

FLATTEN_WEEKLY = _with(PAGES) + """
SELECT page_id, area_code, request_date, show_range, pos, e.movieCd AS movieCd, e.movieNm AS movieNm,
       e.openDt AS openDt, e.audiCnt AS audiCnt, e.audiAcc AS audiAcc, e.salesAmt AS salesAmt,
       e.scrnCnt AS scrnCnt
FROM flat_all
"""

PAGE_LIMIT = FLATTEN_WEEKLY.replace("FROM flat_all\n", "FROM flat_all WHERE pos < 17\n")

TYPED_WEEKLY = _with(PAGES) + """, typed_all AS (
  SELECT page_id, pos, area_code, CAST(year(request_date) AS INTEGER) AS year,
         CAST(quarter(request_date) AS INTEGER) AS quarter, request_date, show_range,
         CAST(try_strptime(substr(show_range, 1, 8), '%Y%m%d') AS DATE) AS week_start,
         e.movieCd AS movie_code, e.movieNm AS title,
         CAST(coalesce(try_strptime(e.openDt, '%Y-%m-%d'), try_strptime(e.openDt, '%Y%m%d')) AS DATE) AS open_date,
         TRY_CAST(e.audiCnt AS BIGINT) AS audience,
         CASE WHEN regexp_full_match(e.audiAcc, '[0-9]+') THEN TRY_CAST(e.audiAcc AS BIGINT) END AS audience_cum,
         TRY_CAST(e.salesAmt AS BIGINT) AS sales, TRY_CAST(e.scrnCnt AS BIGINT) AS screens
  FROM flat_all
  WHERE NOT (e.movieCd IS NULL OR e.movieCd = '' OR e.movieNm IS NULL OR e.movieNm = ''
             OR NOT coalesce(regexp_full_match(e.audiCnt, '[0-9]+'), false)
             OR NOT coalesce(regexp_full_match(e.salesAmt, '[0-9]+'), false)
             OR NOT coalesce(regexp_full_match(e.scrnCnt, '[0-9]+'), false))
)
SELECT * FROM typed_all
"""

DUPLICATE_FETCHES = _with(PAGES) + """
SELECT p.area_code, p.request_date, count(*) AS fetches,
       count(*) FILTER (WHERE reason IS NULL) AS usable,
       count(DISTINCT body) AS distinct_bodies,
       any_value(c.page_id) AS chosen_page_id
FROM pages p LEFT JOIN chosen c ON p.area_code = c.area_code AND p.request_date = c.request_date
GROUP BY p.area_code, p.request_date HAVING count(*) >= 2
"""

CALENDAR_DATES = """
SELECT d::DATE AS request_date
FROM (SELECT unnest(generate_series(make_date({y}, m, 1),
                                    last_day(make_date({y}, m, 1)) - INTERVAL 1 DAY,
                                    INTERVAL 7 DAY)) AS d
      FROM unnest([{months}]) t(m))
"""

REQUEST_CALENDAR = f"""
WITH areas AS (SELECT DISTINCT area_code FROM weekly_pages),
dates AS ({CALENDAR_DATES.format(y=2019, months='1,2,3,4,5,6,7,8,9')})
SELECT area_code, request_date, CAST(year(request_date) AS INTEGER) AS year,
       CAST(quarter(request_date) AS INTEGER) AS quarter,
       CAST(request_date - CAST((isodow(request_date) - 1) AS INTEGER) AS DATE) AS week_start,
       strftime(request_date, '%Y%m%d') AS target_text
FROM areas, dates
"""

MISSING_REQUESTS = _with(PAGES) + f""", areas AS (SELECT DISTINCT area_code FROM weekly_pages),
dates AS ({CALENDAR_DATES.format(y=2024, months='6,7,8,9')}),
attempts AS (SELECT area_code, request_date, count(*) AS attempts,
                    count(*) FILTER (WHERE reason IS NULL) AS usable
             FROM pages GROUP BY area_code, request_date)
SELECT a.area_code, d.request_date, coalesce(t.attempts, 0) AS attempts
FROM areas a CROSS JOIN dates d
LEFT JOIN attempts t ON t.area_code = a.area_code AND t.request_date = d.request_date
WHERE coalesce(t.usable, 0) = 0
"""

REQUEST_MANIFEST = f"""
WITH areas AS (SELECT DISTINCT area_code FROM weekly_pages),
dates AS ({CALENDAR_DATES.format(y=2024, months='6,7,8,9')})
SELECT 'weekly' AS kind, area_code || '|' || strftime(request_date, '%Y%m%d') AS target,
       'https://boxoffice.example.org/api/weekly?targetDt=' || strftime(request_date, '%Y%m%d')
       || '&weekGb=0&wideAreaCd=' || area_code AS url
FROM areas, dates
UNION ALL
SELECT DISTINCT 'detail', movie_code, 'https://boxoffice.example.org/api/detail?movieCd=' || movie_code
FROM weekly_facts
"""

DROP_REPLAYED_WEEKS = _with(FACTS_DEDUP) + "SELECT * FROM facts_dedup\n"

COMPACT_WEEKLY_FACTS = f"""
SELECT {FACT_COLS}, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY area_code, year, quarter, week_start, title
                               ORDER BY request_date, pos, loaded_at,
                                          open_date NULLS LAST, audience_cum NULLS LAST, movie_code, audience, sales, screens, show_range) AS rn
  FROM weekly_facts) WHERE rn = 1
"""

REPLAY_AUDIT = _with(FACTS_DEDUP) + """, rows_in AS (
  SELECT area_code, year, quarter, count(*) AS rows_in FROM weekly_facts GROUP BY ALL
), rows_kept AS (
  SELECT area_code, year, quarter, count(*) AS rows_kept FROM facts_dedup GROUP BY ALL
), replayed AS (
  SELECT area_code, year, quarter, count(*) FILTER (WHERE n >= 2) AS replayed_weeks
  FROM (SELECT area_code, year, quarter, week_start, count(DISTINCT request_date) AS n
        FROM weekly_facts GROUP BY ALL) GROUP BY ALL
)
SELECT i.area_code, i.year, i.quarter, i.rows_in, k.rows_kept, i.rows_in - k.rows_kept AS rows_dropped,
       r.replayed_weeks
FROM rows_in i JOIN rows_kept k USING (area_code, year, quarter) JOIN replayed r USING (area_code, year, quarter)
"""

PERIOD_SUMS = _with(FACTS_DEDUP) + """
SELECT area_code, year, quarter, title, CAST(sum(audience) AS BIGINT) AS audience,
       CAST(sum(sales) AS BIGINT) AS sales, CAST(sum(screens) AS BIGINT) AS screens, count(*) AS weeks
FROM facts_dedup GROUP BY ALL
"""

PERIOD_LATEST = _with(FACTS_DEDUP) + """
SELECT area_code, year, quarter, title, arg_max_null(audience_cum, week_start) AS audience_cum,
       arg_max_null(show_range, week_start) AS show_range, max(week_start) AS last_week
FROM facts_dedup GROUP BY ALL
"""

PERIOD_FIRST = _with(FACTS_DEDUP) + """
SELECT area_code, year, quarter, title, arg_min_null(movie_code, week_start) AS movie_code,
       arg_min_null(open_date, week_start) AS open_date, min(week_start) AS first_week
FROM facts_dedup GROUP BY ALL
"""

TITLE_COLLISIONS = _with(FACTS_DEDUP) + """
SELECT area_code, year, quarter, title, count(DISTINCT movie_code) AS n_codes,
       list_sort(list_distinct(list(movie_code))) AS codes, count(*) AS rows
FROM facts_dedup GROUP BY ALL HAVING count(DISTINCT movie_code) >= 2
"""

AUDIENCE_CUM_CHECK = _with(FACTS_DEDUP) + """, weekly AS (
  SELECT area_code, movie_code, week_start, max(audience_cum) AS audience_cum
  FROM facts_dedup WHERE audience_cum IS NOT NULL GROUP BY ALL
), lagged AS (
  SELECT *, lag(audience_cum) OVER (PARTITION BY area_code, movie_code ORDER BY week_start) AS prev_cum
  FROM weekly
)
SELECT area_code, movie_code, week_start, audience_cum, prev_cum, prev_cum - audience_cum AS "drop"
FROM lagged WHERE audience_cum < prev_cum
"""

APPROX_TOP_TITLES = _with(FACTS_DEDUP) + """, per_title AS (
  SELECT year, quarter, title, count(*) AS est_rows FROM facts_dedup GROUP BY ALL
), per_quarter AS (SELECT year, quarter, sum(est_rows) AS n FROM per_title GROUP BY ALL)
SELECT t.year, t.quarter, t.title, t.est_rows FROM per_title t JOIN per_quarter q USING (year, quarter)
WHERE t.est_rows >= 0.01 * q.n
"""

WEEK_RANGE = """
SELECT DISTINCT show_range,
       CAST(try_strptime(substr(show_range, 1, 8), '%Y%m%d') AS DATE) AS week_start,
       CAST(try_strptime(substr(show_range, 10, 8), '%Y%m%d') AS DATE) AS week_end
FROM weekly_facts
"""

MONTH_LENGTH = """
SELECT DISTINCT request_date, CAST(day(last_day(request_date)) AS INTEGER) AS days FROM weekly_facts
"""

TARGET_DATE_TEXT = """
SELECT DISTINCT request_date, strftime(request_date, '%Y%m%d') AS target_text FROM weekly_pages
"""

THOUSANDS_FORMAT = """
SELECT DISTINCT audience, format('{:,}', audience) AS audience_text FROM quarter_totals
"""

PERIOD_LABEL = """
SELECT DISTINCT year, quarter, CAST(quarter AS VARCHAR) || '분기' AS label,
       CAST(year AS VARCHAR) || ' ' || CAST(quarter AS VARCHAR) || '분기' AS year_label
FROM quarter_totals
"""

LEGACY_TOTALS_CLEAN = _with(LEGACY_CLEAN) + "SELECT * FROM legacy_clean\n"

RANK_ROWS = f"""
SELECT area_code, year, quarter,
       CAST(row_number() OVER (PARTITION BY area_code, year, quarter {RANK}, movie_code) AS INTEGER) AS rank,
       title, movie_code, open_date, audience
FROM (SELECT DISTINCT * FROM quarter_totals)
"""

TOP_PER_PERIOD = f"SELECT * FROM ({RANK_ROWS}) WHERE rank <= 10\n"

TOP_OVERALL = """
SELECT CAST(row_number() OVER (ORDER BY audience DESC, area_code, year, quarter, title, movie_code) AS INTEGER) AS rank,
       area_code, year, quarter, title, audience
FROM (SELECT DISTINCT * FROM quarter_totals)
ORDER BY rank LIMIT 10
"""

TOTALS_SCAN = """
SELECT area_code, year, quarter, title, movie_code, open_date, audience, audience_cum, show_range,
       sales, screens FROM quarter_totals
"""

REPORT_COLUMNS = """
SELECT area_code, year, quarter, title AS movie_name, open_date AS open_day,
       audience AS audience_count, sales AS sales_amount, screens AS screen_count
FROM quarter_totals
"""

UNION_DISTINCT = """
SELECT DISTINCT area_code, title, open_date, audience FROM quarter_totals
WHERE year = 2021 AND quarter IN (1, 2, 3)
"""

TITLE_LOOKUP = """
WITH first_key AS (
  SELECT area_code, year, quarter, title FROM quarter_totals
  ORDER BY area_code, year, quarter, title LIMIT 1
)
SELECT q.area_code, q.year, q.quarter, q.title, q.movie_code, q.open_date, q.audience,
       q.audience_cum, q.show_range, q.sales, q.screens
FROM quarter_totals q JOIN first_key k
  ON q.area_code = k.area_code AND q.year = k.year AND q.quarter = k.quarter AND q.title = k.title
"""

PERIOD_SELECT = _with(TOTALS) + "SELECT * FROM totals WHERE year = 2024 AND quarter IN (1, 2, 3)\n"

COMBINED_RANKING = _with(TOTALS) + f"""
SELECT area_code, rank, title, open_date, audience, format('{{:,}}', audience) AS audience_text
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY area_code {RANK}) AS INTEGER) AS rank
      FROM (SELECT DISTINCT area_code, title, open_date, audience FROM totals
            WHERE year = 2024 AND quarter IN (1, 2, 3)))
WHERE rank <= 10
"""

COMBINED_RANKING_SUMMED = _with(TOTALS) + f"""
SELECT area_code, rank, title, open_date, audience, format('{{:,}}', audience) AS audience_text
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY area_code {RANK}) AS INTEGER) AS rank
      FROM (SELECT area_code, title, CAST(sum(audience) AS BIGINT) AS audience,
                   arg_min_null(open_date, (first_week, quarter)) AS open_date
            FROM totals WHERE year = 2024 AND quarter IN (1, 2, 3) GROUP BY area_code, title))
WHERE rank <= 10
"""

NATURAL_OUTER_JOIN = _with(TOTALS) + """,
l AS (SELECT DISTINCT area_code, title, open_date, audience FROM totals WHERE year = 2024 AND quarter = 1),
r AS (SELECT DISTINCT area_code, title, open_date, audience FROM totals WHERE year = 2024 AND quarter = 2)
SELECT coalesce(l.area_code, r.area_code) AS area_code, coalesce(l.title, r.title) AS title,
       coalesce(l.open_date, r.open_date) AS open_date, coalesce(l.audience, r.audience) AS audience,
       l.area_code IS NOT NULL AS in_left, r.area_code IS NOT NULL AS in_right
FROM l FULL OUTER JOIN r
  ON l.area_code IS NOT DISTINCT FROM r.area_code AND l.title IS NOT DISTINCT FROM r.title
 AND l.open_date IS NOT DISTINCT FROM r.open_date AND l.audience IS NOT DISTINCT FROM r.audience
"""

TOP_SAMPLE = SAMPLE + "\nSELECT area_code, year, quarter, rank, sales, screens FROM sample\n"

POSITIONAL_JOIN = TOP_SAMPLE

UNION_TAGGED = SAMPLE + """
SELECT area_code, year, quarter, rank, CAST(quarter AS VARCHAR) || '분기' AS label, sales, screens FROM sample
"""

BUBBLE = SAMPLE + """, bubbles AS (
  SELECT *, CASE WHEN max(screens) OVER w = min(screens) OVER w THEN 40.0
                 ELSE 40.0 + 360 * (screens - min(screens) OVER w) / (max(screens) OVER w - min(screens) OVER w)
            END AS size
  FROM sample WINDOW w AS (PARTITION BY area_code)
)"""

BUBBLE_SCALE = BUBBLE + "\nSELECT area_code, year, quarter, rank, screens, size FROM bubbles\n"

SALES_SCREENS_FIT = SAMPLE + "," + _fit_moments("sample", AREA_PERIOD, "sales", "screens") + """
SELECT area_code, year, quarter, n, slope * 1000000.0 AS slope_per_million,
       CASE WHEN slope IS NOT NULL THEN intercept END AS intercept, pearson_r * pearson_r AS r2
FROM lines
"""

SALES_SCREENS_CORR = SAMPLE + "," + _fit_moments("sample", AREA_PERIOD, "sales", "screens") + """
SELECT area_code, year, quarter, n, pearson_r FROM lines
"""

SALES_SCREENS_FIT_ALL = _with(TOTALS) + "," + _fit_moments("totals", AREA_PERIOD, "sales", "screens") + """
SELECT area_code, year, quarter, n, slope * 1000000.0 AS slope_per_million,
       CASE WHEN slope IS NOT NULL THEN intercept END AS intercept, pearson_r * pearson_r AS r2
FROM lines
"""

SALES_SCREENS_REPORT = BUBBLE + "," + _fit_moments("sample", AREA_PERIOD, "sales", "screens") + """
SELECT b.area_code, b.year, b.quarter, b.rank, CAST(b.quarter AS VARCHAR) || '분기' AS period_label,
       b.sales, b.screens, b.size, l.intercept + l.slope * CAST(b.sales AS DOUBLE) AS fitted, l.pearson_r
FROM bubbles b JOIN lines l USING (area_code, year, quarter)
"""

SCREENS_FIT_RESIDUALS = SAMPLE + "," + _fit_moments("sample", AREA_PERIOD, "sales", "screens") + """
SELECT t.area_code, t.year, t.quarter, t.title, t.sales, t.screens,
       l.intercept + l.slope * CAST(t.sales AS DOUBLE) AS predicted,
       CAST(t.screens AS DOUBLE) - (l.intercept + l.slope * CAST(t.sales AS DOUBLE)) AS residual,
       s.title IS NOT NULL AS in_sample
FROM totals t LEFT JOIN lines l USING (area_code, year, quarter)
LEFT JOIN sample s ON s.area_code = t.area_code AND s.year = t.year AND s.quarter = t.quarter AND s.title = t.title
"""

AUDIENCE_CORRELATIONS = _with(TOTALS) + f"""
SELECT area_code, year, quarter, count(*) AS n,
       {_corr('r_audience_screens', 'audience', 'screens')},
       {_corr('r_audience_sales', 'audience', 'sales')},
       {_corr('r_sales_screens', 'sales', 'screens')}
FROM totals GROUP BY area_code, year, quarter
"""

LOAD_MOVIE_DETAIL = _with(DETAILS) + "SELECT * FROM dimension\n"

STREAM_MOVIE_DETAIL = LOAD_MOVIE_DETAIL

DETAIL_QUARANTINE = _with(DETAILS) + "SELECT fetch_id, movie_code, reason FROM details WHERE reason IS NOT NULL\n"

DETAIL_JSON_SOURCE = _with(DETAILS) + "SELECT * FROM detail_records\n"

EXPLODE_GENRES = _with(DETAILS) + """
SELECT movie_code, CAST(unnest(generate_series(0, len(genres) - 1)) AS INTEGER) AS pos, unnest(genres) AS genre
FROM dimension
"""

GENRE_LOOKUP = _with(TOTALS, DETAILS) + """
SELECT t.area_code, t.year, t.quarter, t.title, t.movie_code, t.audience, d.genres
FROM totals t LEFT JOIN dimension d USING (movie_code)
"""

GENRE_COUNTS = _with(TOTALS, DETAILS) + """
SELECT area_code, year, quarter, genre, count(*) AS n
FROM (SELECT t.area_code, t.year, t.quarter, unnest(d.genres) AS genre
      FROM totals t JOIN dimension d USING (movie_code))
WHERE genre IS NOT NULL GROUP BY ALL
"""

CODES_WITHOUT_DETAIL = _with(TOTALS, DETAILS) + """
SELECT movie_code, count(*) AS total_rows, CAST(sum(audience) AS BIGINT) AS audience
FROM totals WHERE movie_code NOT IN (SELECT movie_code FROM dimension) GROUP BY movie_code
"""

AREA_SHARE = _with(TOTALS) + """, per_area AS (
  SELECT area_code, year, quarter, CAST(sum(audience) AS BIGINT) AS audience, count(*) AS titles
  FROM totals GROUP BY area_code, year, quarter
)
SELECT area_code, year, quarter, audience, titles,
       audience / CAST(sum(audience) OVER (PARTITION BY year, quarter) AS BIGINT) AS share
FROM per_area
"""

STREAM_PERIOD_TOTALS = LOAD_PERIOD_TOTALS
STREAM_QUARTER_RANKING = QUARTER_RANKING
STREAM_PAYLOAD_QUARANTINE = PAYLOAD_QUARANTINE
STREAM_GENRE_COUNTS = GENRE_COUNTS


# Films: one row per area, film and week, then whole runs.
FILM_WEEKS = f"""all_rows AS (
  SELECT {FACT_COLS}, 0 AS src, loaded_at AS ts FROM weekly_facts
  UNION ALL
  SELECT {FACT_COLS}, 1 AS src, fetched_at AS ts FROM page_rows
), w AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY area_code, movie_code, week_start
      ORDER BY request_date, pos, src, ts, audience DESC, sales DESC, title, screens) AS rn
    FROM all_rows WHERE week_start IS NOT NULL) WHERE rn = 1
)"""

FILM_RUNS = f"""
WITH {PAGES}, {FILM_WEEKS}, per_week AS (
  SELECT movie_code, week_start, sum(audience) AS a,
         row_number() OVER (PARTITION BY movie_code ORDER BY week_start) AS nth,
         row_number() OVER (PARTITION BY movie_code ORDER BY sum(audience) DESC, week_start) AS place
  FROM w GROUP BY movie_code, week_start
), spelling AS (
  SELECT movie_code, title,
         row_number() OVER (PARTITION BY movie_code ORDER BY count(*) DESC, title) AS place
  FROM w GROUP BY movie_code, title
)
SELECT w.movie_code, any_value(s.title) AS title, min(w.week_start) AS first_week, max(w.week_start) AS last_week,
       count(DISTINCT w.week_start) AS weeks, count(DISTINCT area_code) AS areas,
       CAST(sum(audience) AS BIGINT) AS audience, CAST(sum(sales) AS BIGINT) AS sales,
       CAST(any_value(o.a) AS BIGINT) AS opening_audience, any_value(p.week_start) AS peak_week,
       CAST(any_value(p.a) AS BIGINT) AS peak_audience, sum(audience) / nullif(any_value(o.a), 0) AS legs
FROM w JOIN spelling s ON s.movie_code = w.movie_code AND s.place = 1
  JOIN per_week o ON o.movie_code = w.movie_code AND o.nth = 1
  JOIN per_week p ON p.movie_code = w.movie_code AND p.place = 1
GROUP BY w.movie_code"""

# Each week's chart over all areas.
WEEKLY_CHART = f"""
WITH runs AS ({FILM_RUNS}), {PAGES}, {FILM_WEEKS}, films AS (
  SELECT w.week_start, w.movie_code, r.title, CAST(sum(w.audience) AS BIGINT) AS audience,
         CAST(sum(w.sales) AS BIGINT) AS sales, CAST(sum(screens) AS BIGINT) AS screens,
         count(DISTINCT area_code) AS areas
  FROM w JOIN runs r USING (movie_code) GROUP BY ALL
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY week_start ORDER BY audience DESC, title, movie_code) AS INTEGER) AS rank
  FROM films
)
SELECT a.week_start, a.rank, a.movie_code, a.title, a.audience, a.sales, a.screens, a.areas,
       b.rank AS last_rank, a.audience / nullif(b.audience, 0) - 1 AS audience_change,
       (SELECT count(*) FROM films f WHERE f.movie_code = a.movie_code AND f.week_start <= a.week_start) AS weeks,
       (SELECT CAST(sum(audience) AS BIGINT) FROM films f
        WHERE f.movie_code = a.movie_code AND f.week_start <= a.week_start) AS audience_to_date
FROM ranked a LEFT JOIN ranked b ON b.movie_code = a.movie_code AND b.week_start = a.week_start - 7"""

# Each film's ten films of a shared genre with the most similar first four weeks, by comparing all pairs.
COMPARABLE_FILMS = f"""
WITH runs AS ({FILM_RUNS}), {PAGES}, {FILM_WEEKS}, {DETAILS}, openings AS (
  SELECT r.movie_code, r.title, r.audience, list_filter(d.genres, lambda g: g IS NOT NULL) AS genres,
         CAST(coalesce(sum(w.audience) FILTER (w.week_start = r.first_week + 0), 0) AS BIGINT) AS a0,
         CAST(coalesce(sum(w.audience) FILTER (w.week_start = r.first_week + 7), 0) AS BIGINT) AS a1,
         CAST(coalesce(sum(w.audience) FILTER (w.week_start = r.first_week + 14), 0) AS BIGINT) AS a2,
         CAST(coalesce(sum(w.audience) FILTER (w.week_start = r.first_week + 21), 0) AS BIGINT) AS a3
  FROM runs r JOIN w USING (movie_code) JOIN dimension d USING (movie_code)
  WHERE r.first_week > (SELECT min(week_start) FROM w) AND r.first_week + 21 <= (SELECT max(week_start) FROM w)
  GROUP BY r.movie_code, r.title, r.audience, d.genres
), pairs AS (
  SELECT a.movie_code, b.movie_code AS match_code, b.title AS match_title, b.audience AS match_audience,
         abs(a.a0 - b.a0) + abs(a.a1 - b.a1) + abs(a.a2 - b.a2) + abs(a.a3 - b.a3) AS difference
  FROM openings a JOIN openings b ON a.movie_code <> b.movie_code AND list_has_any(a.genres, b.genres)
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY movie_code ORDER BY difference, match_code) AS INTEGER) AS rank
  FROM pairs
)
SELECT movie_code, rank, match_code, match_title, difference, match_audience FROM ranked WHERE rank <= 10"""

# Stored weeks against the entry fetched last, retries included.
CORRECT_WEEKLY_FACTS = f"""
WITH {PAGES.replace("JOIN chosen c USING (page_id)", "")}, stored AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY area_code, year, quarter, week_start, title
                                 ORDER BY request_date, pos, loaded_at, open_date NULLS LAST, audience_cum NULLS LAST,
                                          movie_code, audience, sales, screens, show_range) AS rn
    FROM weekly_facts) WHERE rn = 1
), newest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY area_code, week_start, movie_code
                                 ORDER BY fetched_at DESC, page_id DESC, pos) AS place
    FROM page_rows WHERE week_start IS NOT NULL) WHERE place = 1
)
SELECT s.area_code, s.year, s.quarter, s.week_start, s.title, s.movie_code, n.page_id, n.audience,
       coalesce(n.audience_cum, s.audience_cum) AS audience_cum, n.sales, n.screens,
       s.audience AS old_audience, s.audience_cum AS old_audience_cum, s.sales AS old_sales, s.screens AS old_screens,
       (n.audience, coalesce(n.audience_cum, s.audience_cum, -1), n.sales, n.screens)
         <> (s.audience, coalesce(s.audience_cum, -1), s.sales, s.screens) AS changed
FROM stored s JOIN newest n ON n.area_code = s.area_code AND n.week_start = s.week_start
  AND n.movie_code = s.movie_code AND n.fetched_at > s.loaded_at"""

# Calls still to make, 3,000 a day.
FETCH_PLAN = f"""
WITH {PAGES}, {DETAILS}, days AS (
  SELECT CAST(d AS DATE) AS request_date
  FROM generate_series(DATE '2019-01-01', DATE '2024-09-30', INTERVAL 1 DAY) AS s(d)
  WHERE day(d) IN (1, 8, 15, 22, 29) AND CAST(d AS DATE) <> last_day(CAST(d AS DATE))
), areas AS (
  SELECT area_code FROM weekly_pages UNION SELECT area_code FROM weekly_facts
), codes AS (
  SELECT movie_code FROM weekly_facts UNION SELECT movie_code FROM quarter_totals
  UNION SELECT movie_code FROM running_totals UNION SELECT movie_code FROM page_rows
), calls AS (
  SELECT 0 AS turn, 'weekly' AS kind, area_code, request_date, CAST(NULL AS VARCHAR) AS movie_code
  FROM areas CROSS JOIN days
  WHERE (area_code, request_date) NOT IN (SELECT (area_code, request_date) FROM weekly_facts)
    AND (area_code, request_date) NOT IN (SELECT (area_code, request_date) FROM usable)
  UNION ALL
  SELECT 1, 'detail', NULL, NULL, movie_code FROM codes
  WHERE movie_code <> '' AND movie_code NOT IN (SELECT movie_code FROM detail_records)
), numbered AS (
  SELECT *, row_number() OVER (ORDER BY turn, request_date, area_code, movie_code) AS call_no FROM calls
)
SELECT call_no, CAST((call_no + 2999) // 3000 AS INTEGER) AS day, kind, area_code, request_date, movie_code
FROM numbered"""

# New weeks folded into the running year's totals.
UPDATE_RUNNING_TOTALS = f"""
WITH {PAGES}, stored AS (
  SELECT *, row_number() OVER (PARTITION BY area_code, year, quarter ORDER BY audience DESC, title) AS rank_before
  FROM ({LEGACY_TOTALS_CLEAN.replace("quarter_totals", "running_totals")})
), weeks AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY area_code, year, quarter, week_start, title
                                 ORDER BY request_date, pos) AS rn
    FROM page_rows WHERE week_start IS NOT NULL) WHERE rn = 1
), added AS (
  SELECT w.* FROM weeks w LEFT JOIN stored s USING (area_code, year, quarter, title)
  WHERE s.title IS NULL OR w.week_start > CAST(strptime(substr(s.show_range, 1, 8), '%Y%m%d') AS DATE)
), sums AS (
  SELECT area_code, year, quarter, title, arg_min_null(movie_code, week_start) AS movie_code,
         arg_min_null(open_date, week_start) AS open_date, sum(audience) AS audience,
         arg_max_null(audience_cum, week_start) AS audience_cum, sum(sales) AS sales, sum(screens) AS screens,
         arg_max_null(show_range, week_start) AS show_range, count(*) AS n
  FROM added GROUP BY area_code, year, quarter, title
), merged AS (
  SELECT area_code, year, quarter, title,
         CASE WHEN rank_before IS NULL THEN a.movie_code ELSE s.movie_code END AS movie_code,
         CASE WHEN rank_before IS NULL THEN a.open_date ELSE s.open_date END AS open_date,
         CAST(coalesce(s.audience, 0) + coalesce(a.audience, 0) AS BIGINT) AS audience,
         CASE WHEN n IS NULL THEN s.audience_cum ELSE a.audience_cum END AS audience_cum,
         CAST(coalesce(s.sales, 0) + coalesce(a.sales, 0) AS BIGINT) AS sales,
         CAST(coalesce(s.screens, 0) + coalesce(a.screens, 0) AS BIGINT) AS screens,
         CASE WHEN n IS NULL THEN s.show_range ELSE a.show_range END AS show_range,
         coalesce(n, 0) AS weeks_added, rank_before
  FROM stored s FULL JOIN sums a USING (area_code, year, quarter, title)
)
SELECT * EXCLUDE (rank_before), CAST(row_number() OVER (PARTITION BY area_code, year, quarter
         ORDER BY audience DESC, title) AS INTEGER) AS rank, CAST(rank_before AS INTEGER) AS rank_before
FROM merged"""


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL for every query whose result SQL can state exactly."""
    names = ["quarter_ranking", "load_period_totals", "period_totals_by_code",
             "quarter_ranking_by_code", "merge_totals", "totals_sink", "history_ranking",
             "rebuild_touched_periods", "load_weekly_facts", "known_titles", "new_titles", "stream_weekly_facts",
             "payload_quarantine", "weekly_json_source", "flatten_weekly", "page_limit",
             "typed_weekly", "duplicate_fetches", "request_calendar", "missing_requests",
             "request_manifest", "drop_replayed_weeks", "compact_weekly_facts", "replay_audit",
             "period_sums", "period_latest", "period_first", "title_collisions",
             "audience_cum_check", "approx_top_titles", "week_range", "month_length",
             "target_date_text", "thousands_format", "period_label", "legacy_totals_clean",
             "rank_rows", "top_per_period", "top_overall", "totals_scan", "report_columns",
             "union_distinct", "title_lookup", "period_select", "combined_ranking",
             "combined_ranking_summed", "natural_outer_join", "top_sample", "positional_join",
             "union_tagged", "bubble_scale", "sales_screens_fit", "sales_screens_corr",
             "sales_screens_fit_all", "sales_screens_report", "screens_fit_residuals",
             "audience_correlations", "load_movie_detail", "stream_movie_detail",
             "detail_quarantine", "detail_json_source", "explode_genres", "genre_lookup",
             "genre_counts", "codes_without_detail", "stream_period_totals",
             "stream_quarter_ranking", "stream_payload_quarantine", "stream_genre_counts",
             "area_share", "film_runs", "update_running_totals", "weekly_chart", "correct_weekly_facts",
             "fetch_plan", "comparable_films"]
    g = globals()
    return {name: g[name.upper()] for name in names}
