"""Tables published by manifest: stopped writes, untouched files, empty results.  All rows are made up for the test."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest

from marquee.plans import audits, reports
from marquee.schemas import TOTALS
from marquee.sources.periods import PeriodTable
from tests.fixtures import entry, page_body

REQ, AT = dt.date(2024, 7, 1), dt.datetime(2024, 7, 2, 10)
RANGE = "20240701~20240707"


def page(i, area, *entries, hours=0):
    return i, area, REQ, AT + dt.timedelta(hours=hours), 200, page_body(RANGE, list(entries))


def total(area, year, title, audience):
    return area, year, 3, title, "1", None, audience, audience, audience, 1, RANGE, REQ, REQ


def titles(df):
    return sorted((r.area_code, r.year, r.title, r.audience) for r in df.collect())


def test_readers_see_whole_periods_whenever_a_write_stops(spark, scratch, monkeypatch):
    rows = lambda *found: spark.createDataFrame(list(found), TOTALS)
    table = PeriodTable(spark, scratch, TOTALS)
    assert table.read().count() == 0 and not table.exists()
    table.replace(rows(total("A", 2023, "Old", 1), total("A", 2024, "Old", 2), total("B", 2024, "Old", 3)))
    old = titles(table.read())
    new = rows(total("A", 2024, "New", 5))
    for step in ("_write_files", "_written_parts", "_publish"):
        done = getattr(PeriodTable, step)
        for before in (True, False) if step != "_publish" else (True,):
            def stop(*args, **kwargs):
                if not before:
                    done(*args, **kwargs)
                raise OSError("stopped")
            monkeypatch.setattr(PeriodTable, step, stop)
            with pytest.raises(OSError):
                table.replace(new, [(2024, 3)])
            monkeypatch.setattr(PeriodTable, step, done)
            assert titles(table.read()) == old
    # a manifest that was not renamed into place is not one
    Path(scratch, "_manifests", "x.draft").write_text("{")
    assert titles(table.read()) == old
    for _ in range(2):
        table.replace(new, [(2024, 3)])
        assert titles(table.read()) == [("A", 2023, "Old", 1), ("A", 2024, "New", 5)]


def files(root):
    return {str(p): p.stat().st_mtime_ns for p in Path(root).rglob("*.parquet")}


@pytest.mark.parametrize("job", [reports.quarter_ranking, reports.genre_report, audits.duplicate_fetches])
def test_each_body_is_decoded_once(spark, small_folder, job):
    plan = job(spark, small_folder)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(StructField(boxOfficeResult") <= 1
