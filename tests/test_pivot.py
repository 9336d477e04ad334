"""The genre matrix equals the genre counts laid out by hand."""

from __future__ import annotations

from marquee.plans import reports


def test_pivot_is_counts_reshaped(spark, medium_folder):
    counts = {(r.area_code, r.year, r.quarter, r.genre): r.n
              for r in reports.genre_counts(spark, medium_folder).collect()}
    wide = reports.genre_pivot(spark, medium_folder)
    genre_cols = [c for c in wide.columns if c not in ("area_code", "year", "quarter")]
    assert genre_cols == sorted({k[3] for k in counts})
    rows = wide.collect()
    assert len(rows) == len({k[:3] for k in counts})
    for r in rows:
        for g in genre_cols:
            assert r[g] == counts.get((r.area_code, r.year, r.quarter, g))


def test_report_adds_the_period_label(spark, small_folder):
    report = reports.genre_report(spark, small_folder)
    assert report.columns[:4] == ["area_code", "year", "quarter", "period_label"]
    assert {r.period_label for r in report.collect()} <= {"1분기", "2분기", "3분기", "4분기"}
