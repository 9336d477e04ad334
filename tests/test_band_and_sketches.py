"""Bootstrap band against an independent bootstrap; sketches against exact counts."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.operators import stats
from marquee.plans import inputs


def _numpy_band(x, y, grid_x, n_boot, rng):
    n = len(x)
    vals = []
    for _ in range(n_boot):
        idx = rng.integers(0, n, n)
        xs, ys = x[idx], y[idx]
        if np.all(xs == xs[0]):
            continue
        s, a = np.polyfit(xs, ys, 1)
        vals.append(a + s * grid_x)
    vals = np.array(vals)
    return np.percentile(vals, 2.5, axis=0), np.percentile(vals, 97.5, axis=0)


def test_band_matches_independent_bootstrap(spark, small_folder):
    sample = inputs.top_sample(inputs.period_totals(spark, small_folder)).cache()
    periods = sample.groupBy("area_code", "year", "quarter").count() \
        .filter("count >= 20").orderBy("area_code", "year", "quarter").limit(3).collect()
    keys = [(p.area_code, p.year, p.quarter) for p in periods]
    band = stats.confidence_band(sample, n_boot=1000, grid=100, seed=7).cache()
    for area, year, quarter in keys:
        pts = sample.filter((F.col("area_code") == area) & (F.col("year") == year)
                            & (F.col("quarter") == quarter)).collect()
        x = np.array([float(p.sales) for p in pts])
        y = np.array([float(p.screens) for p in pts])
        rows = sorted(band.filter((F.col("area_code") == area) & (F.col("year") == year)
                                  & (F.col("quarter") == quarter)).collect(),
                      key=lambda r: r.grid_index)
        assert len(rows) == 100
        gx = np.array([r.x for r in rows])
        assert gx[0] == pytest.approx(x.min()) and gx[-1] == pytest.approx(x.max())
        # A long independent bootstrap stands for the resampling distribution itself;
        # two 1000-resample runs differ from each other by up to about 10% of the width.
        lo, hi = _numpy_band(x, y, gx, 20000, np.random.default_rng(1))
        slope, intercept = np.polyfit(x, y, 1)
        for r, l, h, xv in zip(rows, lo, hi, gx):
            tol = 0.1 * (h - l) + 1e-9
            assert abs(r.lo - l) <= tol and abs(r.hi - h) <= tol
            assert r.fit == pytest.approx(intercept + slope * xv, rel=1e-6, abs=1e-9)


def test_band_is_repeatable(spark, small_folder):
    sample = inputs.top_sample(inputs.period_totals(spark, small_folder))
    a = stats.confidence_band(sample, n_boot=200, grid=5, seed=3).orderBy(
        "area_code", "year", "quarter", "grid_index").collect()
    b = stats.confidence_band(sample.repartition(7), n_boot=200, grid=5, seed=3).orderBy(
        "area_code", "year", "quarter", "grid_index").collect()
    assert a == b
