"""Film runs, forecasts, updates of running totals and reports over stored ones."""

from __future__ import annotations

import datetime as dt
import math

from marquee.operators import films
from marquee.plans import films as film_jobs
from marquee.plans import reports, running
from tests.fixtures import entry, golden_facts

D = dt.date.fromisoformat


def test_film_run(spark):
    """Delta (made up) opens on 1,200 and peaks a week later, in the next quarter."""
    facts = golden_facts(spark).unionByName(golden_facts(spark, "B"))
    weeks = films.counted_weeks(facts.unionByName(facts), spark.createDataFrame([], facts.withColumnRenamed(
        "loaded_at", "fetched_at").schema))
    run = films.film_runs(weeks).where("title = 'Delta'").first()
    assert (run.first_week, run.last_week, run.weeks, run.areas) == (D("2019-03-25"), D("2019-04-01"), 2, 2)
    assert (run.audience, run.opening_audience, run.peak_week, run.peak_audience) == (6400, 2400, D("2019-04-01"), 4000)
    assert math.isclose(run.legs, 6400 / 2400)


def test_forecast_beats_last_week(spark, medium_folder):
    rows = film_jobs.audience_forecast(spark, medium_folder).collect()
    assert min(r.target_week for r in rows) >= film_jobs.FORECAST_START
    assert all(r.predicted >= 0 and math.isfinite(r.predicted) for r in rows)
    known = [r for r in rows if r.audience is not None]
    error = lambda of: sum(abs(math.log1p(of(r)) - math.log1p(r.audience)) for r in known) / len(known)
    assert error(lambda r: r.predicted) <= 0.9 * error(lambda r: r.last_audience)
