"""Film jobs over all areas and quarters: whole runs, charts, forecasts and comparable films."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import comparable, films
from marquee.plans import inputs
from marquee.sources import tables

FORECAST_START = dt.date(2024, 7, 1)


def _weeks(spark: SparkSession, folder: str) -> DataFrame:
    """The counted weeks of every film, written once since the jobs read them several times."""
    return films.counted_weeks(tables.weekly_facts(spark, folder),
                               inputs.page_batch(spark, folder).rows).checkpoint()


def film_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Each film's opening, peak, length, total audience and staying power."""
    return films.film_runs(_weeks(spark, folder))


def weekly_chart(spark: SparkSession, folder: str) -> DataFrame:
    """Each week's chart over all areas, with changes from the week before."""
    return films.weekly_chart(_weeks(spark, folder))


def audience_forecast(spark: SparkSession, folder: str, start: dt.date = FORECAST_START) -> DataFrame:
    """Each charted film's audience in the following week, per area, to plan screens by."""
    return films.next_week_audience(_weeks(spark, folder), start)


def comparable_films(spark: SparkSession, folder: str) -> DataFrame:
    """Each film's ten films of a shared genre with the most similar first four weeks, to judge its further run."""
    return comparable.comparable_films(_weeks(spark, folder), inputs.movie_dimension(spark, folder))
