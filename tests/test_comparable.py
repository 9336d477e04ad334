"""Comparable films against a comparison of all pairs, on rows made up for the test."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from marquee.operators.comparable import comparable_films, openings

START = dt.date(2024, 1, 1)
WEEKS = "area_code string, movie_code string, week_start date, title string, audience long"
DETAILS = "movie_code string, genres array<string>"


def plain_matches(films, genres, k):
    found = {}
    for code, opening in films.items():
        others = sorted((sum(abs(a - b) for a, b in zip(opening, films[other])), other) for other in films
                        if other != code and set(genres[code]) & set(genres[other]) - {None})
        for rank, (difference, other) in enumerate(others[:k], 1):
            found[code, rank] = (other, difference)
    return found


@pytest.mark.parametrize("size", [8, 1000])
def test_matches_equal_a_comparison_of_all_pairs(spark, size):
    """A third of the films open alike; one genre holds nearly all, another only two."""
    draw = random.Random(3)
    films, genres = {}, {}
    for i in range(150):
        code = f"f{i:03d}"
        top = int(draw.lognormvariate(5, 2))
        films[code] = [7, 0, 0, 0] if i % 3 == 0 else [int(top * draw.random() ** week) for week in range(4)]
        genres[code] = draw.choice([["drama"], ["drama", None, "crime"], ["crime", "crime"], ["drama"]])
    genres["f001"] = genres["f002"] = ["opera"]
    genres["f004"], genres["f005"] = [None], []
    rows = [("A", code, START + dt.timedelta(7 * (week + 1)), code.upper(), audience)
            for code, opening in films.items() for week, audience in enumerate(opening) if audience or week == 0]
    rows += [("A", "early", START, "Early", 5), ("A", "late", START + dt.timedelta(28), "Late", 5)]
    details = [*genres.items(), ("early", ["drama"]), ("late", ["drama"])]
    weeks = spark.createDataFrame(rows, WEEKS)
    got = comparable_films(weeks, spark.createDataFrame(details, DETAILS), 5, size).collect()
    assert {(r.movie_code, r["rank"]): (r.match_code, r.difference) for r in got} == plain_matches(films, genres, 5)
    assert all(r.match_title == r.match_code.upper() for r in got)


def test_openings_add_up_areas_and_fill_gaps(spark):
    day = lambda n: START + dt.timedelta(n)
    weeks = spark.createDataFrame([("A", "old", day(0), "Old", 1), ("A", "new", day(7), "New", 10),
                                   ("B", "new", day(7), "New", 5), ("B", "new", day(21), "New", 3),
                                   ("B", "old", day(28), "Old", 1)], WEEKS)
    assert [tuple(r) for r in openings(weeks).collect()] == [("new", [15, 0, 3, 0])]


def test_no_weeks_give_no_matches(spark):
    assert comparable_films(spark.createDataFrame([], WEEKS), spark.createDataFrame([], DETAILS)).isEmpty()
