"""Split numbering: a large group spread over many slices numbers like one window."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from marquee.operators.ranking import number_rows, rank_order, rank_rows

DDL = "area_code string, year int, quarter int, title string, movie_code string, " \
      "open_date date, audience bigint"


def _rows():
    rnd = random.Random(7)
    rows = []
    # One area and quarter holds most rows; audiences repeat so the title,
    # release date and code tie-breaks decide, and some dates are null.
    for i in range(3000):
        rows.append(("HOT", 2024, 1, f"t{rnd.randrange(400):03d}", f"c{i:05d}",
                     None if i % 11 == 0 else dt.date(2024, 1, 1 + i % 28),
                     rnd.randrange(50) * 1000))
    for area in ("A", "B"):
        for i in range(25):
            rows.append((area, 2024, 2, f"s{i:02d}", f"d{i:02d}", dt.date(2024, 4, 1), i % 4))
    rows.append(("C", 2023, 4, "only", "z1", None, 5))
    rows.append((None, 2023, 4, "no area", "z2", None, 9))
    rows.append((None, 2023, 4, "no area 2", "z3", None, 9))
    return rows


def _brute_force(rows):
    """Sort each group in Python and number it 1, 2, 3 ..."""
    groups = {}
    for r in rows:
        groups.setdefault(r[:3], []).append(r)
    out = {}
    for key, members in groups.items():
        members.sort(key=lambda r: (-r[6], r[3], r[5] is None, r[5] or dt.date.min, r[4]))
        for i, r in enumerate(members, 1):
            out[(key, r[4])] = i
    return out


def test_split_numbering_matches_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, DDL)
    got = number_rows(df, order=rank_order("movie_code"), slices=16).collect()
    assert len(got) == len(rows)
    expected = _brute_force(rows)
    assert {((r.area_code, r.year, r.quarter), r.movie_code): r.rank for r in got} == expected
    hot = sorted(r.rank for r in got if r.area_code == "HOT")
    assert hot == list(range(1, 3001))


def test_split_numbering_equals_window(spark):
    df = spark.createDataFrame(_rows(), DDL)
    order = rank_order("movie_code")
    split = number_rows(df, order=order, slices=5)
    window = rank_rows(df, order=order)
    cols = ["area_code", "year", "quarter", "movie_code", "rank"]
    assert split.select(*cols).exceptAll(window.select(*cols)).count() == 0
    assert window.select(*cols).exceptAll(split.select(*cols)).count() == 0


def test_hot_group_spreads_over_slices(spark):
    df = spark.createDataFrame(_rows(), DDL)
    ranged = df.repartitionByRange(16, "area_code", *rank_order("movie_code"))
    per_slice = (ranged.withColumn("s", F.spark_partition_id())
                 .filter(F.col("area_code") == "HOT").groupBy("s").count().collect())
    assert len(per_slice) > 8
    assert max(r["count"] for r in per_slice) < 3000 // 4
