"""Checking stored weeks against figures that the source published later."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FIGURES = ["audience", "audience_cum", "sales", "screens"]
FILM_WEEK = ["area_code", "week_start", "movie_code"]


def newest_entries(rows: DataFrame) -> DataFrame:
    """The entry fetched last per area, week and film; ties: larger page id, then smaller position."""
    order = [F.col("fetched_at"), F.col("page_id"), (-F.col("pos")).alias("later")]
    return (rows.where("week_start is not null").groupBy(*FILM_WEEK)
            .agg(F.max(F.struct(*order, *FIGURES)).alias("newest")))


def with_newest_entry(stored: DataFrame, entries: DataFrame) -> DataFrame:
    """Stored rows with their film's ``newest`` entry of the week, or null.

    Both sides lie by area and week, so grouping them by film needs no further
    shuffle, where a join would send every stored row again.
    """
    place = ["area_code", "week_start"]
    rest = [name for name in stored.columns if name not in FILM_WEEK]
    row = F.struct(*rest)
    left = stored.select(*FILM_WEEK, row.alias("row"), F.lit(None).cast(entries.schema["newest"].dataType).alias("newest"))
    right = (entries.where("area_code is not null and movie_code is not null").repartition(*place)
             .select(*FILM_WEEK, F.lit(None).cast(left.schema["row"].dataType).alias("row"), "newest"))
    films = (left.unionByName(right).groupBy(*FILM_WEEK)
             .agg(F.collect_list("row").alias("rows"), F.max("newest").alias("newest")))
    return films.select(*FILM_WEEK, "newest", F.inline("rows")).select(*stored.columns, "newest")


def corrected_weeks(stored: DataFrame, rows: DataFrame) -> DataFrame:
    """Stored fact rows with the figures of entries that were fetched after they were loaded.

    Adds ``page_id``, null for rows without such an entry, the figures before as
    ``old_`` columns, and ``changed``.  A missing lifetime audience replaces nothing, and a film
    that a later chart leaves out stays.
    """
    both = with_newest_entry(stored, newest_entries(rows))
    newer = F.col("newest.fetched_at") > F.col("loaded_at")
    new = {name: F.when(newer, F.col(f"newest.{name}")) for name in FIGURES}
    changed = reduce(or_, [~F.coalesce(new[name], F.col(name)).eqNullSafe(F.col(name)) for name in FIGURES])
    return both.select(
        *[F.coalesce(new[name], F.col(name)).alias(name) if name in new else F.col(name) for name in stored.columns],
        F.when(newer, F.col("newest.page_id")).alias("page_id"),
        *[F.col(name).alias(f"old_{name}") for name in FIGURES], changed.alias("changed"))
