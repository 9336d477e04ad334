"""Genre enrichment: totals joined to the movie dimension, counted per period.

The reference design fetched the genre list once per stored row over HTTP;
here the dimension is a table and enrichment is one equi-join that Spark
plans as a broadcast when the dimension is small and as a sort-merge join
(with adaptive skew splitting) when it is not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions import quarter_label
from marquee.schemas import AREA_PERIOD


def genre_lookup(totals: DataFrame, dimension: DataFrame) -> DataFrame:
    """Each total row with its code's genre list, null when the code has no detail."""
    return (totals.join(dimension.select("movie_code", "genres"), "movie_code", "left")
            .select("area_code", "year", "quarter", "title", "movie_code", "audience", "genres"))


def explode_genres(dimension: DataFrame) -> DataFrame:
    """One row per element of each movie's genre list, with its 0-based position."""
    return (dimension.select("movie_code", F.posexplode("genres").alias("pos", "genre"))
            .select("movie_code", F.col("pos").cast("int").alias("pos"), "genre"))


def genre_counts(totals: DataFrame, dimension: DataFrame) -> DataFrame:
    """Titles per genre in each area and quarter, once per genre element a title carries.

    Total rows are first counted per (area, quarter, code), so the join sees
    one row per code and period instead of one per title; repeated genre
    elements count each time and null elements nowhere.
    """
    per_code = (totals.groupBy(*AREA_PERIOD, "movie_code")
                .agg(F.count(F.lit(1)).alias("_rows")))
    genres = explode_genres(dimension).filter(F.col("genre").isNotNull())
    return (per_code.join(genres, "movie_code", "inner")
            .groupBy(*AREA_PERIOD, "genre")
            .agg(F.sum("_rows").alias("n")))


def genre_pivot(counts: DataFrame, genres: list[str] | None = None) -> DataFrame:
    """One row per area and quarter, one column per genre; an absent count is null.

    Passing ``genres`` fixes the column set and saves the job Spark runs to
    find the distinct values; without it Spark finds them itself (bounded by
    ``spark.sql.pivotMaxValues``).
    """
    grouped = counts.groupBy(*AREA_PERIOD)
    pivoted = grouped.pivot("genre", genres) if genres is not None else grouped.pivot("genre")
    return pivoted.agg(F.sum("n"))


def genre_report(counts: DataFrame, genres: list[str] | None = None) -> DataFrame:
    """The genre matrix of a chart: period label first, then one column per genre."""
    wide = genre_pivot(counts, genres)
    rest = [c for c in wide.columns if c not in AREA_PERIOD]
    return wide.select(*AREA_PERIOD, quarter_label("quarter").alias("period_label"), *rest)


def codes_without_detail(totals: DataFrame, dimension: DataFrame) -> DataFrame:
    """Codes kept by the totals that the dimension lacks, with their rows and audience."""
    per_code = (totals.groupBy("movie_code")
                .agg(F.count(F.lit(1)).alias("total_rows"), F.sum("audience").alias("audience")))
    return per_code.join(dimension.select("movie_code"), "movie_code", "left_anti")
