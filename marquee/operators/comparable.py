"""Films whose first weeks ran alike, found without comparing every film with every other.

Films of a genre are cut into blocks of similar openings.  A film's block already
holds near neighbours; the farthest of those it needs is its reach.  Only blocks with a
corner within that reach are then searched, so the answer is exact.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.films import usual_titles
from marquee.operators.genres import explode_genres
from marquee.operators.ranking import number_rows, rank_rows

WEEKS = 4
BLOCK = 128


def openings(weeks: DataFrame) -> DataFrame:
    """Each film's audience over all areas in its first four weeks, as the array ``opening``.

    ``weeks`` are counted weeks.  Films charted in the very first week may have opened
    before it, and the latest ones have not run for four weeks; both are left out.
    """
    earliest, latest = weeks.agg(F.min("week_start"), F.max("week_start")).first()
    per_week = weeks.groupBy("movie_code", "week_start").agg(F.sum("audience").alias("audience"))
    first = F.min("week_start").over(Window.partitionBy("movie_code"))
    audience = [F.coalesce(F.sum(F.when(F.col("day") == 7 * i, F.col("audience"))), F.lit(0)) for i in range(WEEKS)]
    return (per_week.withColumn("first", first)
            .where((F.col("first") > F.lit(earliest)) & (F.date_add("first", 7 * (WEEKS - 1)) <= F.lit(latest)))
            .withColumn("day", F.datediff("week_start", "first"))
            .groupBy("movie_code").agg(F.array(*audience).alias("opening")))


def _difference(one: Column, other: Column) -> Column:
    return reduce(add, [F.abs(one[i] - other[i]) for i in range(WEEKS)])


def _blocks(members: DataFrame, k: int, size: int) -> DataFrame:
    """Distinct openings of each genre with their first codes, in blocks of similar size and course.

    Of films with equal openings only the first ``k`` + 1 codes can be among anyone's
    ``k`` matches, since ties go to the smaller code.
    """
    alike = ["genre", "opening"]
    points = (rank_rows(members, alike, [F.col("movie_code")]).where(F.col("rank") <= k + 1)
              .groupBy(*alike).agg(F.collect_list("movie_code").alias("codes")))
    total = reduce(add, [F.col("opening")[i] for i in range(WEEKS)])
    # steps of a tenth in size, then by the share of the first week
    order = [F.floor(F.log1p(F.greatest(total, F.lit(0)).cast("double")) * 10),
             F.try_divide(F.col("opening")[0].cast("double"), total), F.col("opening")]
    return (number_rows(points, ["genre"], order)
            .select(*alike, "codes", F.floor((F.col("rank") - 1) / size).alias("block")))


def nearest_openings(members: DataFrame, k: int, size: int = BLOCK) -> DataFrame:
    """For each genre and distinct opening the ``k`` + 1 films nearest to it, itself included.

    ``members`` has genre, movie_code and opening.  Returns genre, opening, match_code
    and difference.  Every opening is tested against the limits of its genre's blocks,
    but against single films only in the blocks that its reach touches.
    """
    points = _blocks(members, k, size).checkpoint()
    limits = [edge(F.col("opening")[i]).alias(f"{name}{i}") for i in range(WEEKS)
              for name, edge in (("low", F.min), ("high", F.max))]
    blocks = (points.groupBy("genre", "block")
              .agg(*limits, F.collect_list(F.struct("opening", "codes")).alias("films")).checkpoint())
    # null, so without a limit, in a block of k films or fewer
    reach = F.get(F.sort_array(F.transform("films", lambda film: _difference(film.opening, F.col("opening")))), F.lit(k))
    asked = (points.select("genre", "block", "opening").join(blocks, ["genre", "block"])
             .select("genre", "opening", F.coalesce(reach, F.lit(2**63 - 1)).alias("reach")))
    gap = reduce(add, [F.greatest(F.col(f"low{i}") - F.col("opening")[i], F.col("opening")[i] - F.col(f"high{i}"),
                                  F.lit(0)) for i in range(WEEKS)])
    near = F.filter("films", lambda film: _difference(film.opening, F.col("opening")) <= F.col("reach"))
    found = (asked.join(blocks.withColumnRenamed("genre", "_genre"), (F.col("genre") == F.col("_genre"))
                        & (gap <= F.col("reach")))
             .select("genre", "opening", F.explode(near).alias("film"))
             .select("genre", "opening", _difference(F.col("film.opening"), F.col("opening")).alias("difference"),
                     F.explode("film.codes").alias("match_code")))
    return (rank_rows(found, ["genre", "opening"], [F.col("difference"), F.col("match_code")])
            .where(F.col("rank") <= k + 1).drop("rank"))


def comparable_films(weeks: DataFrame, dimension: DataFrame, k: int = 10, size: int = BLOCK) -> DataFrame:
    """Each film's ``k`` films of a shared genre with the least difference over their first four weeks.

    ``weeks`` are counted weeks, a written table, since they are read several times;
    ``dimension`` gives the genre lists.  The difference adds up the absolute weekly
    ones; ties go to the smaller code.  Films without a genre or without others in it have no rows.
    """
    genres = explode_genres(dimension).where("genre is not null").select("movie_code", "genre").distinct()
    members = openings(weeks).join(genres, "movie_code").checkpoint()
    pairs = (members.join(nearest_openings(members, k, size), ["genre", "opening"])
             .where("movie_code != match_code").select("movie_code", "match_code", "difference").distinct())
    best = rank_rows(pairs, ["movie_code"], [F.col("difference"), F.col("match_code")]).where(F.col("rank") <= k)
    runs = (weeks.groupBy("movie_code").agg(F.sum("audience").alias("match_audience"))
            .join(usual_titles(weeks).withColumnRenamed("title", "match_title"), "movie_code")
            .withColumnRenamed("movie_code", "match_code"))
    return best.join(runs, "match_code").select(
        "movie_code", "rank", "match_code", "match_title", "difference", "match_audience")
