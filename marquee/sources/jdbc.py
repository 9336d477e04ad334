"""Relational stores over JDBC: reading and writing quarter totals.

A totals table kept in a relational database (one row per area, quarter
and title) is read in parallel by splitting on ``year``: Spark issues one
range query per partition, each with the period predicate pushed into its
WHERE clause.  Writes only fill a staging table; moving its rows into the
target is left to the database, in one transaction.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from marquee.schemas import QUARTER_TOTALS
from marquee.sources.tables import period_filter


def read_totals(spark: SparkSession, url: str, table: str, properties: dict[str, str],
                year: int | None = None, quarters: Iterable[int] | None = None,
                years: tuple[int, int] = (2000, 2100), partitions: int = 16) -> DataFrame:
    """Read a totals table with parallel range reads on ``year``.

    ``years`` bounds the partition stride only; rows outside it are still
    read (by the first and last partitions).  The period filter is pushed
    down to the database.
    """
    df = spark.read.jdbc(url, table, column="year", lowerBound=years[0],
                         upperBound=years[1], numPartitions=partitions,
                         properties=properties)
    cols = QUARTER_TOTALS.fieldNames()
    return df.filter(period_filter(year, quarters)).select(*cols)


def write_totals(df: DataFrame, url: str, staging_table: str, properties: dict[str, str],
                 partitions: int = 8) -> None:
    """Load rows into a staging table that the database then swaps into the target.

    Spark's JDBC writer commits per partition, so it writes only to a
    staging table; moving the staged periods into the target is one
    database transaction run by the caller's database tooling.
    """
    (df.repartition(partitions, "year", "quarter").write
     .mode("overwrite").option("truncate", "true")
     .jdbc(url, staging_table, properties=properties))
