"""Stored tables, read with their declared schemas.

A data folder holds one Parquet dataset per table, ``<folder>/<name>.parquet``.
Reading with an explicit schema keeps the types fixed whatever the files say
and lets Spark prune columns and push filters into the scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.schemas import QUARTER_TOTALS, TABLES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def stream_path(folder: str, name: str) -> str:
    """The table's location as a one-match glob for a streaming file source.

    A streaming source given a plain path treats it as a folder of files; as
    a glob, the path may name a single Parquet file or a folder alike.
    """
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the stored tables by name with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(folder, name))


def weekly_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "weekly_pages")


def detail_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "detail_pages")


def weekly_facts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "weekly_facts")


def quarter_totals(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "quarter_totals")


def running_totals(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "running_totals")


def period_filter(year: int | None = None, quarters: Iterable[int] | None = None):
    """Predicate on the partition columns; ``None`` selects everything."""
    cond = F.lit(True)
    if year is not None:
        cond = cond & (F.col("year") == F.lit(year))
    if quarters is not None:
        cond = cond & F.col("quarter").isin([int(q) for q in quarters])
    return cond


def periods_filter(periods: Iterable[tuple[int, int]]):
    """Predicate selecting the listed (year, quarter) pairs; it reaches the scan as a
    pushed filter, and prunes partitions of a table partitioned by period."""
    cond = F.lit(False)
    for year, quarter in sorted(set(periods)):
        cond = cond | ((F.col("year") == F.lit(int(year))) & (F.col("quarter") == F.lit(int(quarter))))
    return cond


def totals_scan(spark: SparkSession, folder: str, year: int | None = None,
                quarters: Iterable[int] | None = None) -> DataFrame:
    """Stored legacy totals of the chosen periods, every row kept, declared types.

    The period predicate is on ``year`` and ``quarter`` so that it reaches the
    Parquet scan as a pushed filter (and prunes partitions of a partitioned
    table).
    """
    df = quarter_totals(spark, folder)
    return df.filter(period_filter(year, quarters)).select(*QUARTER_TOTALS.fieldNames())
