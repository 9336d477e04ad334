"""The running year's stored totals: folding in new weeks, and all reports over them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import genres, ranking, rollup
from marquee.plans import inputs, reports
from marquee.plans.loads import StagedBatch
from marquee.schemas import QUARTER_TOTALS
from marquee.session import fresh_dir
from marquee.sources import snapshots, tables

UPDATED_COLUMNS = ["area_code", "year", "quarter", "title", "movie_code", "open_date", "audience", "audience_cum",
                   "sales", "screens", "show_range", "weeks_added", "rank", "rank_before"]
LINE_COLUMNS = {"report": "string", "area_code": "string", "year": "int", "quarter": "int", "rank": "int",
                "label": "string", "open_date": "date", "value": "bigint", "screens": "bigint", "size": "double",
                "fitted": "double", "pearson_r": "double"}


def update_running_totals_into(spark: SparkSession, pages: DataFrame, stored: DataFrame, root: str) -> DataFrame:
    """Fold a batch of pages into the totals kept below ``root`` and return the new table.

    ``stored`` is where the first batch starts from; later ones start from the
    newest complete table below ``root``.  Each update is a new snapshot, seen only
    once it is complete.  A week that the table covers is skipped, so repeating a
    batch, after a stop or not, counts nothing twice.  Rejected pages and entries go
    to the quarantine table below ``root``.
    """
    batch = StagedBatch(spark, pages, root)
    table = f"{root}/running"
    latest = snapshots.latest_snapshot(spark, table)
    current = spark.read.parquet(latest) if latest else stored
    before = (ranking.number_rows(rollup.legacy_clean(current.select(*QUARTER_TOTALS.fieldNames())))
              .withColumnRenamed("rank", "rank_before"))
    updated = rollup.add_weeks(before, rollup.weeks_to_add(batch.rows, before))
    path = snapshots.write_snapshot(ranking.number_rows(updated).select(*UPDATED_COLUMNS), table)
    return spark.read.parquet(path)


def update_running_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The running year's totals with newly landed weeks, and each title's rank before and after."""
    return update_running_totals_into(spark, tables.weekly_pages(spark, folder),
                                      tables.running_totals(spark, folder), fresh_dir(spark, "running"))


def menu_reports(totals: DataFrame, dimension: DataFrame, year: int = reports.REPORT_YEAR) -> DataFrame:
    """The four reports over any stored totals table, as lines with a common set of columns.

    'quarter' and 'combined' are rankings, 'screens' the sales-against-screens points
    and 'genre' the titles of each genre.  The totals are cleaned once and written,
    since every report reads them; neither facts nor pages are read.
    """
    totals = rollup.legacy_as_totals(totals.select(*QUARTER_TOTALS.fieldNames())).checkpoint()
    found = {
        "quarter": ranking.quarter_ranking(totals).withColumnsRenamed({"title": "label", "audience": "value"}),
        "combined": (ranking.combined_ranking(totals, year, reports.REPORT_QUARTERS)
                     .withColumnsRenamed({"title": "label", "audience": "value"}).withColumn("year", F.lit(year))),
        "screens": (reports.screens_points(totals)
                    .withColumnsRenamed({"period_label": "label", "sales": "value"})),
        "genre": genres.genre_counts(totals, dimension).withColumnsRenamed({"genre": "label", "n": "value"}),
    }

    def lines(report: str, rows: DataFrame) -> DataFrame:
        rows = rows.withColumn("report", F.lit(report))
        return rows.select(*[(F.col(name) if name in rows.columns else F.lit(None)).cast(kind).alias(name)
                             for name, kind in LINE_COLUMNS.items()])

    return reduce(DataFrame.unionByName, [lines(*item) for item in found.items()])


def reports_from_stored_totals(spark: SparkSession, folder: str) -> DataFrame:
    """All four reports over the running year's stored totals."""
    return menu_reports(tables.running_totals(spark, folder), inputs.movie_dimension(spark, folder))
