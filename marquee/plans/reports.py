"""Report jobs: rankings, sales against screens, genres."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import quarter_label, thousands
from marquee.operators import genres, ranking, relational, rollup, stats
from marquee.plans import inputs
from marquee.plans.merge import merged_totals
from marquee.schemas import AREA_PERIOD
from marquee.sources import tables

REPORT_YEAR = 2024
REPORT_QUARTERS = (1, 2, 3)


def quarter_ranking(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Top 10 titles by audience in each area and quarter, audience formatted for display."""
    return ranking.quarter_ranking(inputs.period_totals(spark, folder), k)


def quarter_ranking_by_code(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Top 10 films per area and quarter over totals keyed by movie code."""
    return ranking.quarter_ranking_by_code(inputs.period_totals(spark, folder, "movie_code"), k)


def history_ranking(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Top 10 titles per area and quarter over legacy and newly loaded quarters together."""
    return ranking.quarter_ranking(merged_totals(spark, folder), k)


def combined_ranking(spark: SparkSession, folder: str, year: int = REPORT_YEAR,
                     quarters=REPORT_QUARTERS, k: int = 10) -> DataFrame:
    """Top 10 per area over quarters 1-3, quarter rows stacked without adding them."""
    return ranking.combined_ranking(inputs.period_totals(spark, folder), year, quarters, k)


def combined_ranking_summed(spark: SparkSession, folder: str, year: int = REPORT_YEAR,
                            quarters=REPORT_QUARTERS, k: int = 10) -> DataFrame:
    """Top 10 titles per area by audience summed over quarters 1-3."""
    return ranking.combined_ranking_summed(inputs.period_totals(spark, folder), year, quarters, k)


def area_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each area's audience, titles and share of its quarter's audience over all areas.

    Areas differ in size by orders of magnitude; the share shows how the
    audience of a quarter splits between them.  The sums per area are written
    once; those per quarter, one row for each, are joined back to them.
    """
    per_area = (inputs.period_totals(spark, folder).groupBy(*AREA_PERIOD)
                .agg(F.sum("audience").alias("audience"), F.count(F.lit(1)).alias("titles"))).checkpoint()
    quarters = per_area.groupBy("year", "quarter").agg(F.sum("audience").alias("whole"))
    # one row per quarter of the calendar, however many areas there are
    return (per_area.join(F.broadcast(quarters), ["year", "quarter"])
            .select(*AREA_PERIOD, "audience", "titles", F.try_divide("audience", "whole").alias("share")))


def rank_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct legacy total row numbered within its area and quarter.

    All rows are numbered, so no partial limit can shrink a period before
    the shuffle; the numbering is split over range slices so that one large
    area and quarter is not numbered by a single task.
    """
    rows = (tables.quarter_totals(spark, folder).distinct()
            .select("area_code", "year", "quarter", "title", "movie_code", "open_date", "audience"))
    return (ranking.number_rows(rows, order=ranking.rank_order("movie_code"))
            .select("area_code", "year", "quarter", "rank", "title", "movie_code",
                    "open_date", "audience"))


def top_per_period(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Top 10 distinct legacy total rows by audience in each area and quarter."""
    rows = tables.quarter_totals(spark, folder).distinct()
    return (ranking.top_per_period(rows, k, order=ranking.rank_order("movie_code"))
            .select("area_code", "year", "quarter", "rank", "title", "movie_code",
                    "open_date", "audience"))


def top_overall(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The 10 distinct legacy total rows with the largest audience in the whole table."""
    rows = tables.quarter_totals(spark, folder).distinct()
    order = [F.col("audience").desc(), F.col("area_code").asc(), F.col("year").asc(),
             F.col("quarter").asc(), F.col("title").asc(), F.col("movie_code").asc()]
    return (ranking.top_overall(rows, k, order)
            .select("rank", "area_code", "year", "quarter", "title", "audience"))


def top_sample(spark: SparkSession, folder: str, k: int = inputs.SAMPLE_K) -> DataFrame:
    """The 30 titles with the largest audience per area and quarter: sales and screens."""
    return inputs.top_sample(inputs.period_totals(spark, folder), k).drop("title")


def positional_join(spark: SparkSession, folder: str) -> DataFrame:
    """Sales and screens of each period's ranked sample paired by row position."""
    sample = inputs.top_sample(inputs.period_totals(spark, folder))
    left = sample.select(*AREA_PERIOD, "rank", "sales")
    right = sample.select(*AREA_PERIOD, "rank", "screens")
    return (relational.positional_join(left, right, AREA_PERIOD, "rank")
            .select(*AREA_PERIOD, "rank", "sales", "screens"))


def union_tagged(spark: SparkSession, folder: str) -> DataFrame:
    """Each quarter's sales-and-screens sample with its quarter label, all rows kept.

    The label is derived from the quarter column, which stacks every
    quarter's labelled sample in one pass instead of one union branch per
    quarter.
    """
    sample = inputs.top_sample(inputs.period_totals(spark, folder))
    return (relational.with_quarter_label(sample)
            .select(*AREA_PERIOD, "rank", "label", "sales", "screens"))


def sales_screens_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares line of screens on sales over each period's top 30 titles."""
    return stats.sales_screens_fit(inputs.top_sample(inputs.period_totals(spark, folder)))


def sales_screens_fit_all(spark: SparkSession, folder: str) -> DataFrame:
    """The same line fitted over every charted title of each period."""
    return stats.sales_screens_fit(inputs.period_totals(spark, folder))


def sales_screens_corr(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of sales and screens over each period's top 30 titles."""
    return stats.sales_screens_corr(inputs.top_sample(inputs.period_totals(spark, folder)))


def audience_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Correlations of audience, screens and sales over every title of each period."""
    pairs = {"r_audience_screens": ("audience", "screens"),
             "r_audience_sales": ("audience", "sales"),
             "r_sales_screens": ("sales", "screens")}
    return stats.pair_correlations(inputs.period_totals(spark, folder), pairs)


def bubble_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Screens of the sample points mapped onto bubble sizes 40-400 per area."""
    sample = inputs.top_sample(inputs.period_totals(spark, folder))
    return (stats.bubble_scale(sample)
            .select(*AREA_PERIOD, "rank", "screens", "size"))


def screens_points(totals: DataFrame) -> DataFrame:
    """Sample points of totals with period label, bubble size, fitted screens and correlation.

    The sample, at most 30 rows per area and quarter, is written once; its line and its
    points both read it.
    """
    sample = inputs.top_sample(totals).checkpoint()
    points = stats.apply_line(stats.bubble_scale(sample), stats.line_fit(sample))
    return points.select(*AREA_PERIOD, "rank", quarter_label("quarter").alias("period_label"),
                         "sales", "screens", "size", "fitted", "pearson_r")


def sales_screens_report(spark: SparkSession, folder: str) -> DataFrame:
    """Sample points with period label, bubble size, fitted screens and the correlation."""
    return screens_points(inputs.period_totals(spark, folder))


def screens_fit_residuals(spark: SparkSession, folder: str) -> DataFrame:
    """Each period's top-30 line applied to all its titles: predictions and residuals.

    The totals are written once, since the sample and the predictions both read them.
    """
    totals = (inputs.period_totals(spark, folder)
              .select(*AREA_PERIOD, "title", "open_date", "audience", "sales", "screens").checkpoint())
    sample = inputs.top_sample(totals)
    fits = stats.line_fit(sample)
    in_sample = sample.select(*AREA_PERIOD, "title", F.lit(True).alias("_in"))
    scored = stats.apply_line(totals.select(*AREA_PERIOD, "title", "sales", "screens"), fits,
                              out="predicted")
    return (scored.join(in_sample, [*AREA_PERIOD, "title"], "left")
            .select(*AREA_PERIOD, "title", "sales", "screens", "predicted",
                    (F.col("screens").cast("double") - F.col("predicted")).alias("residual"),
                    F.coalesce(F.col("_in"), F.lit(False)).alias("in_sample")))


def fit_confidence_band(spark: SparkSession, folder: str, n_boot: int = 1000,
                        grid: int = 100, seed: int = 0) -> DataFrame:
    """95% bootstrap band around each period's line of screens on sales, on a grid."""
    sample = inputs.top_sample(inputs.period_totals(spark, folder))
    return stats.confidence_band(sample, n_boot=n_boot, grid=grid, seed=seed)


def genre_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Each total row with its stored code's genre list."""
    return genres.genre_lookup(inputs.period_totals(spark, folder),
                               inputs.movie_dimension(spark, folder))


def explode_genres(spark: SparkSession, folder: str) -> DataFrame:
    """One row per genre element of each movie's current genre list."""
    return genres.explode_genres(inputs.movie_dimension(spark, folder))


def genre_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Charted titles per genre in each area and quarter."""
    return genres.genre_counts(inputs.period_totals(spark, folder),
                               inputs.movie_dimension(spark, folder))


def _genre_names(counts: DataFrame) -> list[str]:
    """The genres that occur in the counts, sorted: the pivot's columns.

    They become the output's column names; fixing them up front lets the pivot
    run as one aggregate.
    """
    return [r.genre for r in counts.select("genre").distinct().orderBy("genre").collect()]


def _genre_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Genre counts checkpointed once: the pivot reads them twice, for its
    columns and for its cells, and they hold one row per area, quarter and
    genre, so they are far cheaper to store than to recompute."""
    return genres.genre_counts(inputs.period_totals(spark, folder),
                               inputs.movie_dimension(spark, folder)).checkpoint()


def genre_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Genre counts as one row per area and quarter with one column per genre."""
    counts = _genre_counts(spark, folder)
    return genres.genre_pivot(counts, _genre_names(counts))


def genre_report(spark: SparkSession, folder: str) -> DataFrame:
    """The genre chart as data: per area and quarter, its label and a column per genre."""
    counts = _genre_counts(spark, folder)
    return genres.genre_report(counts, _genre_names(counts))


def codes_without_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of the totals without usable detail, with their rows and audience."""
    return genres.codes_without_detail(inputs.period_totals(spark, folder),
                                       inputs.movie_dimension(spark, folder))


def natural_outer_join(spark: SparkSession, folder: str, year: int = REPORT_YEAR) -> DataFrame:
    """Ranking triples of quarters 1 and 2 joined on all columns, nulls matching."""
    totals = inputs.period_totals(spark, folder)
    cols = ["area_code", "title", "open_date", "audience"]

    def side(q):
        return totals.filter((F.col("year") == year) & (F.col("quarter") == q)).select(*cols).distinct()

    return relational.natural_outer_join(side(1), side(2))


def period_select(spark: SparkSession, folder: str, year: int = REPORT_YEAR,
                  quarters=REPORT_QUARTERS) -> DataFrame:
    """Totals of the chosen quarters of one year."""
    return relational.period_select(inputs.period_totals(spark, folder), year, quarters)


def union_distinct(spark: SparkSession, folder: str, year: int = 2021,
                   quarters=REPORT_QUARTERS) -> DataFrame:
    """Legacy quarters of a year stacked on (area, title, release date, audience), deduplicated."""
    cols = ["area_code", "title", "open_date", "audience"]
    parts = [tables.totals_scan(spark, folder, year, [q]).select(*cols) for q in quarters]
    return relational.union_distinct(*parts)


def report_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy totals projected and renamed to the report labels."""
    return relational.report_columns(tables.quarter_totals(spark, folder))


def title_lookup(spark: SparkSession, folder: str, area_code: str | None = None,
                 year: int | None = None, quarter: int | None = None,
                 title: str | None = None) -> DataFrame:
    """Stored rows of one title in one area and quarter; defaults to the first stored key."""
    totals = tables.quarter_totals(spark, folder)
    if None in (area_code, year, quarter, title):
        first = (totals.select("area_code", "year", "quarter", "title")
                 .orderBy("area_code", "year", "quarter", "title").limit(1).collect())
        if not first:
            return totals.limit(0)
        area_code, year, quarter, title = first[0]
    return relational.title_lookup(totals, area_code, year, quarter, title)


def legacy_totals_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy totals collapsed to one row per area, quarter and title."""
    return rollup.legacy_clean(tables.quarter_totals(spark, folder))


def thousands_format(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct audience value with its comma-grouped display text."""
    return (tables.quarter_totals(spark, folder).select("audience").distinct()
            .select("audience", thousands("audience").alias("audience_text")))


def period_label(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored period with its chart label and year label."""
    return (tables.quarter_totals(spark, folder).select("year", "quarter").distinct()
            .select("year", "quarter", quarter_label("quarter").alias("label"))
            .withColumn("year_label", F.concat_ws(" ", F.col("year").cast("string"), "label")))
