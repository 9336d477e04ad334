"""Selections, projections, joins and set operations over totals and facts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions import quarter_label
from marquee.schemas import AREA_PERIOD, AREA_PERIOD_TITLE

# Report labels of the totals columns.  The chart labels are Korean:
# 영화이름 (movie name), 개봉일 (opening day), 관객수 (audience count),
# 매출액 (sales amount), 스크린수 (screen count); these are their ASCII names.
REPORT_LABELS = {
    "title": "movie_name",
    "open_date": "open_day",
    "audience": "audience_count",
    "sales": "sales_amount",
    "screens": "screen_count",
}


def title_lookup(totals: DataFrame, area_code: str, year: int, quarter: int,
                 title: str) -> DataFrame:
    """Rows of one title in one area and quarter, by exact equality.

    Values are bound as literals, never spliced into SQL text, so quotes in
    titles need no escaping; the equality filters reach the Parquet scan.
    """
    return totals.filter((F.col("area_code") == F.lit(area_code)) & (F.col("year") == F.lit(year))
                         & (F.col("quarter") == F.lit(quarter)) & (F.col("title") == F.lit(title)))


def period_select(totals: DataFrame, year: int, quarters: Sequence[int]) -> DataFrame:
    """Rows of the chosen quarters of one year, unchanged."""
    return totals.filter((F.col("year") == F.lit(year))
                         & F.col("quarter").isin([int(q) for q in quarters]))


def report_columns(df: DataFrame, mapping: Mapping[str, str] = REPORT_LABELS,
                   keep: Sequence[str] = AREA_PERIOD) -> DataFrame:
    """Keep ``keep`` as they are, then the mapped columns under their new names."""
    return df.select(*keep, *[F.col(src).alias(dst) for src, dst in mapping.items()])


def positional_join(left: DataFrame, right: DataFrame, by: Sequence[str],
                    position: str = "rank") -> DataFrame:
    """Full outer join on group keys and row position; a missing side stays null."""
    return left.join(right, [*by, position], "full")


def natural_outer_join(left: DataFrame, right: DataFrame,
                       indicator: tuple[str, str] = ("in_left", "in_right")) -> DataFrame:
    """Full outer join on all shared columns, nulls matching nulls.

    Each side is tagged with an indicator; shared keys are coalesced, so a
    tuple held by both sides appears once.
    """
    shared = [c for c in left.columns if c in right.columns]
    lt = left.withColumn(indicator[0], F.lit(True)).alias("_l")
    rt = right.withColumn(indicator[1], F.lit(True)).alias("_r")
    cond = [F.col(f"_l.{c}").eqNullSafe(F.col(f"_r.{c}")) for c in shared]
    joined = lt.join(rt, cond, "full")
    return joined.select(*[F.coalesce(F.col(f"_l.{c}"), F.col(f"_r.{c}")).alias(c) for c in shared],
                         F.coalesce(F.col(f"_l.{indicator[0]}"), F.lit(False)).alias(indicator[0]),
                         F.coalesce(F.col(f"_r.{indicator[1]}"), F.lit(False)).alias(indicator[1]))


def union_distinct(*dfs: DataFrame) -> DataFrame:
    """Stack frames by column name and collapse identical rows (nulls equal)."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df)
    return out.distinct()


def union_tagged(parts: Mapping[str, DataFrame], label: str = "label") -> DataFrame:
    """Stack labelled frames, every row kept."""
    frames = [df.withColumn(label, F.lit(name)) for name, df in parts.items()]
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def with_quarter_label(df: DataFrame, label: str = "label") -> DataFrame:
    """Tag each row with its quarter's chart label, e.g. '1분기'."""
    return df.withColumn(label, quarter_label("quarter"))


def known_rows(batch: DataFrame, stored: DataFrame, key: Sequence[str] = AREA_PERIOD_TITLE
               ) -> DataFrame:
    """Batch rows whose key is already stored (left semi join on the exact key)."""
    return batch.join(stored.select(*key), list(key), "left_semi")


def new_rows(batch: DataFrame, stored: DataFrame, key: Sequence[str] = AREA_PERIOD_TITLE
             ) -> DataFrame:
    """Batch rows whose key is not stored (left anti join on the exact key)."""
    return batch.join(stored.select(*key), list(key), "left_anti")
