"""Merging a batch rollup into the stored legacy totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import rollup
from marquee.plans import inputs
from marquee.schemas import TOTALS_COLUMNS
from marquee.sources import tables


def merged_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy totals (cleaned) upserted with the batch totals rebuilt from the facts.

    The batch is always rebuilt from the stored facts plus the page batch, so
    applying it twice gives the same rows as applying it once.
    """
    existing = rollup.legacy_as_totals(tables.quarter_totals(spark, folder))
    batch = inputs.period_totals(spark, folder)
    return rollup.merge_totals(existing, batch).select(*TOTALS_COLUMNS)
