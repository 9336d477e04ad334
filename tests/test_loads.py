"""Written tables: reruns, restarts, partition rewrites and streams in any order."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from marquee.plans import inputs
from marquee.schemas import TOTALS_COLUMNS
from marquee.sources import tables
from marquee.streaming import jobs as streams
from tests.compare import rows_of_spark


def _same(a, b):
    assert sorted(rows_of_spark(a), key=repr) == sorted(rows_of_spark(b), key=repr)


@pytest.fixture
def landing(spark, small_folder, scratch):
    """The page table split into files that land in reverse request order."""
    pages = tables.weekly_pages(spark, small_folder)
    path = f"{scratch}/landing"
    ordered = pages.withColumn("_part", F.dense_rank().over(Window.orderBy(F.col("request_date").desc())))
    ordered.withColumn("_part", F.col("_part") % 5).repartition(5, "_part").drop("_part") \
        .write.parquet(path)
    return path


def test_stream_equals_batch_in_any_split(spark, small_folder, scratch, landing):
    stored = tables.weekly_facts(spark, small_folder)
    s = streams.run_page_stream(spark, landing, stored, f"{scratch}/stream", max_files_per_trigger=1)
    pages = tables.weekly_pages(spark, small_folder)
    batch_totals = inputs.totals_from(stored, inputs.PageBatch(pages).rows).select(*TOTALS_COLUMNS)
    _same(s.totals.read(), batch_totals)
    batch_facts = inputs.new_fact_rows(inputs.PageBatch(pages).rows, stored)
    _same(s.facts.read().select(*batch_facts.columns), batch_facts)
    rejects = inputs.PageBatch(pages).rejects()
    _same(s.quarantine.read().select(*rejects.columns), rejects)


def test_stream_restarts_from_checkpoint(spark, small_folder, scratch):
    pages = tables.weekly_pages(spark, small_folder)
    stored = tables.weekly_facts(spark, small_folder)
    landing = f"{scratch}/landing"
    pages.filter("request_date >= DATE'2024-08-01'").write.parquet(f"{landing}/late")
    root = f"{scratch}/stream"
    streams.run_page_stream(spark, f"{landing}/*", stored, root)
    pages.filter("request_date < DATE'2024-08-01'").write.parquet(f"{landing}/early")
    s = streams.run_page_stream(spark, f"{landing}/*", stored, root)
    expected = inputs.totals_from(stored, inputs.PageBatch(pages).rows).select(*TOTALS_COLUMNS)
    _same(s.totals.read(), expected)
    rejects = inputs.PageBatch(pages).rejects()
    _same(s.quarantine.read().select(*rejects.columns), rejects)
