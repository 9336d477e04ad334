"""Physical plans: built-in expressions only, top-k limits before shuffles, pushdown."""

from __future__ import annotations

import pytest

from marquee.operators import corrections, dedup
from marquee.plans import audits, inputs, reports
from marquee.sources import tables
from marquee.sources.weekly_pages import flatten, parse_pages, typed, usable_pages, with_entry_reason


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def fixed_plans(spark):
    """Plans as first made, so that their text shows every shuffle."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def page_rows(spark, folder):
    return typed(with_entry_reason(flatten(usable_pages(parse_pages(tables.weekly_pages(spark, folder))))))


@pytest.mark.parametrize("job", [reports.quarter_ranking, reports.genre_counts,
                                 reports.sales_screens_report, reports.combined_ranking,
                                 audits.drop_replayed_weeks, reports.audience_correlations])
def test_no_python_udf(spark, small_folder, job):
    text = plan_text(job(spark, small_folder))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "PythonUDF"):
        assert node not in text


def test_band_resamples_in_one_grouped_step(spark, small_folder):
    text = plan_text(reports.fit_confidence_band(spark, small_folder))
    assert text.count("FlatMapGroupsInPandas") == 1
    assert "BatchEvalPython" not in text


def test_top_k_limited_per_group_before_shuffle(spark, small_folder):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan_text(reports.quarter_ranking(spark, small_folder))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in text


def test_period_filter_reaches_scan(spark, small_folder):
    df = tables.totals_scan(spark, small_folder, 2020, [1, 2])
    text = plan_text(df)
    assert "PushedFilters" in text and "EqualTo(year,2020)" in text


def test_dedup_combines_copies_before_the_shuffle(spark, small_folder):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        from marquee.operators import dedup, rollup
        facts = tables.weekly_facts(spark, small_folder)
        plan = rollup.rollup_totals(dedup.drop_replayed_weeks(facts))._jdf.queryExecution() \
            .executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    first_exchange = plan.rfind("Exchange hashpartitioning")
    assert "partial_min" in plan[first_exchange:]
    assert "Window" not in plan


def test_totals_shuffle_the_facts_once(spark, small_folder, fixed_plans):
    text = plan_text(inputs.totals_from(tables.weekly_facts(spark, small_folder), page_rows(spark, small_folder)))
    assert text.count("Exchange ") == 1
    assert "partial_collect_set" in text[text.index("Exchange "):]


def test_corrections_shuffle_the_facts_once(spark, small_folder, fixed_plans):
    facts = dedup.gathered(tables.weekly_facts(spark, small_folder), ["area_code", "week_start"])
    text = plan_text(corrections.corrected_weeks(dedup.drop_replayed_weeks(facts, keep=["loaded_at"]),
                                                 page_rows(spark, small_folder)))
    # one shuffle of the facts, and two of the few newest entries
    assert "Join" not in text and text.count("Exchange ") == 3


def test_band_groups_are_dealt_to_a_fixed_number_of_tasks(spark, small_folder, fixed_plans):
    assert "REPARTITION_BY_NUM" in plan_text(reports.fit_confidence_band(spark, small_folder))
