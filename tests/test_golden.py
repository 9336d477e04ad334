"""The invented golden input: totals, rankings, genres and fits."""

from __future__ import annotations

import datetime as dt

import pytest

from marquee.operators import dedup, genres, ranking, rollup, stats
from marquee.plans import inputs
from tests.fixtures import golden_facts

D = dt.date.fromisoformat


@pytest.fixture(scope="module")
def totals(spark):
    return rollup.rollup_totals(dedup.drop_replayed_weeks(golden_facts(spark))).cache()


def test_totals(totals):
    got = {(r.quarter, r.title): r for r in totals.collect()}
    assert len(got) == 10
    beta = got[(1, "Beta")]
    assert (beta.movie_code, beta.open_date, beta.audience, beta.audience_cum, beta.sales,
            beta.screens, beta.show_range) == ("102", D("2019-01-09"), 700, 300, 5700, 9,
                                               "20190325~20190331")
    alpha = got[(1, "Alpha")]
    assert (alpha.audience, alpha.sales, alpha.screens) == (2500, 22000, 22)
    assert got[(2, "감마")].audience_cum == 1400
    assert got[(3, "Epsilon")].movie_code == "105"


def test_quarter_ranking(totals):
    rows = ranking.quarter_ranking(totals).orderBy("quarter", "rank").collect()
    assert [(r.quarter, r.rank, r.title) for r in rows] == [
        (1, 1, "Alpha"), (1, 2, "Delta"), (1, 3, "Beta"), (1, 4, "감마"),
        (2, 1, "Delta"), (2, 2, "Epsilon"), (2, 3, "감마"),
        (3, 1, "Zeta"), (3, 2, "Eta"), (3, 3, "Epsilon")]
    assert rows[0].audience_text == "2,500"


def test_combined_rows_keep_quarters_apart(totals):
    rows = ranking.combined_ranking(totals, 2019).orderBy("rank").collect()
    assert [(r.title, r.audience_text) for r in rows] == [
        ("Zeta", "3,000"), ("Alpha", "2,500"), ("Delta", "2,000"), ("Delta", "1,200"),
        ("Eta", "1,100"), ("Epsilon", "900"), ("Beta", "700"), ("감마", "700"),
        ("Epsilon", "100")]


def test_combined_sum_changes_the_winner(totals):
    rows = ranking.combined_ranking_summed(totals, 2019).orderBy("rank").collect()
    assert [(r.title, r.audience) for r in rows] == [
        ("Delta", 3200), ("Zeta", 3000), ("Alpha", 2500), ("감마", 1400), ("Eta", 1100),
        ("Epsilon", 1000), ("Beta", 700)]


def test_fit(totals):
    sample = inputs.top_sample(totals)
    got = {r.quarter: r for r in stats.sales_screens_fit(sample).collect()}
    corr = {r.quarter: r.pearson_r for r in stats.sales_screens_corr(sample).collect()}
    expected = {1: (4, 839.961729, 3.323418, 0.988131, 0.994048),
                2: (3, 722.095672, 1.992027, 0.938132, 0.968572),
                3: (3, 692.7845, 1.16851, 0.998519, 0.999259)}
    for q, (n, slope, intercept, r2, r) in expected.items():
        g = got[q]
        assert g.n == n
        assert round(g.slope_per_million, 6) == pytest.approx(slope, abs=1e-6)
        assert round(g.intercept, 6) == pytest.approx(intercept, abs=1e-6)
        assert round(g.r2, 6) == pytest.approx(r2, abs=1e-6)
        assert round(corr[q], 6) == pytest.approx(r, abs=1e-6)


def test_movie_code_key_splits_shared_titles(spark):
    facts = golden_facts(spark)
    by_code = rollup.rollup_totals(dedup.drop_replayed_weeks(facts, "movie_code"), "movie_code")
    q1 = {r.movie_code: r.audience for r in by_code.filter("quarter = 1").collect()}
    assert q1["102"] == 400 and q1["199"] == 300


def test_replays_count_once(spark):
    facts = golden_facts(spark)
    kept = dedup.drop_replayed_weeks(facts)
    assert kept.count() == 12
    twice = dedup.drop_replayed_weeks(facts.unionByName(facts))
    assert sorted(twice.collect()) == sorted(kept.collect())


def test_many_copies_of_one_row_collapse(spark):
    rows = golden_facts(spark)
    hot = rows.limit(1)
    for _ in range(6):
        hot = hot.unionByName(hot)
    facts = rows.unionByName(hot.repartition(8))
    assert sorted(dedup.drop_replayed_weeks(facts).collect()) == \
        sorted(dedup.drop_replayed_weeks(rows).collect())
