"""Physical plans of the rating reports: no Python step, no single-task exchange, filters at the scan."""

from __future__ import annotations

import pytest

from cinetally.plans.loads import clean_members, current_ratings_from, valid_ratings
from cinetally.plans.engagement import prior_standing
from cinetally.plans.rating_reports import all_anchor_similar_items, occupation_mean_age, similar_items, top_genres, top_rated
from cinetally.sources.tables import read_table

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def reports(spark, sf001):
    cur = current_ratings_from(spark, sf001)
    members = clean_members(read_table(spark, sf001, "members"))
    films = read_table(spark, sf001, "films")
    return {
        "occupation_mean_age": occupation_mean_age(members),
        "top_rated": top_rated(cur, films),
        "top_genres": top_genres(cur, members, films),
        "similar_items": similar_items(cur, 12),
    }


@pytest.mark.parametrize("name", ["occupation_mean_age", "top_rated", "top_genres", "similar_items"])
def test_reports_stay_in_the_jvm_and_never_funnel_to_one_task(reports, name):
    text = plan_text(reports[name])
    assert not any(node in text for node in PYTHON_NODES)
    assert "SinglePartition" not in text


def test_anchor_filter_reaches_the_scan(reports):
    text = plan_text(reports["similar_items"])
    assert "PushedFilters: [IsNotNull(item_id), EqualTo(item_id,12)" in text or "In(item_id, [12])" in text


def test_top_k_is_planned_without_a_full_sort(reports):
    assert "TakeOrderedAndProject" in plan_text(reports["top_rated"])


def test_genre_rank_is_trimmed_before_the_shuffle(reports):
    text = plan_text(reports["top_genres"])
    assert "WindowGroupLimit" in text and "Partial" in text


def test_pairs_of_films_are_summed_where_they_are_made(spark, sf0001):
    text = plan_text(all_anchor_similar_items(current_ratings_from(spark, sf0001)))
    sums = text[text.index("sum(abs("):]
    assert "Exchange" not in sums[:sums.index("Generate inline(")]


def test_ratings_put_in_order_are_not_shuffled_again(spark, sf0001):
    text = plan_text(prior_standing(valid_ratings(read_table(spark, sf0001, "ratings"))))
    assert "Exchange" not in text.split("BroadcastExchange")[0]
