"""Runs that a failed search stops, on the test tables and on made-up responses."""

from __future__ import annotations

import pytest

from cinetally.plans.articles import ARTICLE_TABLE, article_ingest_run
from cinetally.plans.fail_fast import ingest_complete_runs, run_outcomes
from cinetally.sinks.tables import ResultTable
from cinetally.sources.tables import SEARCH_RESPONSES, read_table


def test_a_run_stops_at_its_first_failed_search(spark):
    """Made-up responses: run 1 fails twice, run 2 never, run 3 at once, by a body that is no JSON object."""
    rows = [(5, 1, "a", 1, 200, "{}"), (4, 1, "b", 2, 500, None), (3, 1, "c", 2, 200, "{}"), (2, 1, "d", 3, 503, None),
            (6, 2, "a", 1, 200, "{}"), (7, 2, "b", 2, 200, '{"matches": []}'), (8, 3, "a", 1, 200, '{"matches": ['), (9, 3, "b", 2, 200, "{}")]
    responses = spark.createDataFrame([(r, run, "h", k, pos, None, status, body) for r, run, k, pos, status, body in rows], SEARCH_RESPONSES)
    got = {tuple(r) for r in run_outcomes(responses).collect()}
    assert got == {(1, 3, 4, "b"), (2, 2, None, None), (3, 1, 8, "a")}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_only_complete_runs_are_stored(spark, data_root, out_dir, folder):
    data = f"{data_root}/{folder}"
    table = ResultTable(spark, f"{out_dir}/articles", ARTICLE_TABLE)
    outcomes = ingest_complete_runs(spark, read_table(spark, data, "search_responses"), read_table(spark, data, "web_pages"), table).collect()
    complete = {r.run_id for r in outcomes if r.failed_response_id is None}
    assert 0 < len(complete) < len(outcomes)
    every = [tuple(r) for r in article_ingest_run(spark, data, f"{out_dir}/all").collect()]
    stored = [tuple(r) for r in table.read().drop("id").collect()]
    assert sorted(map(repr, stored)) == sorted(repr(r) for r in every if r[0] in complete)
    assert {r.run_id: r.articles for r in outcomes} == {r.run_id: sum(s[0] == r.run_id for s in stored) for r in outcomes}
