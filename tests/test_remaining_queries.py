"""Queries without reference SQL, checked on the test tables against Python versions."""

from __future__ import annotations

from urllib.parse import quote_plus

import pytest

from cinetally.plans import articles, exports
from cinetally.plans.loads import clean_members
from cinetally.plans.loads_sql import CURRENT_RATINGS_SQL
from cinetally.sources.tables import read_table
from tests.conftest import duck


def test_search_urls_match_python_encoding(spark, sf001):
    watch = duck(sf001).execute("SELECT keyword_id, list_pos, keyword FROM watchlist WHERE active").df()
    base = articles.DEFAULT_SEARCH_BASE
    want = {(k, p, w, base + "?q=" + quote_plus(w, safe="*").replace("~", "%7E"))
            for k, p, w in watch.itertuples(index=False)}
    assert {tuple(r) for r in articles.search_request_urls(spark, sf001).collect()} == want


def test_preview_rows_are_input_rows(spark, sf001, sf0001):
    for data in (sf001, sf0001):
        rows = exports.preview_rows(spark, data).collect()
        members = {tuple(r) for r in clean_members(read_table(spark, data, "members")).collect()}
        assert len(rows) == min(5, len(members))
        assert len(set(map(tuple, rows))) == len(rows) and all(tuple(r) in members for r in rows)
