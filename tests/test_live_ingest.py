"""The live ingest with injected search and fetch functions; no network is used.

The search responses and pages served here are made up for the test.
"""

from __future__ import annotations

import json
from urllib.parse import parse_qs, urlparse

from cinetally.plans.live_ingest import live_article_ingest
from cinetally.sources.http import http_client
from cinetally.sources.tables import WATCHLIST


def fake_search(url):
    q = parse_qs(urlparse(url).query)["q"][0]
    if q == "Broken Co":
        return 503, "<html>busy</html>"
    matches = [{"post_url": f"https://news.example.org/{q[0]}{i}/", "cover_image": None, "title": f"{q} {i % 5}",
                "excerpt": "same" if i < 2 else f"e{i}", "published_date": f"2024-02-0{i + 1}T00:00:00Z"}
               for i in range(7)]
    return 200, json.dumps({"total_hits": 7, "matches": matches})



def fake_fetch(url):
    return 200, f"<html><div class='post-content'><p>Body of {url}</p></div></html>"


def test_live_ingest_caps_before_fetch(spark):
    import datetime as dt

    watch = spark.createDataFrame([
        (1, "Acme & Sons", 1, dt.date(2024, 1, 1), True), (2, "Broken Co", 2, dt.date(2024, 1, 1), True),
        (3, "Retired Ltd", 3, dt.date(2024, 1, 1), False),
    ], WATCHLIST)
    articles, responses, pages = live_article_ingest(spark, watch, 7, "news.example.org",
                                                     http_client(fake_search), http_client(fake_fetch))
    assert responses.count() == 2
    assert pages.count() == 5
    rows = articles.orderBy("created_at").collect()
    assert [r.title for r in rows] == ["Acme & Sons 0", "Acme & Sons 1", "Acme & Sons 2", "Acme & Sons 3",
                                       "Acme & Sons 4"]
    assert all(r.article.startswith("Body of https://news.example.org/A") for r in rows)
    assert all(0 <= r.sentiment_score < 1 for r in rows)
