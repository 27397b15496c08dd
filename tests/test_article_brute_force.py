"""Article queries that need HTML parsing, against brute-force pandas versions at sf0.01."""

from __future__ import annotations

import hashlib
import math

import pandas as pd
import pytest

from cinetally.functions.html import content_text
from cinetally.plans import articles, articles_sql
from tests.conftest import duck


@pytest.fixture(scope="module")
def expected(sf001):
    con = duck(sf001)
    records = con.execute(f"WITH {articles_sql.ARTICLE_RECORDS_CTE} SELECT * FROM numbered").df()
    pages = con.execute("SELECT page_id, url, fetched_at, http_status, html FROM web_pages").df()
    good = pages[(pages.http_status == 200) & pages.html.notna()].sort_values(["fetched_at", "page_id"])
    latest = good.groupby("url").tail(1)
    texts = {u: content_text(h)[0] for u, h in zip(latest.url, latest.html)}
    rows = records.copy()
    rows["article"] = [texts.get(u) for u in rows.post_url]

    def score(t, a):
        if a is None:
            return None
        return int(hashlib.md5(f"{t} {a}".encode()).hexdigest()[:8], 16) / 2**32

    rows["sentiment_score"] = [score(t, a) for t, a in zip(rows.title, rows.article)]
    first = con.execute("SELECT run_id, CAST(timezone('UTC', min(requested_at)) AS DATE) AS day "
                        "FROM search_responses GROUP BY run_id").df()
    return {"rows": rows, "pages": pages, "first": first}


def _key(v):
    return (v is None or (isinstance(v, float) and math.isnan(v)), str(v))


def _sorted(rows):
    return sorted((tuple(None if (isinstance(x, float) and math.isnan(x)) else x for x in r) for r in rows),
                  key=lambda r: [_key(x) for x in r])


def test_ingest_rows(spark, sf001, expected, out_dir):
    got = articles.article_ingest_run(spark, sf001, out_dir).collect()
    want = expected["rows"][articles.ARTICLE_COLUMNS].astype(object).where(expected["rows"].notna(), None)
    assert _sorted(tuple(r) for r in got) == _sorted(want.itertuples(index=False, name=None))


def test_text_table(spark, sf001, expected, out_dir):
    got = articles.article_store_as_text(spark, sf001, out_dir).collect()
    assert sorted(r.id for r in got) == list(range(1, len(got) + 1))
    assert len(got) == len(expected["rows"])
    by_key = {(r.run_id, r.title, r.short_desc): r for r in got}
    for row in expected["rows"].itertuples():
        text = by_key[(str(row.run_id), row.title, row.short_desc)]
        if row.sentiment_score is None or pd.isna(row.sentiment_score):
            assert text.sentiment_score is None
        else:
            assert "E" not in text.sentiment_score and float(text.sentiment_score) == row.sentiment_score


def test_company_daily_and_first_seen(spark, sf001, expected):
    rows = expected["rows"].merge(expected["first"], on="run_id")
    rows["company_key"] = rows.company.str.lower()
    want = []
    for (k, d), g in rows.groupby(["company_key", "day"]):
        scores = g.sentiment_score.dropna()
        want.append((k, d.date() if hasattr(d, "date") else d, len(g), len(scores),
                     round(scores.mean(), 9) if len(scores) else None))
    got = [(r.company_key, r.day, r.articles, r.scored, None if r.mean_score is None else round(r.mean_score, 9))
           for r in articles.company_sentiment_daily(spark, sf001).collect()]
    assert _sorted(got) == _sorted(want)
    seen = []
    for (t, e), g in expected["rows"].groupby(["title", "short_desc"]):
        g = g.sort_values("run_id")
        seen.append((t, e, int(g.run_id.iloc[0]), g.post_url.iloc[0], g.run_id.nunique(), g.post_url.nunique(),
                     g.company.str.lower().nunique()))
    got = [tuple(r) for r in articles.article_first_seen(spark, sf001).collect()]
    assert _sorted(got) == _sorted(seen)


def test_fetch_health(spark, sf001, expected):
    pages = expected["pages"].copy()
    pages["host"] = pages.url.str.extract(r"://([^/]*)", expand=False).fillna("").str.lower()
    good = (pages.http_status == 200) & pages.html.notna()
    pages["failed"] = (~good).astype(int)
    pages["no_content"] = [int(g and content_text(h)[1] is not None) for g, h in zip(good, pages.html)]
    want = []
    for host, g in pages.groupby("host"):
        per_url = g.groupby("url").size()
        want.append((host, len(g), int(g.failed.sum()), int(g.no_content.sum()), len(per_url),
                     int((per_url > 1).sum())))
    got = [tuple(r) for r in articles.fetch_health_by_host(spark, sf001).collect()]
    assert sorted(got) == sorted(want)


def test_near_duplicates_on_pages(spark, sf001, expected):
    import itertools
    import re

    from cinetally.plans.near_duplicates import near_duplicate_articles

    pages = expected["pages"]
    good = pages[(pages.http_status == 200) & pages.html.notna()].sort_values(["fetched_at", "page_id"])
    latest = good.groupby("url").tail(1)
    texts = [(u, content_text(h)[0]) for u, h in zip(latest.url, latest.html)]
    sets = []
    for url, text in texts:
        if text is None:
            continue
        w = [x for x in re.split(r"[^\w]+|_", text.lower()) if x]
        if w:
            sets.append((url, {tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)}))
    exact = {}
    for (a, sa), (b, sb) in itertools.combinations(sets, 2):
        j = len(sa & sb) / len(sa | sb)
        if j >= 0.7:
            exact[tuple(sorted((a, b)))] = j
    got = {(r.url_a, r.url_b): r.jaccard_estimate for r in near_duplicate_articles(spark, sf001).collect()}
    high = [p for p, j in exact.items() if j >= 0.9]
    assert sum(p in got for p in high) >= 0.95 * len(high)
    assert all(p in exact and abs(got[p] - exact[p]) <= 0.1 for p in got)
