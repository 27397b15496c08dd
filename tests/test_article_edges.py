"""Edge cases of response parsing, record cleaning, page text and URLs on hand-made rows.

All responses, pages and keywords here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
from urllib.parse import quote_plus

from pyspark.sql import functions as F

from cinetally.functions.html import content_text
from cinetally.functions.text import double_as_text, form_encode, placeholder_score, strip_unicode
from cinetally.plans.articles import article_records, latest_good_fetch, page_texts, parse_search_hits
from cinetally.sources.tables import SEARCH_RESPONSES, WEB_PAGES

T0 = dt.datetime(2025, 1, 6, 13, 30)


def hit(i, **over):
    h = {"post_url": f"https://news.example.org/{i}/", "cover_image": None, "title": f"T{i}", "excerpt": f"E{i}",
         "published_date": f"2024-01-{i:02d}T00:00:00+00:00"}
    h.update(over)
    return h


def response(rid, run, pos, matches, status=200, keyword="Acme"):
    body = matches if isinstance(matches, str) or matches is None else json.dumps({"total_hits": 9, "matches": matches})
    return (rid, run, "news.example.org", keyword, pos, T0, status, body)


def test_parse_quarantines_and_keeps_positions(spark):
    rows = [
        response(1, 1, 1, [hit(1), None, hit(3, title="")]),
        response(2, 1, 2, '{"total_hits": 1, "matches": [{"post_url": "x", "ti'),
        response(3, 1, 3, "<html>busy</html>", status=503),
        response(4, 1, 4, '{"total_hits": 0}'),
        response(5, 1, 5, None),
        response(6, 1, 6, "[1, 2]"),
    ]
    hits, quarantine = parse_search_hits(spark.createDataFrame(rows, SEARCH_RESPONSES))
    got = sorted((r.response_id, r.hit_pos, r.title) for r in hits.collect())
    assert got == [(1, 1, "T1"), (1, 2, None), (1, 3, "")]
    assert sorted(r.response_id for r in quarantine.collect()) == [2, 3, 5, 6]


def test_every_match_gives_a_row_and_the_whole_body_counts(spark):
    rows = [
        response(1, 1, 1, [hit(1), "x", None, 5, [hit(2)], hit(3)]),
        response(2, 1, 2, '{"matches": [{"title": "a"}]} and more'),
        response(3, 1, 3, '{"matches": [{"title": "a"}]}]'),
        response(4, 1, 4, '{"matches": [{"title": "a"}]}, {"matches": []}'),
        response(5, 1, 5, '\n {"matches": [{"title": "a", "post_url": 7}]} \n'),
        response(6, 1, 6, '"{}"'),
        response(7, 1, 7, '{"matches": "a"}'),
    ]
    hits, quarantine = parse_search_hits(spark.createDataFrame(rows, SEARCH_RESPONSES))
    got = sorted((r.response_id, r.hit_pos, r.title or "") for r in hits.collect())
    assert got == [(1, 1, "T1"), (1, 2, ""), (1, 3, ""), (1, 4, ""), (1, 5, ""), (1, 6, "T3"), (5, 1, "a")]
    assert sorted(r.response_id for r in quarantine.collect()) == [2, 3, 4, 6]


def test_cap_applies_before_cleaning_and_dedup_keeps_first(spark):
    matches = [hit(1, title=None), hit(2), hit(2, post_url="https://mirror.example.org/2/"), hit(4), hit(5), hit(6)]
    rows = [response(1, 7, 1, matches), response(2, 7, 2, [hit(2, post_url="https://other.example.org/2/")],
                                                 keyword="Other")]
    capped, _ = parse_search_hits(spark.createDataFrame(rows, SEARCH_RESPONSES), cap=5)
    recs = article_records(capped).orderBy("position").collect()
    assert [(r.keyword_pos, r.hit_pos) for r in recs] == [(1, 2), (1, 4), (1, 5)]
    assert [r.position for r in recs] == [1, 2, 3]
    assert recs[0].company == "Acme"


def test_publication_order_is_by_string(spark):
    matches = [hit(1, published_date="2024-01-01T02:00:00+05:30"), hit(2, published_date="2023-12-31T23:00:00+00:00"),
               hit(3, published_date=None)]
    capped, _ = parse_search_hits(spark.createDataFrame([response(1, 1, 1, matches)], SEARCH_RESPONSES), cap=5)
    assert [r.hit_pos for r in article_records(capped).orderBy("position").collect()] == [2, 1, 3]


def test_content_text_rules():
    assert content_text('<div class="x post-content"> a<div>b</div>c &amp; d </div>') == ("abc & d", None)
    page = ('<div class="post-content-wrapper"><div class="ad post-content">'
            '<script>var s="</p>";</script><p>one<p>two<!-- no --><style>.a{}</style> </div></div>')
    assert content_text(page) == ("onetwo", None)
    assert content_text("<div class='post-content-wrapper'>x</div>") == (None, "no content element")
    assert content_text("<DIV CLASS='post-content'> upper </DIV>") == ("upper", None)


def test_latest_good_fetch_and_errors(spark):
    t = dt.datetime(2025, 2, 1)
    pages = spark.createDataFrame([
        (1, "u1", t, 200, "<div class='post-content'>old</div>"),
        (2, "u1", t + dt.timedelta(hours=1), 200, "<div class='post-content'>new</div>"),
        (3, "u1", t + dt.timedelta(hours=2), 500, None),
        (4, "u2", t, 200, "<p>no block</p>"),
        (5, "u3", t, 404, "<div class='post-content'>gone</div>"),
        (6, "u4", t, 200, "<div class='post-content'>a</div>"),
        (7, "u4", t, 200, "<div class='post-content'>b</div>"),
    ], WEB_PAGES)
    got = {r.url: (r.page_id, r.article, r.error) for r in page_texts(pages).collect()}
    assert got == {"u1": (2, "new", None), "u2": (4, None, "no content element"), "u4": (7, "b", None)}
    assert latest_good_fetch(pages).count() == 3


def test_form_encoding_matches_python(spark):
    words = ["Société Générale", "A&B Co.", "x*y_z-1~2", "Ω+plus", " padded "]
    df = spark.createDataFrame([(w,) for w in words], "k STRING")
    got = [r[0] for r in df.select(form_encode("k")).collect()]
    assert got == [quote_plus(w, safe="*").replace("~", "%7E") for w in words]


def test_strip_and_text_forms(spark):
    df = spark.createDataFrame([(" \t x y 　\n",), ("\x1f\x1cz",)], "s STRING")
    assert [r[0] for r in df.select(strip_unicode("s")).collect()] == ["x y", "z"]
    nums = spark.createDataFrame([(0.1,), (2.3283064365386963e-10,), (0.0,), (0.123456789012345678,), (None,)],
                                 "x DOUBLE")
    texts = [r[0] for r in nums.select(double_as_text(F.col("x"))).collect()]
    assert texts[2] == "0.0" and texts[4] is None and all("E" not in t for t in texts[:4])
    assert [float(t) for t in texts[:4]] == [r[0] for r in nums.collect()][:4]


def test_placeholder_score(spark):
    import hashlib

    df = spark.createDataFrame([("Title", "Body"), ("T", None)], "title STRING, article STRING")
    got = [r[0] for r in df.select(placeholder_score("title", "article")).collect()]
    assert got[0] == int(hashlib.md5(b"Title Body").hexdigest()[:8], 16) / 2**32 and got[1] is None


def test_pages_reach_python_in_small_batches(spark):
    """Arrow batches hold ten thousand rows by default, which is too much for long pages."""
    plan = page_texts(spark.createDataFrame([], WEB_PAGES))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" in plan and "ArrowEvalPython" not in plan
