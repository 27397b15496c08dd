"""Company mentions and article search against plain versions, on the test tables and on made-up rows."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from cinetally.functions.html import content_text
from cinetally.plans import articles_sql
from cinetally.plans.article_search import article_company_mentions, company_mentions, search_texts, stored_article_search
from tests.conftest import duck


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    """Folder, hits, article text per URL and the watchlist."""
    folder = f"{data_root}/{request.param}"
    con = duck(folder)
    hits = con.execute(articles_sql.SEARCH_HITS_PARSE_SQL).df().astype(object).where(lambda d: d.notna(), None)
    pages = con.execute("SELECT url, html FROM web_pages WHERE http_status = 200 AND html IS NOT NULL ORDER BY fetched_at, page_id").fetchall()
    return folder, hits, {url: content_text(html)[0] for url, html in dict(pages).items()}, con.execute("SELECT keyword_id, keyword FROM watchlist").fetchall()


def test_mentions_equal_a_plain_search(spark, tables):
    folder, hits, texts, watchlist = tables
    titles, searched = {}, set()
    for r in hits.sort_values(["response_id", "hit_pos"], ascending=[True, False]).itertuples():
        if r.post_url is not None:
            titles[r.post_url] = r.title if r.title is not None else titles.get(r.post_url)
            searched.add((r.post_url, r.keyword.lower()))
    want = {}
    for url, title in titles.items():
        own = split(f"{title or ''} {texts.get(url) or ''}")
        for number, name in watchlist:
            phrase = split(name)
            n = sum(own[i : i + len(phrase)] == phrase for i in range(len(own))) if phrase else 0
            if n or (url, name.lower()) in searched:
                want[url, number] = (name, n, (url, name.lower()) in searched)
    got = article_company_mentions(spark, folder).collect()
    assert {(r.post_url, r.keyword_id): (r.keyword, r.mentions, r.found_by_search) for r in got} == want
    assert len(got) == len(want) > 0


def test_names_match_whole_words_in_any_case(spark):
    """Made-up names and articles."""
    hits = spark.createDataFrame([(1, 1, "u", "Über & Co", "none"), (2, 1, "u", None, "ACME"), (2, 2, None, "Acme", "x")],
                                 "response_id INT, hit_pos INT, post_url STRING, title STRING, keyword STRING")
    texts = spark.createDataFrame([("u", "uber co. ÜBER... CO, Acme-Corp ab ab ab")], "url STRING, article STRING")
    watchlist = spark.createDataFrame([(1, "über co"), (2, "Acme"), (3, "co"), (4, "&"), (5, "ab ab"), (6, "cor")], "keyword_id INT, keyword STRING")
    got = {r.keyword_id: (r.mentions, r.found_by_search) for r in company_mentions(hits, texts, watchlist).collect()}
    assert got == {1: (2, False), 2: (1, True), 3: (3, False), 5: (2, False)}


def plain_ranking(texts: dict[str, str], queries: list[tuple[int, str]]) -> dict[tuple[int, str], tuple[int, float]]:
    counts = {url: Counter(split(text)) for url, text in texts.items()}
    mean = sum(c.total() for c in counts.values()) / max(len(counts), 1)
    out = {}
    for number, query in queries:
        scores = {}
        for word in set(split(query)):
            held = [url for url, c in counts.items() if word in c]
            weight = math.log(1 + (len(counts) - len(held) + 0.5) / (len(held) + 0.5))
            for url in held:
                f = counts[url][word]
                scores[url] = scores.get(url, 0) + weight * f * 2.2 / (f + 1.2 * (0.25 + 0.75 * counts[url].total() / mean))
        best = sorted(scores, key=lambda url: (-round(scores[url], 9), url))[:5]
        out |= {(number, url): (place, pytest.approx(scores[url])) for place, url in enumerate(best, 1)}
    return out


def test_search_equals_a_plain_ranking(spark, tables):
    folder, _, texts, watchlist = tables
    got = {(r.keyword_id, r.url): (r.place, r.score) for r in stored_article_search(spark, folder).collect()}
    assert got == plain_ranking({url: text for url, text in texts.items() if text is not None}, watchlist)


def test_search_with_ties_and_odd_texts(spark):
    texts = {**{f"u{i}": "same words here" for i in range(8)}, "long": "same " * 50, "empty": "", "other": "nothing"}
    queries = [(1, "Same same WORDS"), (2, "absent"), (3, ""), (4, "nothing here")]
    docs = spark.createDataFrame([*texts.items(), ("none", None)], "url STRING, article STRING")
    asked = spark.createDataFrame([*queries, (5, None)], "id INT, query STRING")
    got = {(r.id, r.url): (r.place, r.score) for r in search_texts(docs, asked, "url", "article", "id", "query").collect()}
    assert got == plain_ranking(texts, queries)
    assert search_texts(docs.limit(0), asked, "url", "article", "id", "query").count() == 0
