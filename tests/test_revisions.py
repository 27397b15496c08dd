"""Article versions against a plain version, on the test tables and on made-up pages."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict

import pytest

from cinetally.functions.html import content_text
from cinetally.plans.revisions import revision_history
from cinetally.sources.tables import WEB_PAGES, read_table


def plain_history(pages) -> list[tuple]:
    fetches = defaultdict(list)
    for p in sorted(pages, key=lambda p: (p.fetched_at, p.page_id)):
        if p.http_status == 200 and p.html is not None:
            fetches[p.url].append((content_text(p.html)[0], p.fetched_at))
    out = []
    for url, seen in fetches.items():
        versions = []
        for text, at in seen:
            if versions and versions[-1][0] == text:
                versions[-1][2] += 1
            else:
                versions.append([text, at, 1])
        counts = [Counter(re.findall(r"[^\W_]+", (v[0] or "").lower())) for v in versions]
        for i, (text, at, n) in enumerate(versions):
            change = ((counts[i] - counts[i - 1]).total(), (counts[i - 1] - counts[i]).total()) if i else (None, None)
            out.append((url, i + 1, text, at, versions[i + 1][1] if i + 1 < len(versions) else None, n, *change))
    return sorted(out, key=lambda r: r[:2])


def assert_history(pages):
    got = sorted((tuple(r) for r in revision_history(pages).collect()), key=lambda r: r[:2])
    assert got == plain_history(pages.collect())
    return got


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_versions_of_stored_pages(spark, data_root, folder):
    assert max(r[1] for r in assert_history(read_table(spark, f"{data_root}/{folder}", "web_pages"))) > 1


def test_texts_that_return_and_missing_articles(spark):
    """Made-up fetches of one page: a failure, a repeated text, no content element twice, and the first text again."""
    bodies = ["a b b", "a b b", None, "a B c", "", "", "a b b", "b a b"]
    pages = [(i, "u", dt.datetime(2025, 1, 1 + i // 2), 200,
              text if text is None else f'<div class="post-content">{text}</div>' if text else "<p>none</p>") for i, text in enumerate(bodies)]
    got = assert_history(spark.createDataFrame(pages + [(99, "v", dt.datetime(2025, 1, 1), 404, "x")], WEB_PAGES))
    assert [r[5:] for r in got] == [(2, None, None), (1, 1, 1), (2, 0, 3), (1, 3, 0), (1, 0, 0)]
