"""Periodic runs, web archives and dataset manifests against plain versions, on made-up rows."""

from __future__ import annotations

import random
from hashlib import sha1, sha256

import pytest
from pyspark.sql import functions as F

from cinetally.llm import web_archive
from cinetally.llm.manifest import build_manifest, proof_digest, verify_rows
from cinetally.llm.periodic_runs import collapse_runs, run_digests
from cinetally.llm.web_archive import merge_runs, read_archives, url_key, write_archives


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """``start, length, period`` of all runs, by trying every period."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        at = period
        while at < len(words):
            end = at
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end > at and end - at + period >= max(6, 4 * period):
                found.setdefault((at - period, end - at + period), period)
            at = max(end, at + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


@pytest.fixture(scope="module")
def repeating():
    """Made-up texts of short pieces that repeat, next to odd ones."""
    rng = random.Random(4)
    texts = [None, "", " \t\n", "one", "a " * 5, "a " * 6, "a b " * 5_000 + "c", "é É " * 4 + "é"]
    for _ in range(400):
        words = []
        for _ in range(rng.randint(1, 8)):
            piece = [rng.choice("ab" if rng.random() < 0.7 else "abcdef") for _ in range(rng.randint(1, 12))]
            words += (piece * rng.randint(1, 7))[: rng.randint(1, 60)]
        texts.append("\n".join(words))
    return texts


def test_runs_equal_the_plain_search(spark, repeating):
    docs = spark.createDataFrame(list(enumerate(repeating)), "doc_id INT, text STRING").repartition(3)
    got = {r.doc_id: r for r in collapse_runs(docs).collect()}
    for i, text in enumerate(repeating):
        words = (text or "").split()
        runs = plain_runs(words)
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert [tuple(r) for r in got[i].runs] == runs
        assert got[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in gone)


def test_run_digests_pick_the_longest_run(spark):
    docs = spark.createDataFrame([(1, "x " + "a b " * 4 + "c c c c c c c c"), (None, None)], "doc_id INT, text STRING")
    got = {r.doc_id: tuple(r)[1:] for r in run_digests(collapse_runs(docs)).collect()}
    digest = lambda text: sha256(text.encode()).hexdigest()
    assert got[1] == (2, 1, 8, 2, 4000, digest("1,8,2\n9,8,1\n"), digest("x a b c"))
    assert got[None] == (0, None, None, None, None, digest(""), digest(""))


def test_loser_tree_merges_any_number_of_runs():
    rng = random.Random(2)
    for k in range(1, 12):
        runs = [sorted((rng.randrange(20),) for _ in range(rng.randrange(6))) for _ in range(k)]
        assert list(merge_runs(runs)) == sorted(x for run in runs for x in run)
    assert list(merge_runs([])) == []


def test_url_keys_sort_pages_by_site():
    assert url_key("https://user@www.Blog.example.com:443/a?b=1#c") == "com,example,blog)/a?b=1"
    assert [url_key(u) for u in (None, "", "http://example.com", "no url")] == ["", "", "com,example)/", ")no url"]


def test_archives_round_trip(spark, out_dir, monkeypatch):
    """Copies of large payloads are revisits of the one with the largest id, and the index is in order."""
    monkeypatch.setattr(web_archive, "RANGE_CAPTURES", 7)
    large, small = "é" * 600, "e" * 900
    pages = [(i, f"http://site{i % 3}.example.com/{i % 5}", (large, small, f"{i} {large}", None, "")[i % 5]) for i in range(60)]
    pages += [(None, None, large), (59, "http://a b.example.com/\r\n", f"{large} again"), (59, "http://x.example.com", f"{large} again"), (3, None, f"{large} again")]
    index = write_archives(spark.createDataFrame(pages, "page_id BIGINT, url STRING, html STRING").repartition(4), out_dir, F.col("page_id") % 10)
    keys = [(r.url_key, r.captured, r.id) for r in index.collect()]
    assert len(keys) == len(pages) and keys == sorted(keys)
    number = lambda value: -1 if value is None else value
    largest = {html: max(number(i) for i, _, h in pages if h == html) for _, _, html in pages}
    want = []
    for i, _, html in pages:
        payload = (html or "").encode()
        again = len(payload) >= 1000 and largest[html] != number(i)
        want.append((number(i), len(payload), sha1(payload).hexdigest(), "revisit" if again else "response", largest[html] if again else -1))
    got = read_archives(index).select("id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()
    assert sorted(tuple(map(number, r)) for r in got) == sorted(want)


def node(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes: list[str]) -> tuple[str, list[list[tuple[bool, str] | None]]]:
    """Root, and per leaf the digests beside its path, with whether they stand left of it."""
    own, paths = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for path, at in zip(paths, own):
            path.append((at % 2 == 1, nodes[at ^ 1]) if at ^ 1 < len(nodes) else None)
        nodes, own = [node(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)], [at // 2 for at in own]
    return nodes[0], paths


def test_manifest_equals_plain_trees(spark):
    """Groups of one row and of more than one slot array, ids that are negative or far apart, and changed rows."""
    rng = random.Random(6)
    ids = rng.sample(range(-5_000, 5_000), 2_600) + [2**62, -(2**63), 2**63 - 1]
    rows = [(i, ("en", None, "é", "de")[min(k // 1_200, 3)] if k else "one", None if k % 9 == 0 else f"text {k} é") for k, i in enumerate(ids)]
    schema = "doc_id BIGINT, lang STRING, text STRING"
    part = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = {}
    for row in sorted(rows):
        groups.setdefault(row[1], []).append(row)
    order = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: plain_tree([node(*map(part, row)) for row in groups[lang]]) for lang in order}
    root, tops = plain_tree([trees[lang][0] for lang in order])
    want = {row[0]: (node(*map(part, row)), trees[lang][0], root, node(*[p[1] for p in path + top if p]), row[0] % 5 != 0)
            for lang, top in zip(order, tops) for row, path in zip(groups[lang], trees[lang][1])}
    columns = ["doc_id", "lang", "text"]
    changed = spark.createDataFrame([(i, lang, "changed" if i % 5 == 0 else text) for i, lang, text in rows], schema)
    found = verify_rows(changed, build_manifest(spark.createDataFrame(rows, schema), columns), columns)
    got = {r[0]: tuple(r)[1:] for r in found.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")), "verified").collect()}
    assert got == want


def test_manifest_with_repeated_and_missing_ids(spark):
    rows = [(1, "en", "a"), (1, "en", "a"), (2, "en", "b"), (2, "en", "c"), (None, "en", "d")]
    docs = spark.createDataFrame(rows, "doc_id INT, lang STRING, text STRING")
    found = verify_rows(docs, build_manifest(docs, ["text"]), ["text"]).collect()
    assert sorted((r.doc_id or 0, r.verified) for r in found) == [(0, False), (1, True), (1, True), (2, False), (2, True)]


def test_no_rows(spark, out_dir):
    none = spark.createDataFrame([], "doc_id INT, lang STRING, text STRING")
    assert collapse_runs(none).count() == 0
    assert verify_rows(none, build_manifest(none, ["text"]), ["text"]).count() == 0
    assert read_archives(write_archives(none, out_dir, F.lit(0), "doc_id", "lang", "text")).count() == 0
