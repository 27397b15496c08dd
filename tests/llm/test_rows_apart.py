"""Rows that share an id or have none are judged apart, and sites leave the judged document out."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from cinetally.llm import quality_classifier
from cinetally.llm.license_scan import scan_licenses
from cinetally.llm.quality_classifier import classify_quality
from cinetally.llm.quality_rules import FIRST_GUESS, RULES, fit_rates, judge_quality, text_properties
from cinetally.llm.substring_dedup import remove_repeated_passages


def words(name: str, n: int) -> str:
    return " ".join(f"{name}{i}" for i in range(n))


def test_repeated_passages(spark):
    """A made-up passage in rows without an id, with a repeated id, and twice in equal rows."""
    passage = words("p", 40)
    rows = [(None, f"{words('a', 5)} {passage}"), (None, words("b", 60)), (7, f"{passage} {words('c', 9)}"), (7, words("d", 70)),
            (8, words("e", 45)), (8, words("e", 45)), (9, words("f", 50))]
    out = remove_repeated_passages(spark.createDataFrame(rows, "doc_id INT, text STRING"), window=35).collect()
    want = [(None, words("a", 5)), (None, words("b", 60)), (7, words("c", 9)), (7, words("d", 70)), (8, ""), (8, ""), (9, words("f", 50))]
    assert sorted((r.doc_id or 0, r.kept) for r in out) == sorted((i or 0, kept) for i, kept in want)


def test_license_places(spark):
    rows = [(1, "the MIT license"), (1, "apache license here"), (None, "mit license"), (None, "none"), (2, "mit license"), (2, "mit license")]
    out = scan_licenses(spark.createDataFrame(rows, "doc_id INT, text STRING")).collect()
    assert sorted((r.doc_id or 0, r.n_base, r.first_word, r.base_labels) for r in out if r.n_base) == [
        (0, 1, 0, "mit"), (1, 1, 0, "apache"), (1, 1, 1, "mit"), (2, 1, 0, "mit"), (2, 1, 0, "mit")]
    assert len(out) == len(rows)


def test_sites_leave_the_document_out(spark):
    """Site means equal plain sums over the other documents; one that is alone on its site keeps its own score."""
    p = {i: (f"h{i % 3}" if i < 30 else f"alone{i}", f"p{i % 2}" if i != 4 else None, (i * 37 % 100) / 100) for i in range(34)}
    scored = spark.createDataFrame([(i, *row) for i, row in p.items()], "id INT, host STRING, path STRING, p DOUBLE")
    sums, weights = quality_classifier.site_sums(scored, ["host", "path"])
    mean, site = quality_classifier.site_posteriors(weights)
    joined = scored.join(sums.withColumnsRenamed({"host": "h", "path": "q"}), F.col("host").eqNullSafe(F.col("h")) & F.col("path").eqNullSafe(F.col("q")))
    got = {r.id: (r.m, r.s) for r in joined.select("id", mean.alias("m"), site.alias("s")).collect()}
    for i, (host, path, own) in p.items():
        others = [row for j, row in p.items() if j != i]
        want = average = sum(x for *_, x in others) / len(others)
        for weight, same in zip(weights, ([x for h, _, x in others if h == host], [x for h, q, x in others if (h, q) == (host, path)])):
            want = (sum(same) + weight * want) / (len(same) + weight)
        assert got[i] == (pytest.approx(average), pytest.approx(want))
        assert i < 30 or got[i][0] == pytest.approx(got[i][1])


def test_quality_fit_equals_plain_expectation_maximisation(spark):
    """Made-up votes whose rates are known: the fit finds them, and its verdicts follow the votes."""
    rng = random.Random(8)
    names = list(RULES)[:4]
    rows = []
    for _ in range(6_000):
        good = rng.random() < 0.8
        rows.append((good, *[rng.choices((1, 0, -1), (0.85, 0.12, 0.03) if good else (0.2, 0.2, 0.6))[0] for _ in names]))
    votes = spark.createDataFrame(rows, "good BOOLEAN, " + ", ".join(f"_{n} INT" for n in names))
    share, rates = fit_rates(votes, names)
    assert share == pytest.approx(0.8, abs=0.03)
    for r in rates.values():
        assert (r.good_on_good, r.bad_on_good, r.good_on_bad, r.bad_on_bad) == pytest.approx((0.85, 0.03, 0.2, 0.6), abs=0.06)
    assert fit_rates(votes.limit(0), names) == (0.9, {n: FIRST_GUESS for n in names})


def test_kept_needs_base_rule_and_posterior(spark):
    """Plain prose is kept; prose that is short, repeats itself or is mostly symbols is not."""
    prose = " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26 % 26)}" for i in range(90))
    texts = [*[f"{prose} {w}" for w in "abcdefgh"], "short text", "again and " * 50, "# $ % & ! " * 20 + words("x", 60)]
    judged = judge_quality(text_properties(spark.createDataFrame(list(enumerate(texts)), "doc_id INT, text STRING"))).collect()
    assert {r.doc_id: r.kept for r in judged} == {i: i < 8 for i in range(len(texts))}
    assert all(r.kept == (not r.base_failed and r.p_good >= 0.5) for r in judged)


def test_classifier_with_lone_sites(spark):
    """Without labels every score is one half, whatever the site."""
    docs = spark.createDataFrame([(1, "a", "text one"), (2, None, None), (3, "a", "")], "doc_id INT, source STRING, text STRING")
    labels = spark.createDataFrame([], "doc_id INT, quality INT")
    assert {r.p_good for r in classify_quality(docs, labels, ["source"]).collect()} == {0.5}
