"""Ordered scans, ranking, sketches and near-duplicate pairs against brute force."""

from __future__ import annotations

import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from cinetally.operators.ordered import with_ordinal, with_running_count, with_running_max_before, with_sums_before
from cinetally.operators.ranking import latest_per_key, top_n_per_group
from cinetally.operators.similarity import near_duplicate_pairs
from cinetally.operators.sketches import approx_quantiles
from cinetally.plans.estimates import heavy_hitter_films
from cinetally.plans import estimates
from cinetally.plans.loads import current_ratings_from, valid_ratings
from cinetally.sources.tables import read_table


@pytest.mark.parametrize("buckets", [1, 3, 16])
def test_ordinal_running_max_and_count(spark, buckets):
    rng = random.Random(buckets)
    seqs = rng.sample(range(1, 10_000), 500)
    rows = [(s, rng.randint(0, 1000), rng.random() < 0.3) for s in seqs]
    df = spark.createDataFrame(rows, "seq BIGINT, v BIGINT, flag BOOLEAN").repartition(7)
    ordered = sorted(rows)
    got = {r.seq: (r.ordinal, r.n) for r in with_ordinal(df, "seq", total_col="n", buckets=buckets).collect()}
    assert got == {s: (i + 1, 500) for i, (s, _, _) in enumerate(ordered)}
    prior, best = {}, None
    for s, v, _ in ordered:
        prior[s] = best
        best = v if best is None else max(best, v)
    got = {r.seq: r.m for r in with_running_max_before(df, "seq", "v", "m", buckets=buckets).collect()}
    assert got == prior
    running, total = {}, 0
    for s, _, f in ordered:
        total += int(f)
        running[s] = total
    got = {r.seq: r.c for r in with_running_count(df, "seq", "flag", "c", buckets=buckets).collect()}
    assert got == running


def test_ordinal_by_any_order_puts_nulls_where_asked(spark):
    df = spark.createDataFrame([("b",), (None,), ("a",), ("c",)], "k STRING")
    got = {r.k: r.o for r in with_ordinal(df, [F.col("k").asc_nulls_last()], "o").collect()}
    assert got == {"a": 1, "b": 2, "c": 3, None: 4}


def test_latest_per_key_and_top_n(spark):
    df = spark.createDataFrame([(1, 5, 1, "a"), (1, 5, 2, "b"), (1, 4, 9, "c"), (2, 1, 1, "d")],
                               "k INT, t INT, s INT, v STRING")
    assert sorted((r.k, r.v) for r in latest_per_key(df, ["k"], ["t", "s"]).collect()) == [(1, "b"), (2, "d")]
    top = top_n_per_group(df, ["k"], [F.col("s").desc()], 2, rank_col="r")
    assert sorted((r.k, r.r, r.v) for r in top.collect()) == [(1, 1, "c"), (1, 2, "b"), (2, 1, "d")]


def test_distinct_raters_within_bound(spark, sf001):
    est = {r.item_id: r.raters_estimate for r in estimates.approx_distinct_raters_per_item(spark, sf001).collect()}
    valid = valid_ratings(read_table(spark, sf001, "ratings"))
    exact = {r.item_id: r.n for r in valid.groupBy("item_id").agg(F.count_distinct("user_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[i] - exact[i]) <= max(2, 0.03 * exact[i]) for i in exact)


def test_activity_quantiles_within_bound(spark, sf001):
    counts = sorted(r.c for r in current_ratings_from(spark, sf001).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("c")).collect())
    n = len(counts)
    per_user = spark.createDataFrame([(c,) for c in counts], "c BIGINT")
    for row in approx_quantiles(per_user, "c", [0.5, 0.9, 0.99]).collect():
        slack = max(1, 0.005 * n)
        lo, hi = max(1, int(row.q * n - slack)), min(n, int(row.q * n + slack) + 1)
        assert row.value in counts[lo - 1:hi]


def test_heavy_hitter_films_are_exact(spark, sf001):
    lines = valid_ratings(read_table(spark, sf001, "ratings")).groupBy("item_id").count().collect()
    n = sum(r["count"] for r in lines)
    want = sorted((r["item_id"], r["count"], r["count"] / n) for r in lines if r["count"] >= 0.01 * n)
    assert want and sorted(tuple(r) for r in heavy_hitter_films(spark, sf001).collect()) == want


def _shingles(text):
    w = [x for x in re.split(r"[^\w]+|_", text.lower()) if x]
    return {tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)}


def test_near_duplicates_against_brute_force(spark):
    rng = random.Random(7)
    vocab = [f"w{i}" for i in range(400)]
    base = [" ".join(rng.choice(vocab) for _ in range(120)) for _ in range(12)]
    docs = []
    for i, b in enumerate(base):
        docs.append((f"u{i}a", b))
        words = b.split()
        words[rng.randrange(len(words))] = "changed"
        docs.append((f"u{i}b", " ".join(words)))
        if i % 3 == 0:
            docs.append((f"u{i}c", b))
    docs.append(("short1", "Tiny text"))
    docs.append(("short2", "tiny TEXT"))
    df = spark.createDataFrame(docs, "url STRING, article STRING")
    got = {(r.url_a, r.url_b): r.jaccard for r in near_duplicate_pairs(df, "url", "article", 0.8).collect()}
    want = {}
    for (a, ta), (b, tb) in itertools.combinations(docs, 2):
        sa, sb = _shingles(ta), _shingles(tb)
        j = len(sa & sb) / len(sa | sb)
        if j >= 0.8:
            want[tuple(sorted((a, b)))] = j
    assert got.keys() == want.keys()
    assert all(abs(got[p] - want[p]) < 1e-9 for p in got)


def test_sums_before_a_moment_cross_batches_and_ranges(spark):
    rows = [(i % 7 if i % 3 else 0, i // 4, i % 5 - 1, i / 2) for i in range(3000)]
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    kept = spark.conf.get(size)
    spark.conf.set(size, "7")
    try:
        made = spark.createDataFrame(rows, "k BIGINT, at BIGINT, n INT, x DOUBLE").repartition(4)
        got = with_sums_before(made, ["k"], "at", {"ns": "n", "xs": "x"}).collect()
    finally:
        spark.conf.set(size, kept)
    expected = [(k, at, n, x, *(sum(r[c] for r in rows if r[0] == k and r[1] < at) for c in (2, 3))) for k, at, n, x in rows]
    assert sorted(map(tuple, got)) == sorted(expected)
