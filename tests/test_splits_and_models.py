"""Splits, the bias model and recommendations against brute force on small rows."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cinetally.operators import bias
from cinetally.operators.bias import fit_biases, left_out_errors
from cinetally.plans import sentiment
from cinetally.sources.tables import FILMS, GENRES


def current(spark, rows):
    """rows: (user, item, rating); seq in list order."""
    data = [(u, i, float(r), 1_700_000_000 + n, n) for n, (u, i, r) in enumerate(rows, 1)]
    return spark.createDataFrame(data, "user_id BIGINT, item_id BIGINT, rating FLOAT, unix_time BIGINT, seq BIGINT")


def brute_biases(rows, sweeps=10, ki=25.0, ku=10.0):
    df = pd.DataFrame(rows, columns=["u", "i", "r"])
    mu = df.r.mean()
    bu = {u: 0.0 for u in df.u.unique()}
    bi = {}
    for _ in range(sweeps):
        bi = {i: (g.r - mu - g.u.map(bu)).sum() / (ki + len(g)) for i, g in df.groupby("i")}
        bu = {u: (g.r - mu - g.i.map(bi)).sum() / (ku + len(g)) for u, g in df.groupby("u")}
    return mu, bi, bu


def test_bias_model_matches_brute_force(spark):
    rng = random.Random(3)
    rows = list({(rng.randint(1, 30), rng.randint(1, 20)): rng.randint(1, 5) for _ in range(300)}.items())
    rows = [(u, i, r) for (u, i), r in rows]
    model = fit_biases(current(spark, rows))
    mu, bi, bu = brute_biases(rows)
    assert model.means.first().mu == pytest.approx(mu)
    assert {r.item_id: r.b_i for r in model.items.collect()} == pytest.approx(bi)
    assert {r.user_id: r.b_u for r in model.users.collect()} == pytest.approx(bu)


def plain_baseline(rows: pd.DataFrame) -> tuple[int, float]:
    """Number of test rows, and the error of predicting them by their film's mean training rating."""
    train, test = rows[rows.split == "train"], rows[rows.split == "test"]
    guess = test.item_id.map(train.groupby("item_id").rating.mean()).fillna(train.rating.mean())
    return len(test), float(((guess - test.rating) ** 2).mean() ** 0.5)


def test_sentiment_eval_counts(spark, sf001):
    from cinetally.sources.tables import read_table

    row = sentiment.sentiment_model_eval(spark, sf001).first()
    data = sentiment.labelled_articles(read_table(spark, sf001, "article_judgments"),
                                       read_table(spark, sf001, "web_pages"))
    counts = {r.split: r["count"] for r in data.groupBy("split").count().collect()}
    assert (row.train_rows, row.test_rows) == (counts.get("train", 0), counts.get("test", 0))
    if row.test_rows >= 50:
        assert row.auc >= 0.8
    assert data.filter(F.col("url").endswith("/")).count() == data.count()


def test_sentiment_auc_at_larger_scale(spark, data_root):
    import os

    row = sentiment.sentiment_model_eval(spark, os.path.join(data_root, "sf0.1")).first()
    assert row.test_rows >= 50 and row.auc >= 0.8


def test_models_learn_nothing_from_the_ratings_they_leave_out(spark):
    """Each of three models equals one that is fitted alone on its own training rows."""
    rng = random.Random(11)
    rows = [(u, i, float(rng.randint(1, 5)), rng.choice([0, 1, 2, 4, 5])) for u in range(40) for i in rng.sample(range(25), 9)]
    ratings = spark.createDataFrame(rows, "user_id BIGINT, item_id BIGINT, rating FLOAT, left_out BIGINT")
    found = {r.model: r for r in left_out_errors(ratings, 3).collect()}
    for j in range(3):
        test = [r for r in rows if r[3] >> j & 1]
        alone = fit_biases(ratings.filter(F.col("left_out").bitwiseAND(1 << j) == 0), item_damping=None, user_damping=None)
        mu = alone.means.first().mu
        films, users = ({r[0]: r[-1] for r in side.collect()} for side in (alone.items, alone.users))
        guesses = [min(5.0, max(1.0, mu + films.get(i, 0.0) + users.get(u, 0.0))) for u, i, *_ in test]
        rmse = (sum((g - r[2]) ** 2 for g, r in zip(guesses, test)) / len(test)) ** 0.5
        assert (found[j].test_rows, found[j].rmse) == (len(test), pytest.approx(rmse))


def test_sweeps_shuffle_no_ratings(spark):
    """The ratings stay where they were dealt: a pass over them moves film biases only."""
    sweeps = bias._Sweeps(current(spark, [(u, i, 3) for u in range(9) for i in range(5)]), 1, 25.0, 10.0)
    plan = sweeps.with_members(sweeps.first_biases())._jdf.queryExecution().executedPlan().toString()
    assert "Window" in plan and "Exchange" not in plan.split("InMemoryRelation")[0].replace("BroadcastExchange", "")
    sweeps.rated.unpersist()
