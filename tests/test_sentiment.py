"""The polarity model on small made-up articles and on the test tables."""

from __future__ import annotations

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from cinetally.functions.text import words
from cinetally.plans.articles import ARTICLE_COLUMNS, ingest_rows
from cinetally.plans.sentiment import article_sentiment_scoring, fit_polarity, labelled_articles, with_polarity
from cinetally.sources.tables import read_table


def test_small_training_sets_still_give_scores(spark):
    """Invented articles: where no word reaches the threshold of five, the labels' shares decide."""
    train = spark.createDataFrame([("good day", 1.0), ("bad day", 0.0)] * 2 + [("good", 1.0), (None, 1.0)], "article STRING, label DOUBLE")
    assert {r.article: r.score for r in with_polarity(fit_polarity(train), train).collect()} == {
        "good day": pytest.approx(5 / 8), "bad day": pytest.approx(5 / 8), "good": pytest.approx(5 / 8), None: None}
    model = fit_polarity(train, min_articles=2)
    scores = {r.article: r.score for r in with_polarity(model, train).collect()}
    assert scores["good day"] > 0.5 > scores["bad day"]
    assert {r.score for r in with_polarity(fit_polarity(train.limit(0)), train).collect()} == {0.5, None}


def test_scores_equal_a_naive_bayes_classifier(spark, sf001):
    """The same counts given to Spark ML's classifier lead to the same probabilities."""
    data = labelled_articles(read_table(spark, sf001, "article_judgments"), read_table(spark, sf001, "web_pages")).cache()
    split = data.withColumn("words", words(F.col("article")))
    stages = [CountVectorizer(inputCol="words", outputCol="features", minDF=5), NaiveBayes(smoothing=1.0)]
    want = Pipeline(stages=stages).fit(split).transform(split).select("url", vector_to_array("probability")[1]).collect()
    got = {r.url: r.score for r in with_polarity(fit_polarity(data), data).collect()}
    assert got == {url: pytest.approx(score, abs=1e-9) for url, score in want} and len(got) > 10


def test_every_article_is_scored(spark, sf001):
    scored = article_sentiment_scoring(spark, sf001)
    articles = ingest_rows(read_table(spark, sf001, "search_responses"), read_table(spark, sf001, "web_pages"))
    assert scored.columns == ARTICLE_COLUMNS
    assert scored.count() == articles.count()
    wrong = (F.col("article").isNull() != F.col("sentiment_score").isNull()) | ~F.col("sentiment_score").between(0, 1)
    assert scored.filter(wrong).isEmpty()
