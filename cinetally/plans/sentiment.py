"""Article polarity: a text classifier trained on human judgments of page text.

Judgments are averaged per article URL into a label; the article text comes from
the page extraction. A URL's split is fixed by its MD5, so it never changes
between runs. The model is a multinomial naive Bayes classifier over the counts of
words that occur in at least five training articles (most words of a page carry no
polarity, and dropping rare ones removes most of the noise). It was chosen over TF-IDF
with logistic regression by validation inside the training URLs. Its vocabulary is a table
of word weights, counted by grouping and joined to the words of the articles to score.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetally.functions.text import words
from cinetally.operators.lineage import materialize, small_side, with_row_key
from cinetally.plans.articles import ARTICLE_COLUMNS, ingest_rows, page_texts
from cinetally.sources.tables import read_table

# Words in fewer training articles carry no weight.
MIN_DOC_FREQ = 5
TEST_PREFIXES = ("0", "1", "2", "3")


def normalised_url(url) -> F.Column:
    """The URL with a trailing '/' added when missing."""
    return F.when(url.endswith("/"), url).otherwise(F.concat(url, F.lit("/")))


def url_labels(judgments: DataFrame) -> DataFrame:
    """Per URL: label 1 if most non-NULL judgments are positive, 0 if most are negative; ties dropped."""
    p = judgments.groupBy(normalised_url(F.col("url")).alias("url")).agg(F.avg("positive").alias("_p"))
    return p.filter(F.col("_p").isNotNull() & (F.col("_p") != 0.5)).select(
        "url", F.when(F.col("_p") > 0.5, 1.0).otherwise(0.0).alias("label")
    )


def labelled_articles(judgments: DataFrame, pages: DataFrame) -> DataFrame:
    """Labelled URLs with their article text and split ('test' if MD5(url) starts with 0-3)."""
    texts = page_texts(pages).filter(F.col("article").isNotNull()).select("url", "article")
    split = F.when(F.substring(F.md5("url"), 1, 1).isin(*TEST_PREFIXES), "test").otherwise("train")
    return url_labels(judgments).join(texts, "url").withColumn("split", split)


class Polarity(NamedTuple):
    """Log odds that an article is positive: ``prior`` plus the ``weight`` of each of its words in ``weights``."""

    prior: float
    weights: DataFrame
    n_words: int


def fit_polarity(train: DataFrame, min_articles: int = MIN_DOC_FREQ) -> Polarity:
    """The model of ``train`` (``article, label``), each label and word counted once more than it occurs.

    Without a word in ``min_articles`` articles the labels' shares alone decide, and without articles all scores are 0.5.
    """
    own = words(F.col("article"))
    found = F.concat(F.transform(own, lambda w: F.struct(w.alias("word"), F.lit(1).alias("n"), F.lit(0).alias("held"))),
                     F.transform(F.array_distinct(own), lambda w: F.struct(w.alias("word"), F.lit(0).alias("n"), F.lit(1).alias("held"))))
    positive = F.col("label") == 1
    counts = train.select("label", F.explode(found).alias("w")).select("label", "w.*").groupBy("word").agg(
        F.sum(F.when(positive, F.col("n")).otherwise(0)).alias("good"), F.sum(F.when(positive, 0).otherwise(F.col("n"))).alias("bad"),
        F.sum("held").alias("held")).filter(F.col("held") >= min_articles)
    counts = materialize(counts, "word-counts")
    size = counts.agg(F.count("*").alias("words"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
                      F.coalesce(F.sum("bad"), F.lit(0)).alias("bad")).first()
    articles = train.agg(F.count_if(positive).alias("good"), F.count_if(~positive).alias("bad")).first()
    weight = F.log((F.col("good") + 1) / (size.good + size.words)) - F.log((F.col("bad") + 1) / (size.bad + size.words)) if size.words else F.lit(0.0)
    return Polarity(math.log((articles.good + 1) / (articles.bad + 1)), counts.select("word", weight.alias("weight")), size.words)


def with_polarity(model: Polarity, rows: DataFrame, out: str = "score") -> DataFrame:
    """``rows`` (with ``article``) plus the model's probability of a positive article; NULL without text."""
    keyed = with_row_key(rows, "_row", "to-score")
    used = keyed.select("_row", F.explode(words(F.col("article"))).alias("word"))
    sums = used.join(small_side(model.weights, model.n_words), "word").groupBy("_row").agg(F.sum("weight").alias("_sum"))
    odds = F.coalesce("_sum", F.lit(0.0)) + model.prior
    return keyed.join(sums, "_row", "left").select(
        *rows.columns, F.when(F.col("article").isNotNull(), 1 / (1 + F.exp(-odds))).alias(out))


def sentiment_model_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on train URLs only; report train and test counts and the test AUC."""
    data = labelled_articles(read_table(spark, data_dir, "article_judgments"),
                             read_table(spark, data_dir, "web_pages")).cache()
    train = data.filter(F.col("split") == "train")
    test = data.filter(F.col("split") == "test")
    counts = data.groupBy().agg(
        F.count(F.when(F.col("split") == "train", 1)).alias("train_rows"),
        F.count(F.when(F.col("split") == "test", 1)).alias("test_rows"),
    ).first()
    auc = None
    if test.select("label").distinct().count() == 2:
        auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label",
                                            metricName="areaUnderROC").evaluate(with_polarity(fit_polarity(train), test))
    data.unpersist()
    return spark.createDataFrame(
        [(int(counts["train_rows"]), int(counts["test_rows"]), auc)],
        "train_rows BIGINT, test_rows BIGINT, auc DOUBLE",
    )


def article_sentiment_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ingested articles scored by the polarity model trained on every judged URL."""
    pages = read_table(spark, data_dir, "web_pages")
    data = materialize(labelled_articles(read_table(spark, data_dir, "article_judgments"), pages), "labelled")
    rows = ingest_rows(read_table(spark, data_dir, "search_responses"), pages)
    rows = rows.select(*[c for c in ARTICLE_COLUMNS if c != "sentiment_score"])
    return with_polarity(fit_polarity(data), rows, "sentiment_score").select(*ARTICLE_COLUMNS)
