"""How published articles were changed afterwards, from repeated fetches of their pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinetally.functions.html import extract_content
from cinetally.functions.text import words
from cinetally.operators.lineage import materialize
from cinetally.sources.tables import read_table


def article_versions(pages: DataFrame) -> DataFrame:
    """``url, version, article, valid_from, valid_to, fetches``: runs of successive good fetches with the same text.

    A page without a content element has a NULL article, which is a version like any other. A text that
    returns later is a new version. ``valid_to`` is NULL for the last one.
    """
    good = pages.filter((F.col("http_status") == 200) & F.col("html").isNotNull())
    texts = good.select("url", "fetched_at", "page_id", extract_content("html")["article"].alias("article"))
    order = Window.partitionBy("url").orderBy("fetched_at", "page_id")
    same = (F.row_number().over(order) > 1) & F.col("article").eqNullSafe(F.lag("article").over(order))
    numbered = texts.withColumn("_new", F.when(same, 0).otherwise(1)).withColumn("version", F.sum("_new").over(order).cast("int"))
    versions = numbered.groupBy("url", "version").agg(
        F.max("article").alias("article"), F.min("fetched_at").alias("valid_from"), F.count("*").alias("fetches"))
    ends = F.lead("valid_from").over(Window.partitionBy("url").orderBy("version"))
    return versions.select("url", "version", "article", "valid_from", ends.alias("valid_to"), "fetches")


def word_changes(versions: DataFrame) -> DataFrame:
    """``url, version, words_added, words_removed`` against the version before, where any word changed.

    Each version's words count for it and against the next one; what is left of a word was added or removed.
    """
    counts = versions.select("url", "version", F.explode(words(F.col("article"))).alias("word")).groupBy(
        "url", "version", "word").agg(F.count("*").alias("n"))
    against = F.explode(F.array(F.struct(F.col("version").alias("version"), F.col("n").alias("n")),
                                F.struct((F.col("version") + 1).alias("version"), (-F.col("n")).alias("n"))))
    left = counts.select("url", "word", against.alias("c")).groupBy("url", "c.version", "word").agg(F.sum("c.n").alias("n")).filter("n != 0")
    return left.groupBy("url", "version").agg(F.sum(F.greatest("n", F.lit(0))).alias("words_added"),
                                              F.sum(F.greatest(-F.col("n"), F.lit(0))).alias("words_removed"))


def revision_history(pages: DataFrame) -> DataFrame:
    """All versions of each page with the number of words added and removed; NULL for first versions."""
    versions = materialize(article_versions(pages), "versions")
    revised = versions.filter("version > 1 OR valid_to IS NOT NULL")
    out = versions.join(word_changes(revised), ["url", "version"], "left")
    changes = [F.when(F.col("version") > 1, F.coalesce(c, F.lit(0))).alias(c) for c in ("words_added", "words_removed")]
    return out.select(*versions.columns, *changes)


def article_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each stored page's article, when it was seen, and how much was rewritten."""
    return revision_history(read_table(spark, data_dir, "web_pages"))
