"""Near copies among fetched articles, such as syndicated reprints under other URLs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetally.operators.similarity import near_duplicate_pairs
from cinetally.plans.articles import page_texts
from cinetally.operators.lineage import materialize
from cinetally.sources.tables import read_table


def near_duplicate_articles(spark: SparkSession, data_dir: str, min_jaccard: float = 0.8) -> DataFrame:
    """Pairs of article URLs whose texts share at least ``min_jaccard`` of their 5-word shingles."""
    texts = materialize(page_texts(read_table(spark, data_dir, "web_pages")).filter(F.col("article").isNotNull())
                        .select("url", "article"))
    pairs = near_duplicate_pairs(texts.select("url", "article"), "url", "article", min_jaccard)
    return pairs.select("url_a", "url_b", F.col("jaccard").alias("jaccard_estimate"))
