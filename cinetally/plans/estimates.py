"""Approximate statistics of the rating feed, each within a stated error."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetally.operators.lineage import materialize
from cinetally.operators.sketches import approx_distinct, approx_quantiles
from cinetally.plans.loads import current_ratings_from, valid_ratings
from cinetally.sources.tables import read_table


def approx_distinct_raters_per_item(spark: SparkSession, data_dir: str, lg_k: int = 16) -> DataFrame:
    """Estimated distinct raters per film over all valid feed lines (HyperLogLog sketches).

    With lg_k = 16 the relative standard error is about 0.4%, so the 3% bound is
    about seven standard errors; small films are counted almost exactly.
    """
    valid = valid_ratings(read_table(spark, data_dir, "ratings"))
    return approx_distinct(valid, ["item_id"], "user_id", lg_k, "raters_estimate")


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of current ratings per member."""
    per_user = current_ratings_from(spark, data_dir).groupBy("user_id").agg(F.count(F.lit(1)).alias("c"))
    return approx_quantiles(per_user, "c", [0.5, 0.9, 0.99])


def heavy_hitter_films(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Films holding at least 1% of valid feed lines.

    Lines are counted per film in each task before the shuffle, so the counts are exact at
    the cost of one row per film and task.
    """
    counts = materialize(valid_ratings(read_table(spark, data_dir, "ratings")).groupBy("item_id").agg(
        F.count(F.lit(1)).alias("lines_estimate")), "film-lines")
    n = counts.agg(F.sum("lines_estimate")).first()[0] or 1
    share = F.col("lines_estimate") / F.lit(float(n))
    return counts.withColumn("share_estimate", share).filter(F.col("share_estimate") >= min_share)
