"""An article ingest in which one failed search stops its run.

The daily ingest stores what it can and sets failed responses aside. Where half a run is
worse than none, this form stores only runs whose searches all succeeded.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetally.config import table_path
from cinetally.operators.lineage import materialize
from cinetally.plans.articles import ARTICLE_TABLE, checked_responses, run_ingest
from cinetally.sinks.tables import ResultTable
from cinetally.sources.tables import read_table


def run_outcomes(responses: DataFrame) -> DataFrame:
    """``run_id, searches, failed_response_id, failed_keyword``: how far each run gets.

    Searches go out in ``keyword_pos`` order, then by ``response_id``. The first failed one is
    the last that counts; without a failure all count and the failed columns are NULL.
    """
    place = F.struct("keyword_pos", "response_id")
    sent = checked_responses(responses).select("run_id", place.alias("place"), "keyword", F.col("reason").isNotNull().alias("failed"))
    sent = materialize(sent, "searches")
    stops = sent.filter("failed").groupBy("run_id").agg(F.min(F.struct("place", "keyword")).alias("stop"))
    counted = sent.join(stops, "run_id", "left").filter("stop IS NULL OR place <= stop.place")
    return counted.groupBy("run_id").agg(F.count("*").alias("searches"), F.max("stop.place.response_id").alias("failed_response_id"),
                                         F.max("stop.keyword").alias("failed_keyword"))


def ingest_complete_runs(spark: SparkSession, responses: DataFrame, pages: DataFrame, table: ResultTable) -> DataFrame:
    """Append the articles of all runs without a failed search to ``table``; return each run's outcome and stored articles."""
    outcomes = materialize(run_outcomes(responses), "outcomes")
    complete = outcomes.filter("failed_response_id IS NULL").select("run_id")
    stored = run_ingest(spark, responses.join(complete, "run_id", "left_semi"), pages, table)
    articles = stored.groupBy("run_id").agg(F.count("*").alias("articles"))
    return outcomes.join(articles, "run_id", "left").fillna(0, ["articles"])


def article_ingest_fail_fast(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest every stored run, or nothing of it if one of its searches failed, into a new article table."""
    table = ResultTable(spark, table_path(spark, f"news_complete_runs/{uuid.uuid4().hex[:12]}", out_dir), ARTICLE_TABLE)
    return ingest_complete_runs(spark, read_table(spark, data_dir, "search_responses"), read_table(spark, data_dir, "web_pages"), table)
