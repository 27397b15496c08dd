"""The article ingest from live sources: search each active keyword, fetch the capped hits' pages.

``search`` and ``fetch`` answer requests for URLs; by default they go over HTTP. The
responses and pages are written as tables shaped like ``search_responses`` and
``web_pages`` before anything reads them, so a task retried by Spark never
changes what the ingest sees; the ingest itself is :func:`ingest_rows`.
Only the first ``per_keyword`` hits of each response are fetched.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinetally.config import table_path
from cinetally.operators.lineage import materialize
from cinetally.plans.articles import (
    ARTICLE_COLUMNS,
    ARTICLE_TABLE,
    DEFAULT_SEARCH_BASE,
    HITS_PER_KEYWORD,
    ingest_rows,
    parse_search_hits,
    run_ingest,
)
from cinetally.functions.text import md5_unit_interval, search_url
from cinetally.sinks.tables import ResultTable
from cinetally.sources.http import Client, http_client
from cinetally.sources.tables import read_table


def search_responses_for(watchlist: DataFrame, run_id: int, source_host: str, search: Client,
                         base: str = DEFAULT_SEARCH_BASE) -> DataFrame:
    """One search request per active keyword, in list order, as a ``search_responses`` table.

    A client that asks several sites may add ``source_host`` to its answers.
    """
    # Keywords are numbered before anything is fetched, so only the list itself meets in one task.
    position = F.row_number().over(Window.orderBy("list_pos"))
    active = watchlist.filter(F.col("active")).select("keyword", position.alias("keyword_pos"))
    requests = active.withColumn("_url", search_url(base, "keyword"))
    fetched = search(requests, "_url")
    if "source_host" not in fetched.columns:
        fetched = fetched.withColumn("source_host", F.lit(source_host))
    return fetched.select(
        (F.shiftleft(F.lit(run_id).cast("long"), 32) + F.col("keyword_pos")).alias("response_id"),
        F.lit(run_id).cast("long").alias("run_id"),
        "source_host",
        "keyword",
        "keyword_pos",
        F.col("fetched_at").alias("requested_at"),
        F.col("fetch_status").alias("http_status"),
        F.col("fetch_body").alias("body"),
    )


def pages_for(responses: DataFrame, fetch: Client, per_keyword: int = HITS_PER_KEYWORD) -> DataFrame:
    """Fetch the distinct post URLs among the first ``per_keyword`` hits, as a ``web_pages`` table."""
    hits, _ = parse_search_hits(responses, cap=per_keyword)
    urls = hits.filter(F.col("post_url").isNotNull()).select(F.col("post_url").alias("url")).distinct()
    fetched = fetch(urls, "url")
    return fetched.select(
        F.xxhash64("url", "fetched_at").alias("page_id"), "url", "fetched_at",
        F.col("fetch_status").alias("http_status"), F.col("fetch_body").alias("html"),
    )


def live_article_ingest(spark: SparkSession, watchlist: DataFrame, run_id: int, source_host: str,
                        search: Client = http_client(), fetch: Client = http_client(),
                        per_keyword: int = HITS_PER_KEYWORD, base: str = DEFAULT_SEARCH_BASE) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(articles, responses, pages)`` of one run: search, cap, fetch, then the ingest."""
    responses = materialize(search_responses_for(watchlist, run_id, source_host, search, base), "live-responses")
    pages = materialize(pages_for(responses, fetch, per_keyword), "live-pages")
    return ingest_rows(responses, pages, per_keyword).select(*ARTICLE_COLUMNS), responses, pages


def live_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None, search: Client = http_client(),
                fetch: Client = http_client(), scorer: Callable[[Column], Column] = md5_unit_interval,
                source_host: str = "search.example.net", base: str = DEFAULT_SEARCH_BASE,
                run_id: int | None = None) -> DataFrame:
    """Search the watchlist, fetch, score and append the new articles to the article table; return them.

    ``run_id`` defaults to the time in seconds. A run without articles writes nothing.
    """
    run_id = int(time.time()) if run_id is None else run_id
    _, responses, pages = live_article_ingest(spark, read_table(spark, data_dir, "watchlist"), run_id, source_host,
                                              search, fetch, base=base)
    table = ResultTable(spark, table_path(spark, "news_sentiments", out_dir), ARTICLE_TABLE)
    return run_ingest(spark, responses, pages, table, scorer=scorer)
