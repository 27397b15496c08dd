"""Fetching many pages without crowding any site, from a log that a stopped run goes on from.

Requests are planned in batches. Each batch holds one attempt of every page that is still
open, queued per host one second apart; a page that failed waits longer before each further
attempt. A batch's answers become one complete part of the log or none of it, so a stopped
run repeats at most the batch it was in. The log also holds the pages: each good one is in the row of
the attempt that fetched it, and is never fetched again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetally.functions.text import url_host
from cinetally.operators.lineage import materialize
from cinetally.operators.ordered import with_ordinal
from cinetally.plans.articles import first_hits
from cinetally.sinks.tables import ResultTable
from cinetally.sources.http import Client

FETCH_LOG = ("url STRING, host STRING, attempt INT, started_s BIGINT, http_status INT, good BOOLEAN, "
             "fetched_at TIMESTAMP, html STRING")
# Seconds to wait before a page's first, second and third attempt; there is no fourth.
PAUSES = (1, 2, 4)
# Requests to one host in a batch: an hour's worth.
BATCH_PER_HOST = 3600


def article_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct pages that the searches' first hits point to."""
    return first_hits(spark, data_dir).select(F.col("post_url").alias("url")).dropna().distinct()


def next_requests(urls: DataFrame, log: DataFrame, pauses: Sequence[int] = PAUSES, per_host: int = BATCH_PER_HOST) -> DataFrame:
    """``url, host, attempt, started_s, wait_s``: the next attempt of each open page, at most ``per_host`` per host.

    ``started_s`` is the planned second since the run's start and ``wait_s`` the pause after the host's previous
    request. First attempts go before retries, which often have waited long enough by then.
    """
    tried = log.groupBy("url").agg(F.count("*").alias("tries"), F.max("good").alias("done"))
    pages = urls.filter("url IS NOT NULL").select("url").distinct().join(tried, "url", "left").filter("NOT coalesce(done, false)")
    attempt = (F.coalesce("tries", F.lit(0)) + 1).cast("int")
    pages = pages.select("url", url_host(F.col("url")).alias("host"), attempt.alias("attempt")).filter(F.col("attempt") <= len(pauses))
    queue = with_ordinal(pages, ["host", "attempt", "url"], "place")
    pause = F.element_at(F.array(*[F.lit(p) for p in pauses]), F.col("attempt"))
    # The queue starts late enough for each of its pages to have waited since the host's last request.
    hosts = queue.groupBy("host").agg(F.min("place").alias("first"), F.max(pause - F.col("place")).alias("late"))
    last = log.groupBy("host").agg(F.max("started_s").alias("last"))
    hosts = hosts.join(last, "host", "left").withColumn("delay", F.greatest(F.col("late") + F.col("first"), F.lit(pauses[0])))
    place = F.col("place") - F.col("first")
    start = F.when(F.col("last").isNull(), 0).otherwise(F.col("last") + F.col("delay"))
    wait = F.when(place > 0, 1).when(F.col("last").isNull(), 0).otherwise(F.col("delay"))
    return queue.join(hosts, "host").filter(place < per_host).select(
        "url", "host", "attempt", (start + place).cast("long").alias("started_s"), wait.cast("int").alias("wait_s"))


def fetch_politely(urls: DataFrame, log: ResultTable, client: Client, pauses: Sequence[int] = PAUSES,
                   per_host: int = BATCH_PER_HOST, batches: int | None = None) -> bool:
    """Fetch ``urls`` until each is good or out of attempts, going on from ``log``; whether nothing is left to do.

    ``client`` answers a table of planned requests, such as :func:`cinetally.sources.http.paced_client`. With
    ``batches`` the run stops after that many.
    """
    while True:
        requests = materialize(next_requests(urls, log.read(), pauses, per_host), "requests")
        if requests.isEmpty():
            return True
        if batches == 0:
            return False
        good = F.coalesce(F.col("fetch_status") == 200, F.lit(False))
        log.append(client(requests, "url").select(
            "url", "host", "attempt", "started_s", F.col("fetch_status").alias("http_status"), good.alias("good"), "fetched_at",
            F.when(good, F.col("fetch_body")).alias("html")))
        batches = None if batches is None else batches - 1


def fetched_pages(log: DataFrame) -> DataFrame:
    """``url, fetched_at, html`` of the pages that a log holds, each once."""
    return log.filter("good").select("url", "fetched_at", "html")
