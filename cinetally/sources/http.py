"""Fetching search responses and pages on the executors.

A fetch function maps a URL to ``(status, body)``. It runs inside
``mapInPandas``, so requests spread over the partitions and the partition count
bounds how many run at once. The default uses the standard library with a
timeout; tests and callers can inject their own. Fetched bodies should be
stored (see :mod:`cinetally.plans.live_ingest`) before they are used twice, as
Spark may run a task again.
"""

from __future__ import annotations

import datetime as dt
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

Fetch = Callable[[str], "tuple[int, str | None]"]
# Answers requests: takes rows and their URL column, adds fetch_status, fetch_body and fetched_at.
Client = Callable[[DataFrame, str], DataFrame]

_FETCHED = T.StructType([
    T.StructField("fetch_status", T.IntegerType()),
    T.StructField("fetch_body", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])


def urllib_fetch(url: str, timeout: float = 30.0) -> tuple[int, str | None]:
    """GET ``url``; an HTTP error gives its status and body, a network failure status 0."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as err:
        body = err.read().decode("utf-8", errors="replace") if err.fp else None
        return err.code, body
    except (urllib.error.URLError, TimeoutError, OSError):
        return 0, None


def fetch_column(df: DataFrame, url_col: str, fetch: Fetch = urllib_fetch, partitions: int | None = None) -> DataFrame:
    """``df`` with ``fetch_status``, ``fetch_body`` and ``fetched_at`` of ``url_col``.

    ``partitions`` caps the number of concurrent fetching tasks.
    """
    schema = T.StructType(list(df.schema.fields) + list(_FETCHED.fields))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            results = [fetch(u) if isinstance(u, str) else (None, None) for u in pdf[url_col]]
            out = pdf.copy()
            out["fetch_status"] = pd.array([r[0] for r in results], dtype="Int32")
            out["fetch_body"] = [r[1] for r in results]
            out["fetched_at"] = pd.Timestamp(dt.datetime.now(dt.timezone.utc)).tz_localize(None)
            yield out

    source = df.repartition(partitions) if partitions else df
    return source.mapInPandas(run, schema)


def http_client(fetch: Fetch = urllib_fetch, partitions: int | None = None) -> Client:
    """A client that calls ``fetch`` for each URL, in at most ``partitions`` tasks at once."""
    return lambda requests, url_col: fetch_column(requests, url_col, fetch, partitions)


def paced_client(fetch: Fetch = urllib_fetch) -> Client:
    """A client for planned requests (``host``, ``started_s``, ``wait_s``) that keeps each host's pauses.

    All requests to one host run in one task, in order, each at least ``wait_s`` seconds after the
    previous one started. A task that Spark runs again asks again.
    """

    def answer(requests: DataFrame, url_col: str) -> DataFrame:
        schema = T.StructType(list(requests.schema.fields) + list(_FETCHED.fields))

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            begun, last = time.monotonic(), {}
            for pdf in batches:
                for at in range(len(pdf)):
                    row = pdf.iloc[at : at + 1].copy()
                    host = row["host"].iat[0]
                    time.sleep(max(0.0, last.get(host, begun) + float(row["wait_s"].iat[0]) - time.monotonic()))
                    last[host] = time.monotonic()
                    started = pd.Timestamp(dt.datetime.now(dt.timezone.utc)).tz_localize(None)
                    status, body = fetch(row[url_col].iat[0])
                    yield row.assign(fetch_status=pd.array([status], dtype="Int32"), fetch_body=[body], fetched_at=started)

        return requests.repartition("host").sortWithinPartitions("started_s").mapInPandas(run, schema)

    return answer
