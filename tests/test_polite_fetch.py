"""Polite fetching with made-up sites: pauses, retries, and going on after a stop."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cinetally.plans.polite_fetch import FETCH_LOG, fetch_politely, fetched_pages
from cinetally.sinks.tables import ResultTable
from cinetally.sources.http import paced_client


def assert_polite(log):
    """At most a request per second and host, and growing pauses between the attempts of a page."""
    hosts, pages = defaultdict(list), defaultdict(dict)
    for r in log:
        hosts[r.host].append(r.started_s)
        assert r.attempt not in pages[r.url]
        pages[r.url][r.attempt] = r
    assert all(len(set(starts)) == len(starts) and min(starts) == 0 for starts in hosts.values())
    for tries in pages.values():
        assert sorted(tries) == list(range(1, len(tries) + 1))
        assert all(tries[k].started_s - tries[k - 1].started_s >= {2: 2, 3: 4}[k] for k in tries if k > 1)
        assert [k for k in tries if tries[k].good] in ([], [len(tries)])
        assert tries[len(tries)].good or len(tries) == 3
    return {url: len(tries) for url, tries in pages.items()}


@pytest.mark.parametrize("per_host", [3, 100])
def test_a_stopped_run_goes_on_from_its_log(spark, out_dir, per_host):
    """Page k of a site is good at its attempt k modulo 4, or never if that is 0."""
    urls = [f"https://{site}.example/{k}" for site, n in (("big", 11), ("small", 1)) for k in range(1, n + 1)] + ["no-host/2", None]
    table = spark.createDataFrame([(u,) for u in urls + urls[:3]], "url STRING")

    def client(requests, url_col):
        good_at = F.regexp_extract(url_col, r"(\d+)$", 1).cast("int") % 4
        good = F.col("attempt") == good_at
        return requests.withColumns({"fetch_status": F.when(good, 200).otherwise(503), "fetch_body": F.concat(F.lit("page "), url_col),
                                     "fetched_at": F.current_timestamp()})

    log = ResultTable(spark, f"{out_dir}/log", FETCH_LOG)
    assert not fetch_politely(table, log, client, per_host=per_host, batches=1)
    before = log.read().collect()
    assert fetch_politely(table, ResultTable(spark, f"{out_dir}/log", FETCH_LOG), client, per_host=per_host)
    after = log.read().collect()
    assert set(before) < set(after)
    assert assert_polite(after) == {u: int(u.split("/")[-1]) % 4 or 3 for u in urls if u}
    stored = [(r.url, r.html) for r in fetched_pages(log.read()).collect()]
    assert sorted(stored) == sorted((u, f"page {u}") for u in urls if u and int(u.split("/")[-1]) % 4)
    parts = log.part_numbers()
    assert fetch_politely(table, log, client) and log.part_numbers() == parts


def test_paced_requests_wait_for_their_host(spark):
    plan = [(f"https://{h}/{k}", h, 1, k, 1 if k else 0) for h in ("a", "b") for k in range(3)]
    requests = spark.createDataFrame(plan, "url STRING, host STRING, attempt INT, started_s BIGINT, wait_s INT")
    times = defaultdict(list)
    for r in paced_client(lambda url: (200, url))(requests, "url").orderBy("fetched_at").collect():
        assert (r.fetch_status, r.fetch_body) == (200, r.url)
        times[r.host].append(r.fetched_at)
    for at in times.values():
        assert len(at) == 3 and all((y - x).total_seconds() > 0.98 for x, y in zip(at, at[1:]))
