"""Daily news-article ingest: search responses to scored article records.

A run asks one news site's search endpoint for each watchlist keyword. The
stored responses are parsed into hits (failed or unparsable responses go to
quarantine), each response is capped to its first hits *before* any cleaning,
page text is attached from the latest good fetch of each URL, incomplete
records are dropped, repeated (title, excerpt) pairs within a run keep their
first occurrence, and records are ordered by their publication string. All of
it is one Spark plan over the whole table of responses; per-row Python only
extracts page text.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinetally.config import table_path
from cinetally.functions.dates import utc_date_of_timestamp
from cinetally.functions.html import extract_content
from cinetally.functions.text import md5_unit_interval, score_text, search_url, url_host
from cinetally.operators.ranking import first_per_key, latest_per_key
from cinetally.operators.lineage import materialize
from cinetally.sinks.tables import ResultTable, append_with_ids, as_text_columns
from cinetally.sources.tables import SEARCH_RESPONSES, read_table

# Declared schema of a search response body. Each match is first taken as JSON text of its own, so that
# one of an unexpected kind costs its own fields only.
BODY_SCHEMA = "total_hits BIGINT, matches ARRAY<STRING>"
HIT_FIELDS = ["post_url", "cover_image", "title", "excerpt", "published_date"]
HIT_SCHEMA = ", ".join(f"{field} STRING" for field in HIT_FIELDS)
RESPONSE_KEYS = ["response_id", "run_id", "source_host", "keyword", "keyword_pos"]
DEFAULT_SEARCH_BASE = "https://search.example.net/backend/search/"
HITS_PER_KEYWORD = 5

ARTICLE_COLUMNS = ["run_id", "title", "post_url", "created_at", "short_desc", "article", "company", "source",
                   "sentiment_score"]
ARTICLE_TABLE = ("id BIGINT, run_id BIGINT, title STRING, post_url STRING, created_at STRING, short_desc STRING, "
                 "article STRING, company STRING, source STRING, sentiment_score DOUBLE")
ARTICLE_TEXT_TABLE = ("id BIGINT, run_id STRING, title STRING, post_url STRING, created_at STRING, "
                      "short_desc STRING, article STRING, company STRING, source STRING, sentiment_score STRING")
QUARANTINED_RESPONSES = SEARCH_RESPONSES + ", reason STRING"
MISSING_CONTENT = "url STRING, page_id BIGINT, fetched_at TIMESTAMP, error STRING"


# ---------------------------------------------------------------- parsing
def is_json_object(text: Column) -> Column:
    """Whether the whole text is one JSON object: as the first element of an array it must leave room for the second."""
    pair = F.from_json(F.concat(F.lit("["), text, F.lit(',"end of body"]')), "ARRAY<STRING>")
    return text.rlike(r"^\s*\{") & F.coalesce((F.size(pair) == 2) & (F.get(pair, F.lit(1)) == "end of body"), F.lit(False))


def response_problem() -> Column:
    """Why a response is unusable, or NULL: it needs status 200 and a JSON object body."""
    return (
        F.when(F.col("http_status") != 200, F.concat(F.lit("http status "), F.col("http_status").cast("string")))
        .when(F.col("body").isNull(), "body is NULL")
        .when(~is_json_object(F.col("body")), "body is not a JSON object")
    )


def checked_responses(responses: DataFrame) -> DataFrame:
    """Responses with ``reason`` (NULL if usable) and the parsed body ``parsed``."""
    return responses.withColumn("reason", response_problem()).withColumn(
        "parsed", F.when(F.col("reason").isNull(), F.from_json("body", BODY_SCHEMA))
    )


def hits_of(checked: DataFrame, cap: int | None = None) -> DataFrame:
    """One row per element of ``matches`` of each usable response, with its 1-based position.

    An element that is no JSON object, such as a number, has NULL fields.
    With ``cap`` the array is cut to its first ``cap`` elements before exploding.
    """
    matches = F.col("parsed.matches")
    if cap is not None:
        matches = F.slice(matches, 1, cap)
    usable = checked.filter(F.col("reason").isNull())
    exploded = usable.select(*RESPONSE_KEYS, F.posexplode(matches).alias("_pos", "_match")).withColumn(
        "_hit", F.from_json("_match", HIT_SCHEMA))
    return exploded.select(
        *RESPONSE_KEYS,
        (F.col("_pos") + 1).cast("int").alias("hit_pos"),
        *[F.col(f"_hit.{f}").alias(f) for f in HIT_FIELDS],
    )


def parse_search_hits(responses: DataFrame, cap: int | None = None) -> tuple[DataFrame, DataFrame]:
    """``(hits, quarantine)`` of a table of stored search responses."""
    checked = checked_responses(responses)
    quarantine = checked.filter(F.col("reason").isNotNull()).drop("parsed")
    return hits_of(checked, cap), quarantine


def search_hits_parse(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hits of every usable response in response order; failed responses are quarantined."""
    hits, quarantine = parse_search_hits(read_table(spark, data_dir, "search_responses"))
    ResultTable(spark, table_path(spark, "search_quarantine", out_dir), QUARANTINED_RESPONSES).append(quarantine)
    return hits


def first_hits(spark: SparkSession, data_dir: str, n: int = HITS_PER_KEYWORD) -> DataFrame:
    return parse_search_hits(read_table(spark, data_dir, "search_responses"), cap=n)[0]


def first_hits_per_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five hits of each response, whatever their field values."""
    return first_hits(spark, data_dir, HITS_PER_KEYWORD)


# ---------------------------------------------------------------- pages
def latest_good_fetch(pages: DataFrame) -> DataFrame:
    """Per url, the status-200 fetch with HTML and the greatest (fetched_at, page_id)."""
    good = pages.filter((F.col("http_status") == 200) & F.col("html").isNotNull())
    return latest_per_key(good.select("url", "fetched_at", "page_id", "html"), ["url"], ["fetched_at", "page_id"])


def page_texts(pages: DataFrame) -> DataFrame:
    """``url, page_id, fetched_at, article, error`` from the latest good fetch of each url."""
    latest = latest_good_fetch(pages).withColumn("_c", extract_content(F.col("html")))
    return latest.select("url", "page_id", "fetched_at", F.col("_c.article").alias("article"),
                         F.col("_c.error").alias("error"))


def page_text_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article text of each url's latest good fetch, or an error when the page has no content element."""
    return page_texts(read_table(spark, data_dir, "web_pages"))


# ---------------------------------------------------------------- records
def article_records(capped_hits: DataFrame) -> DataFrame:
    """Capped hits to clean article records, numbered per run by publication string."""
    records = capped_hits.select(
        "run_id", "keyword_pos", "hit_pos", "title", "post_url",
        F.col("published_date").alias("created_at"), F.col("excerpt").alias("short_desc"),
        F.col("keyword").alias("company"), F.col("source_host").alias("source"),
    ).na.drop(subset=["title", "short_desc", "post_url"])
    firsts = first_per_key(records, ["run_id", "title", "short_desc"], [F.col("keyword_pos"), F.col("hit_pos")])
    order = Window.partitionBy("run_id").orderBy(
        F.col("created_at").asc_nulls_last(), F.col("keyword_pos"), F.col("hit_pos")
    )
    return firsts.withColumn("position", F.row_number().over(order).cast("int")).select(
        "run_id", "position", "keyword_pos", "hit_pos", "title", "post_url", "created_at", "short_desc",
        "company", "source",
    )


def article_records_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, deduplicated and ordered article records of every run."""
    return article_records(first_hits(spark, data_dir))


def ingest_rows(responses: DataFrame, pages: DataFrame, n: int = HITS_PER_KEYWORD,
                texts: DataFrame | None = None, scorer: Callable[[Column], Column] = md5_unit_interval) -> DataFrame:
    """Scored article rows of every run, with ``position`` kept for ordering the append.

    ``texts`` may carry already extracted page texts (``url, article``).
    ``scorer`` maps the text of title and article to a score.
    """
    records = article_records(parse_search_hits(responses, cap=n)[0])
    texts = (texts if texts is not None else page_texts(pages)).select(F.col("url").alias("post_url"), "article")
    rows = records.join(texts, "post_url", "left")
    return score_text(rows, scorer)


def run_ingest(spark: SparkSession, responses: DataFrame, pages: DataFrame, table: ResultTable,
               texts: DataFrame | None = None, scorer: Callable[[Column], Column] = md5_unit_interval) -> DataFrame:
    """Append the scored rows to ``table`` in position order; an empty input writes nothing."""
    rows = materialize(ingest_rows(responses, pages, texts=texts, scorer=scorer).select("position", *ARTICLE_COLUMNS))
    if rows.isEmpty():
        return rows.select(*ARTICLE_COLUMNS)
    append_with_ids(table, rows.select(*ARTICLE_COLUMNS, "position"), ["run_id", "position"])
    return rows.select(*ARTICLE_COLUMNS)


def article_ingest_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The daily ingest of every stored run, appended to the article table."""
    responses = read_table(spark, data_dir, "search_responses")
    pages = read_table(spark, data_dir, "web_pages")
    checked = checked_responses(responses)
    ResultTable(spark, table_path(spark, "search_quarantine", out_dir), QUARANTINED_RESPONSES).append(
        checked.filter(F.col("reason").isNotNull()).drop("parsed")
    )
    texts = materialize(page_texts(pages), "page-texts")
    missing = texts.filter(F.col("error").isNotNull()).select("url", "page_id", "fetched_at", "error")
    ResultTable(spark, table_path(spark, "pages_without_content", out_dir), MISSING_CONTENT).append(missing)
    table = ResultTable(spark, table_path(spark, "news_sentiments", out_dir), ARTICLE_TABLE)
    return run_ingest(spark, responses, pages, table, texts)


def article_store_as_text(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Scored articles appended once to a new all-text table with increasing ids, read back.

    Every column becomes text (NULL stays NULL, the score in plain decimal form);
    ids rise in run and position order.
    """
    rows = ingest_rows(read_table(spark, data_dir, "search_responses"), read_table(spark, data_dir, "web_pages"))
    text = as_text_columns(
        rows.select(*ARTICLE_COLUMNS, F.col("run_id").alias("_run"), F.col("position").alias("_pos")),
        double_cols=["sentiment_score"], keep=["_run", "_pos"],
    )
    name = f"news_sentiments_text/{uuid.uuid4().hex[:12]}"
    table = ResultTable(spark, table_path(spark, name, out_dir), ARTICLE_TEXT_TABLE)
    append_with_ids(table, text, ["_run", "_pos"])
    return table.read()


# ---------------------------------------------------------------- monitoring and summaries
def search_request_urls(spark: SparkSession, data_dir: str, base: str = DEFAULT_SEARCH_BASE) -> DataFrame:
    """The search URL of each active watchlist keyword, keyword form-encoded as ``q``."""
    watch = read_table(spark, data_dir, "watchlist").filter(F.col("active"))
    return watch.select("keyword_id", "list_pos", "keyword", search_url(base, "keyword").alias("url"))


def fetch_health_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site: fetches, failures, good pages without a content element, urls and refetched urls."""
    pages = read_table(spark, data_dir, "web_pages")
    good = (F.col("http_status") == 200) & F.col("html").isNotNull()
    flagged = pages.select(
        "url",
        url_host(F.col("url")).alias("host"),
        F.when(good, 0).otherwise(1).alias("failed"),
        F.when(good & extract_content(F.col("html")).getField("error").isNotNull(), 1).otherwise(0).alias("no_content"),
    )
    per_url = flagged.groupBy("host", "url").agg(
        F.count(F.lit(1)).alias("n"), F.sum("failed").alias("failed"), F.sum("no_content").alias("no_content")
    )
    return per_url.groupBy("host").agg(
        F.sum("n").cast("long").alias("fetches"),
        F.sum("failed").cast("long").alias("failed"),
        F.sum("no_content").cast("long").alias("no_content"),
        F.count(F.lit(1)).alias("urls"),
        F.count(F.when(F.col("n") > 1, 1)).alias("refetched_urls"),
    )


def search_failures_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and UTC day: requests, HTTP failures, unparsable bodies, empty results and hits."""
    checked = checked_responses(read_table(spark, data_dir, "search_responses"))
    usable = F.col("reason").isNull()
    n_hits = F.coalesce(F.size(F.col("parsed.matches")), F.lit(0))
    n_hits = F.when(n_hits < 0, 0).otherwise(n_hits)
    return checked.groupBy("source_host", utc_date_of_timestamp(F.col("requested_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("http_status") != 200, 1)).alias("http_failed"),
        F.count(F.when((F.col("http_status") == 200) & F.col("reason").isNotNull(), 1)).alias("unparsable"),
        F.count(F.when(usable & (n_hits == 0), 1)).alias("empty"),
        F.coalesce(F.sum(F.when(usable, n_hits)), F.lit(0)).cast("long").alias("hits"),
    )


def run_first_request(responses: DataFrame) -> DataFrame:
    """Per run: the smallest requested_at."""
    return responses.groupBy("run_id").agg(F.min("requested_at").alias("first_request"))


def company_sentiment_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company keyword (case-insensitive) and run day: articles, scored articles and mean score."""
    responses = read_table(spark, data_dir, "search_responses")
    rows = ingest_rows(responses, read_table(spark, data_dir, "web_pages"))
    days = run_first_request(responses).select("run_id", utc_date_of_timestamp(F.col("first_request")).alias("day"))
    return rows.join(days, "run_id").groupBy(F.lower("company").alias("company_key"), "day").agg(
        F.count(F.lit(1)).alias("articles"),
        F.count("sentiment_score").alias("scored"),
        F.avg("sentiment_score").alias("mean_score"),
    )


def article_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct (title, excerpt): first run and its URL, runs, URLs and companies carrying it."""
    rows = ingest_rows(read_table(spark, data_dir, "search_responses"), read_table(spark, data_dir, "web_pages"))
    return rows.groupBy("title", "short_desc").agg(
        F.min("run_id").alias("first_run_id"),
        F.min_by("post_url", "run_id").alias("first_post_url"),
        F.count_distinct("run_id").alias("runs"),
        F.count_distinct("post_url").alias("urls"),
        F.count_distinct(F.lower("company")).alias("companies"),
    )


def watchlist_hit_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per active watchlist keyword: runs that searched it, runs where it had hits, ingested articles.

    Responses match a keyword case-insensitively, since a few are sent in another
    case. ``last_hit_day`` is the UTC day of the latest request that returned a hit.
    Keywords that were never searched still appear, with zero counts.
    """
    watch = read_table(spark, data_dir, "watchlist").filter(F.col("active")).select(
        "keyword_id", "keyword", F.lower("keyword").alias("_k"))
    responses = read_table(spark, data_dir, "search_responses")
    checked = checked_responses(responses)
    n_hits = F.coalesce(F.size(F.col("parsed.matches")), F.lit(0))
    searched = checked.select(
        F.lower("keyword").alias("_k"), "run_id",
        F.when(F.col("reason").isNull() & (n_hits > 0), F.col("run_id")).alias("_hit_run"),
        F.when(F.col("reason").isNull() & (n_hits > 0), utc_date_of_timestamp(F.col("requested_at"))).alias("_day"),
    ).groupBy("_k").agg(
        F.count_distinct("run_id").alias("runs_searched"),
        F.count_distinct("_hit_run").alias("runs_with_hits"),
        F.max("_day").alias("last_hit_day"),
    )
    records = article_records(parse_search_hits(responses, cap=HITS_PER_KEYWORD)[0])
    ingested = records.groupBy(F.lower("company").alias("_k")).agg(F.count(F.lit(1)).alias("articles"))
    out = watch.join(searched, "_k", "left").join(ingested, "_k", "left")
    return out.select(
        "keyword_id", "keyword",
        F.coalesce("runs_searched", F.lit(0)).alias("runs_searched"),
        F.coalesce("runs_with_hits", F.lit(0)).alias("runs_with_hits"),
        F.coalesce("articles", F.lit(0)).alias("articles"),
        "last_hit_day",
    )
