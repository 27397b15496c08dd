"""Declared schemas of the raw tables and a reader that applies them.

Reading with a declared schema (never inferring) keeps every job's input types
fixed, and lets Parquet prune to the columns a job selects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The 19 genre flag columns of the film file, in file order.
GENRES = [
    "unknown", "Action", "Adventure", "Animation", "Children", "Comedy", "Crime",
    "Documentary", "Drama", "Fantasy", "Film_Noir", "Horror", "Musical", "Mystery",
    "Romance", "Sci_Fi", "Thriller", "War", "Western",
]

MEMBERS = "user_id BIGINT, age INT, gender STRING, occupation STRING, zip_code STRING"
FILMS = (
    "item_id BIGINT, title STRING, release_date STRING, video_release_date STRING, url STRING, "
    + ", ".join(f"{g} INT" for g in GENRES)
)
RATINGS = "seq BIGINT, user_id BIGINT, item_id BIGINT, rating FLOAT, unix_time BIGINT"
WATCHLIST = "keyword_id BIGINT, keyword STRING, list_pos INT, added_on DATE, active BOOLEAN"
SEARCH_RESPONSES = (
    "response_id BIGINT, run_id BIGINT, source_host STRING, keyword STRING, keyword_pos INT, "
    "requested_at TIMESTAMP, http_status INT, body STRING"
)
WEB_PAGES = "page_id BIGINT, url STRING, fetched_at TIMESTAMP, http_status INT, html STRING"
ARTICLE_JUDGMENTS = (
    "judgment_id BIGINT, url STRING, rater STRING, judged_at TIMESTAMP, positive INT"
)

SCHEMAS = {
    "members": MEMBERS,
    "films": FILMS,
    "ratings": RATINGS,
    "watchlist": WATCHLIST,
    "search_responses": SEARCH_RESPONSES,
    "web_pages": WEB_PAGES,
    "article_judgments": ARTICLE_JUDGMENTS,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``{data_dir}/{name}.parquet`` with the table's declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
