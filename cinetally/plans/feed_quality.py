"""Checks of the rating feed: references to unknown members or films, and late arrival."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetally.config import table_path
from cinetally.functions.dates import utc_date_of_seconds
from cinetally.operators.ordered import with_running_max_before
from cinetally.plans.loads import clean_members, valid_ratings
from cinetally.sinks.tables import ResultTable
from cinetally.sources.tables import read_table

ORPHAN_LINES = "kind STRING, id BIGINT, seq BIGINT, user_id BIGINT, item_id BIGINT, rating FLOAT, unix_time BIGINT"
LATE_AFTER_SECONDS = 3600


def orphan_lines(valid: DataFrame, members: DataFrame, films: DataFrame) -> DataFrame:
    """Valid lines whose member is not a clean member, or whose film is not in the film file."""
    users = valid.join(members.select("user_id"), "user_id", "left_anti").select(
        F.lit("unknown_user").alias("kind"), F.col("user_id").alias("id"), "*"
    )
    items = valid.join(films.select("item_id"), "item_id", "left_anti").select(
        F.lit("unknown_item").alias("kind"), F.col("item_id").alias("id"), "*"
    )
    cols = ["kind", "id", "seq", "user_id", "item_id", "rating", "unix_time"]
    return users.select(*cols).unionByName(items.select(*cols))


def rating_orphans(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Count valid lines with an unknown member or film per kind; the lines go to a review table."""
    lines = orphan_lines(
        valid_ratings(read_table(spark, data_dir, "ratings")),
        clean_members(read_table(spark, data_dir, "members")),
        read_table(spark, data_dir, "films"),
    )
    review = ResultTable(spark, table_path(spark, f"rating_orphans/{uuid.uuid4().hex[:12]}", out_dir), ORPHAN_LINES)
    review.replace_with(lines)
    return review.read().groupBy("kind").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("id").alias("distinct_ids"), F.min("seq").alias("first_seq")
    )


def lateness(valid: DataFrame, late_after: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Each line with ``lag``: how far its time falls behind the newest earlier time, if beyond ``late_after``."""
    scanned = with_running_max_before(valid.select("seq", "unix_time"), "seq", "unix_time", "_newest")
    shortfall = F.col("_newest") - F.col("unix_time")
    return scanned.withColumn("lag", F.when(shortfall > late_after, shortfall))


def feed_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: lines, lines more than an hour behind the newest time already seen, and the worst lag."""
    lines = lateness(valid_ratings(read_table(spark, data_dir, "ratings")))
    return lines.groupBy(utc_date_of_seconds(F.col("unix_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("lag").alias("late_lines"),
        F.max("lag").cast("long").alias("max_lag_seconds"),
    )
