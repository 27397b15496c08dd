"""Working-day rules applied to table rows: the daily timetable's date logic as Spark jobs.

The jobs run once per working day (Monday to Friday, no holidays). These
queries apply the same rules to data: which ratings fall on working days, the
next run day after each day, and each article run's data interval and day key.
All dates are UTC, whatever the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetally.functions.dates import (
    MICROS_PER_DAY,
    at_time_of_day,
    day_key,
    is_working_day,
    next_working_day,
    utc_date_of_seconds,
    utc_date_of_timestamp,
    weekday,
)
from cinetally.plans.articles import run_first_request
from cinetally.plans.loads import current_ratings_from
from cinetally.sources.tables import read_table

EARLIEST_START = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
LATEST_START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def _utc_literal(moment: dt.datetime):
    micros = int(moment.astimezone(dt.timezone.utc).timestamp()) * 1_000_000 + moment.microsecond
    return F.timestamp_micros(F.lit(micros))


def working_day_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current ratings made Monday to Friday (UTC), with the weekday (0 Monday .. 4 Friday)."""
    cur = current_ratings_from(spark, data_dir)
    day = utc_date_of_seconds(F.col("unix_time"))
    return cur.filter(is_working_day(day)).select(
        "user_id", "item_id", "rating", "unix_time", weekday(day).cast("int").alias("weekday")
    )


def next_working_day_table(days: DataFrame) -> DataFrame:
    return days.select(
        "day",
        next_working_day(F.col("day"), "monday").alias("next_monday_rule"),
        next_working_day(F.col("day"), "plus3").alias("next_plus3_rule"),
    )


def next_working_day_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each UTC day with current ratings: the next run day under both weekend rules."""
    cur = current_ratings_from(spark, data_dir)
    days = cur.select(utc_date_of_seconds(F.col("unix_time")).alias("day")).distinct()
    return next_working_day_table(days)


def daily_intervals(first_requests: DataFrame, earliest: dt.datetime = EARLIEST_START,
                    latest: dt.datetime = LATEST_START) -> DataFrame:
    """One-day data interval from each run's first request, raised to ``earliest``, dropped after ``latest``."""
    start = F.greatest(F.col("first_request"), _utc_literal(earliest))
    return first_requests.select("run_id", start.alias("interval_start")).filter(
        F.col("interval_start") <= _utc_literal(latest)
    ).select(
        "run_id", "interval_start",
        F.timestamp_micros(F.unix_micros("interval_start") + F.lit(MICROS_PER_DAY)).alias("interval_end"),
    )


def run_daily_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each article run's one-day data interval."""
    return daily_intervals(run_first_request(read_table(spark, data_dir, "search_responses")))


def run_day_key(spark: SparkSession, data_dir: str, hour: int = 13, minute: int = 30) -> DataFrame:
    """Each article run's UTC day key, its scheduled time on that day and whether it is a working day."""
    first = run_first_request(read_table(spark, data_dir, "search_responses"))
    day = utc_date_of_timestamp(F.col("first_request"))
    return first.select(
        "run_id",
        day_key(day).alias("day_key"),
        at_time_of_day(F.col("first_request"), hour, minute).alias("scheduled_at"),
        is_working_day(day).alias("working_day"),
    )
