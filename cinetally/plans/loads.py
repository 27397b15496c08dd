"""Loading and validating the member file, the rating feed and the film file.

Each load has a DataFrame function (used by every later report, so a report
never reads a half-cleaned input) and a job that also writes the clean table
and a quarantine table of rejected lines with their reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetally.config import table_path
from cinetally.functions.genres import bad_flag_count, genre_list
from cinetally.functions.text import blank_to_null, strip_unicode
from cinetally.operators.ranking import latest_per_key
from cinetally.sinks.tables import ResultTable
from cinetally.sources.tables import FILMS, MEMBERS, RATINGS, read_table

MEMBER_FIELDS = ["age", "gender", "occupation", "zip_code"]
CLEAN_MEMBERS = MEMBERS
QUARANTINED_MEMBERS = MEMBERS + ", reason STRING"
VALID_RATINGS = RATINGS
QUARANTINED_RATINGS = RATINGS + ", reason STRING"
CURRENT_RATINGS = "user_id BIGINT, item_id BIGINT, rating FLOAT, unix_time BIGINT, seq BIGINT"
FILM_TABLE = "item_id BIGINT, title STRING, release_date DATE, genres ARRAY<STRING>, bad_flags INT"
QUARANTINED_FILMS = FILMS + ", bad_flags INT"

# Unix times at or above this are milliseconds.
MILLISECONDS_FROM = 100_000_000_000


# ---------------------------------------------------------------- members
def normalise_members(members: DataFrame) -> DataFrame:
    """Strip and re-case text fields; ages outside 1..120 and unknown genders become NULL."""
    gender = F.upper(strip_unicode("gender"))
    return members.select(
        "user_id",
        F.when(F.col("age").between(1, 120), F.col("age")).alias("age"),
        F.when(gender.isin("M", "F"), gender).alias("gender"),
        blank_to_null(F.lower(strip_unicode("occupation"))).alias("occupation"),
        "zip_code",
    )


def clean_members_with_quarantine(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantine)`` of the member file.

    A line without user_id is unusable. Repeated lines count once; a user_id whose
    normalised lines still differ is quarantined entirely. The per-user check is a
    ``min``/``max`` over the row, so a user with many lines never gathers them in
    one place: the lines agree exactly when the smallest equals the largest.
    """
    norm = normalise_members(members)
    row = F.struct(*[F.col(c) for c in MEMBER_FIELDS])
    per_user = norm.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.min(row).alias("lo"), F.max(row).alias("hi")
    )
    agree = F.col("lo").eqNullSafe(F.col("hi"))
    clean = per_user.filter(agree).select("user_id", *[F.col(f"lo.{c}").alias(c) for c in MEMBER_FIELDS])
    conflicting = per_user.filter(~agree).select("user_id")
    quarantine = norm.filter(F.col("user_id").isNull()).withColumn("reason", F.lit("user_id is NULL")).unionByName(
        norm.join(conflicting, "user_id", "left_semi").withColumn("reason", F.lit("conflicting lines for user_id"))
    )
    return clean, quarantine


def clean_members(members: DataFrame) -> DataFrame:
    return clean_members_with_quarantine(members)[0]


def member_file_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the member file, write the clean member table and the quarantine, return the clean rows."""
    clean, quarantine = clean_members_with_quarantine(read_table(spark, data_dir, "members"))
    ResultTable(spark, table_path(spark, "member_quarantine", out_dir), QUARANTINED_MEMBERS).append(quarantine)
    table = ResultTable(spark, table_path(spark, "members_clean", out_dir), CLEAN_MEMBERS)
    table.replace_with(clean)
    return table.read()


# ---------------------------------------------------------------- ratings
def rating_problem(r: DataFrame | None = None):
    """Reason a feed line is invalid, or NULL for a valid line."""
    return (
        F.when(F.col("user_id").isNull(), "user_id is NULL")
        .when(F.col("item_id").isNull(), "item_id is NULL")
        .when(F.col("rating").isNull(), "rating is NULL")
        .when(~F.col("rating").between(1, 5), "rating outside 1..5")
        .when(F.col("unix_time").isNull(), "unix_time is NULL")
    )


def seconds(unix_time) -> F.Column:
    """Unix time in seconds; values of 1e11 and above are milliseconds and are floored."""
    return F.when(unix_time >= MILLISECONDS_FROM, F.floor(unix_time / 1000)).otherwise(unix_time).cast("long")


def validate_ratings(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(valid, quarantine)``: valid lines with times in seconds, and invalid lines with a reason."""
    checked = feed.withColumn("reason", rating_problem())
    valid = checked.filter(F.col("reason").isNull()).select(
        "seq", "user_id", "item_id", "rating", seconds(F.col("unix_time")).alias("unix_time")
    )
    return valid, checked.filter(F.col("reason").isNotNull())


def valid_ratings(feed: DataFrame) -> DataFrame:
    return validate_ratings(feed)[0]


def current_ratings_of(valid: DataFrame) -> DataFrame:
    """Each member's current rating of each film: greatest unix_time, then greatest seq."""
    return latest_per_key(valid, ["user_id", "item_id"], ["unix_time", "seq"]).select(
        "user_id", "item_id", "rating", "unix_time", "seq"
    )


def current_ratings_from(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_ratings_of(valid_ratings(read_table(spark, data_dir, "ratings")))


def rating_feed_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate the feed; write valid ratings and the quarantine; return the valid rows."""
    valid, quarantine = validate_ratings(read_table(spark, data_dir, "ratings"))
    ResultTable(spark, table_path(spark, "rating_quarantine", out_dir), QUARANTINED_RATINGS).append(quarantine)
    table = ResultTable(spark, table_path(spark, "ratings_valid", out_dir), VALID_RATINGS)
    table.replace_with(valid)
    return table.read()


def current_ratings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return the current-rating table (one row per member and film)."""
    table = ResultTable(spark, table_path(spark, "ratings_current", out_dir), CURRENT_RATINGS)
    table.replace_with(current_ratings_from(spark, data_dir))
    return table.read()


# ---------------------------------------------------------------- films
_RELEASE_FORM = r"^[0-9]{2}-[A-Za-z]{3}-[0-9]{4}$"


def release_date(text) -> F.Column:
    """``dd-Mon-yyyy`` with English month abbreviations to a date; NULL otherwise."""
    return F.when(text.rlike(_RELEASE_FORM), F.try_to_date(text, "dd-MMM-yyyy"))


def film_catalog(films: DataFrame) -> DataFrame:
    """One row per film: title as stored, parsed release date, genre list and bad flag count."""
    return films.select(
        "item_id",
        "title",
        release_date(F.col("release_date")).alias("release_date"),
        genre_list().alias("genres"),
        bad_flag_count().alias("bad_flags"),
    )


def film_catalog_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the film table, quarantine films with invalid flags (they stay in the table)."""
    films = read_table(spark, data_dir, "films")
    quarantine = films.withColumn("bad_flags", bad_flag_count()).filter(F.col("bad_flags") > 0)
    ResultTable(spark, table_path(spark, "film_quarantine", out_dir), QUARANTINED_FILMS).append(quarantine)
    table = ResultTable(spark, table_path(spark, "films_clean", out_dir), FILM_TABLE)
    table.replace_with(film_catalog(films))
    return table.read()
