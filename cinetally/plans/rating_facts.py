"""One wide table of current ratings from the delimited text files of members, films and ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetally.config import table_path
from cinetally.functions.genres import bad_flag_count
from cinetally.operators.ranking import latest_per_key
from cinetally.plans.loads import (
    QUARANTINED_FILMS,
    QUARANTINED_MEMBERS,
    QUARANTINED_RATINGS,
    clean_members_with_quarantine,
    film_catalog,
    validate_ratings,
)
from cinetally.sinks.tables import ResultTable
from cinetally.sources.delimited import read_items, read_ratings, read_users

RATING_FACTS = ("user_id BIGINT, item_id BIGINT, rating FLOAT, unix_time BIGINT, age INT, gender STRING, "
                "occupation STRING, title STRING, release_date DATE, genres ARRAY<STRING>")


def rating_facts(spark: SparkSession, members_path: str, films_path: str, ratings_path: str,
                 out_dir: str | None = None, encoding: str = "UTF-8") -> DataFrame:
    """Load the three files, write the wide table and the unusable lines, return the wide table.

    A member's newest rating of a film counts, by time and then by the greater rating, as
    the rating file has no line numbers. Ratings of unknown members or films are left out.
    """
    members, bad_members = clean_members_with_quarantine(read_users(spark, members_path, encoding))
    ratings = read_ratings(spark, ratings_path, encoding).withColumn("seq", F.lit(None).cast("long"))
    valid, bad_ratings = validate_ratings(ratings)
    films = read_items(spark, films_path, encoding)
    bad_films = films.withColumn("bad_flags", bad_flag_count()).filter("bad_flags > 0 OR item_id IS NULL")
    for name, schema, lines in (("member_quarantine", QUARANTINED_MEMBERS, bad_members),
                                ("rating_quarantine", QUARANTINED_RATINGS, bad_ratings),
                                ("film_quarantine", QUARANTINED_FILMS, bad_films)):
        ResultTable(spark, table_path(spark, name, out_dir), schema).append(lines)
    newest = latest_per_key(valid.drop("seq"), ["user_id", "item_id"], ["unix_time", "rating"])
    wide = newest.join(members, "user_id").join(film_catalog(films), "item_id").select(
        "user_id", "item_id", "rating", "unix_time", "age", "gender", "occupation", "title", "release_date", "genres")
    table = ResultTable(spark, table_path(spark, "rating_facts", out_dir), RATING_FACTS)
    table.replace_with(wide)
    return table.read()
