"""The original delimited text formats of the rating data, read with fixed schemas.

The member and film files are pipe-separated and the rating file is
tab-separated, none with a header. A field that does not parse becomes NULL
(``PERMISSIVE`` mode) and extra trailing fields are ignored, so a short schema
reads just the leading fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinetally.sources.tables import GENRES

USER_FILE = "user_id BIGINT, age INT, gender STRING, occupation STRING, zip_code STRING"
RATING_FILE = "user_id BIGINT, item_id BIGINT, rating FLOAT, unix_time BIGINT"
TITLE_FILE = "item_id BIGINT, title STRING"
ITEM_FILE = (
    "item_id BIGINT, title STRING, release_date STRING, video_release_date STRING, url STRING, "
    + ", ".join(f"{g} INT" for g in GENRES)
)


# A field with a separator, quote or line break stands in quotes, with its own quotes doubled.
_FORMAT = {"header": False, "quote": '"', "escape": '"', "lineSep": "\n", "nullValue": "", "emptyValue": "",
           "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def _read(spark: SparkSession, path: str, schema: str, sep: str, encoding: str, breaks: bool = True) -> DataFrame:
    """``breaks``: fields may hold line breaks, so Spark reads each file in one task."""
    return spark.read.schema(schema).options(**_FORMAT, mode="PERMISSIVE", encoding=encoding, multiLine=breaks).csv(
        path, sep=sep)


def read_users(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Members are grouped next; their lines are dealt out first, so that the task that reads a file need not sort all of it."""
    lines = _read(spark, path, USER_FILE, "|", encoding)
    return lines.repartition(*lines.columns)


def read_ratings(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    return _read(spark, path, RATING_FILE, "\t", encoding, breaks=False)


def read_titles(spark: SparkSession, path: str, encoding: str = "ISO-8859-1") -> DataFrame:
    """The first two fields of the item file."""
    return _read(spark, path, TITLE_FILE, "|", encoding)


def read_items(spark: SparkSession, path: str, encoding: str = "ISO-8859-1") -> DataFrame:
    """All 24 fields of the item file."""
    return _read(spark, path, ITEM_FILE, "|", encoding)


def write_delimited(df: DataFrame, path: str, sep: str) -> None:
    """Write rows as headerless delimited text; NULL becomes an empty field."""
    df.write.mode("errorifexists").options(**_FORMAT).csv(path, sep=sep)
