"""Text expressions: Unicode strip, form-encoding, placeholder score, word lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space, plus the four ASCII separator
# characters that Python's str.strip() also removes.
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def strip_unicode(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (``trim`` removes only spaces)."""
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col, _EDGE_SPACE, "")


def blank_to_null(col: Column) -> Column:
    return F.when(col == "", F.lit(None)).otherwise(col)


def form_encode(col: Column | str) -> Column:
    """``application/x-www-form-urlencoded`` form of a string.

    ASCII letters, digits and ``. - * _`` stay, a space becomes ``+`` and every other
    UTF-8 byte becomes ``%XX`` with upper-case hex digits.
    """
    return F.url_encode(F.col(col) if isinstance(col, str) else col)


def search_url(base: str, keyword: Column | str) -> Column:
    """``base?q=<form-encoded keyword>``."""
    return F.concat(F.lit(base), F.lit("?q="), form_encode(keyword))


def md5_unit_interval(text: Column) -> Column:
    """First 8 hex digits of MD5(text) as an unsigned number divided by 2^32.

    A deterministic stand-in for a sentiment score; it measures nothing about the text.
    """
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def placeholder_score(title: Column | str, article: Column | str) -> Column:
    """Placeholder sentiment of ``title + ' ' + article``; NULL when either is NULL."""
    return md5_unit_interval(scoring_text(title, article))


def scoring_text(title: Column | str, article: Column | str) -> Column:
    """The text a scorer sees: title, a space, then the article body."""
    t = F.col(title) if isinstance(title, str) else title
    a = F.col(article) if isinstance(article, str) else article
    return F.concat(t, F.lit(" "), a)


def score_text(df, scorer, title: str = "title", article: str = "article", out: str = "sentiment_score"):
    """Add ``out`` = ``scorer(title + ' ' + article)``; ``scorer`` maps a text column to a [0, 1] column.

    A scorer may be a native expression (such as :func:`md5_unit_interval`) or a
    ``pandas_udf``.
    """
    return df.withColumn(out, scorer(scoring_text(title, article)))


def words(text: Column) -> Column:
    """Lower-cased words: runs of Unicode letters or digits, empty pieces dropped."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: F.length(w) > 0)


def url_host(url: Column) -> Column:
    """Lower-cased part of a URL between ``://`` and the next ``/``."""
    return F.lower(F.regexp_extract(url, r"://([^/]*)", 1))


def double_as_text(col: Column) -> Column:
    """Plain decimal text of a double that reads back to the same double.

    The cast to a decimal goes through the shortest round-trip digits; trailing
    zeros are then dropped, so no exponent notation appears for values between
    1e-13 and 1e7. Other magnitudes keep Spark's own text form, which also reads back.
    """
    plain = F.regexp_replace(F.regexp_replace(col.cast("decimal(38,30)").cast("string"), "0+$", ""), r"\.$", ".0")
    return F.when(F.abs(col) < F.lit(1e7), plain).otherwise(col.cast("string"))
