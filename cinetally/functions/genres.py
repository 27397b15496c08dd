"""Genre flag columns to genre lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from cinetally.sources.tables import GENRES


def genre_list(flag_cols: Sequence[str] = GENRES) -> Column:
    """Names of the flag columns equal to exactly 1, in column order; empty if none."""
    return F.array_compact(F.array(*[F.when(F.col(c) == 1, F.lit(c)) for c in flag_cols]))


def bad_flag_count(flag_cols: Sequence[str] = GENRES) -> Column:
    """Number of flag columns that are NULL or neither 0 nor 1."""
    terms = [F.when(F.col(c).isNull() | ~F.col(c).isin(0, 1), 1).otherwise(0) for c in flag_cols]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total.cast("int")


def flag_columns(columns: Sequence[str], first: int = 5) -> list[str]:
    """The genre flag columns of a film table: every column from position ``first`` on."""
    return list(columns[first:])
