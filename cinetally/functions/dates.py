"""Date and time expressions, computed on UTC independent of the session time zone.

Dates come from whole days since the epoch, so a session in another time zone
still labels a Unix time with its UTC calendar day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
MICROS_PER_DAY = SECONDS_PER_DAY * 1_000_000


def utc_date_of_seconds(seconds: Column) -> Column:
    """UTC calendar date of a Unix time in seconds."""
    return F.date_from_unix_date(F.floor(seconds / F.lit(SECONDS_PER_DAY)).cast("int"))


def utc_date_of_timestamp(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return utc_date_of_seconds(F.unix_micros(ts) / F.lit(1_000_000))


def weekday(date: Column) -> Column:
    """0 for Monday to 6 for Sunday."""
    return F.weekday(date)


def is_working_day(date: Column) -> Column:
    """Monday to Friday; there is no holiday calendar."""
    return weekday(date) < 5


def next_working_day(date: Column, weekend: str = "monday") -> Column:
    """The working day after ``date``.

    The candidate is the next calendar day. With ``weekend="monday"`` a Saturday or
    Sunday candidate moves to the following Monday. With ``weekend="plus3"`` a weekend
    candidate moves three days on, as the original timetable did (Saturday to
    Tuesday, Sunday to Wednesday).
    """
    cand = F.date_add(date, 1)
    wd = weekday(cand)
    if weekend == "monday":
        return F.when(wd == 5, F.date_add(cand, 2)).when(wd == 6, F.date_add(cand, 1)).otherwise(cand)
    if weekend == "plus3":
        return F.when(wd >= 5, F.date_add(cand, 3)).otherwise(cand)
    raise ValueError(f"unknown weekend rule: {weekend}")


def at_time_of_day(ts: Column, hour: int, minute: int) -> Column:
    """``ts`` on the same UTC date with hour and minute replaced; seconds and fractions kept."""
    micros = F.unix_micros(ts)
    day_start = F.floor(micros / F.lit(MICROS_PER_DAY)) * F.lit(MICROS_PER_DAY)
    within_minute = F.pmod(micros, F.lit(60_000_000))
    offset = (hour * 3600 + minute * 60) * 1_000_000
    return F.timestamp_micros(day_start + F.lit(offset) + within_minute)


def day_key(date: Column) -> Column:
    """``yyyy-MM-dd`` text of a date."""
    return F.date_format(date, "yyyy-MM-dd")
