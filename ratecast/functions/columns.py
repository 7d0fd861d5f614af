"""Column expressions shared by the operators.

All of them are built-in Spark SQL functions, so they run inside whole-stage codegen and
behave the same under ANSI mode and in every session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The rating scale: half stars from 0.5 to 5.0.
HALF_STARS = tuple(k / 2 for k in range(1, 11))

# '(' followed by one or more ASCII digits and ')': the release-year marker in a title.
BRACKETED_NUMBER = r"\(([0-9]+)\)"

# Leftmost white-space run followed by a bracketed number, with everything before it
# captured, so that replacing with the capture removes only the first such match.
FIRST_SPACED_BRACKETED_NUMBER = r"(?s)^(.*?)\s+\([0-9]+\)"

SECONDS_PER_DAY = 86400


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_rating(rating: str | Column = "rating") -> Column:
    """True when the rating is one of 0.5, 1.0, ..., 5.0; false for null or off-scale."""
    r = col_of(rating)
    return F.coalesce(r.isin(*HALF_STARS), F.lit(False))


def on_rating_scale(rating: str | Column = "rating") -> Column:
    """The same test as a row filter (null counts as false), in a form Parquet can push down."""
    return col_of(rating).isin(*HALF_STARS)


def release_year(title: str | Column = "title") -> Column:
    """The number inside the first '(' digits ')' of the title, or null when absent."""
    digits = F.regexp_extract(col_of(title), BRACKETED_NUMBER, 1)
    return F.when(digits != "", digits.try_cast("int"))


def strip_title_year(title: str | Column = "title") -> Column:
    """The title without its first white-space run followed by '(' digits ')'."""
    return F.regexp_replace(col_of(title), FIRST_SPACED_BRACKETED_NUMBER, "$1")


def bracketed_number_count(title: str | Column = "title") -> Column:
    """Non-overlapping occurrences of '(' digits ')' in the title."""
    return F.coalesce(F.regexp_count(col_of(title), F.lit(BRACKETED_NUMBER)), F.lit(0))


def utc_day(epoch_seconds: str | Column = "rated_at") -> Column:
    """UTC calendar date of an epoch-seconds value, independent of the session zone."""
    days = F.floor(col_of(epoch_seconds) / F.lit(SECONDS_PER_DAY)).try_cast("int")
    return F.date_from_unix_date(days)


def utc_year(epoch_seconds: str | Column = "rated_at") -> Column:
    """UTC calendar year of an epoch-seconds value."""
    return F.year(utc_day(epoch_seconds))


def year_start(year: int) -> int:
    """Epoch seconds at the start of a UTC calendar year."""
    return int(dt.datetime(year, 1, 1, tzinfo=dt.timezone.utc).timestamp())


def epoch_instant(epoch_seconds: str | Column = "rated_at") -> Column:
    """The instant that many seconds after 1970-01-01 00:00:00 UTC."""
    return F.timestamp_seconds(col_of(epoch_seconds))


def tab_delimited(line: str | Column = "line") -> Column:
    """Every '::' replaced by one tab, left to right without overlap."""
    return F.replace(col_of(line), F.lit("::"), F.lit("\t"))
