"""Parsing '::'-separated export lines into typed columns with Spark SQL functions.

Fields are trimmed of spaces only (tabs stay), so a tab-separated line never passes as
four fields. Integers are optionally signed runs of decimal digits when scanning
leniently, unsigned runs when loading; anything else is null (scan) or a quarantine
reason (load). Casts are ``try_cast``, so values too large for a bigint become null
rather than failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecast.functions.columns import is_valid_rating

SIGNED_INT = r"^[+-]?[0-9]+$"
UNSIGNED_INT = r"^[0-9]+$"
DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _field(parts: Column, i: int) -> Column:
    return F.trim(F.get(parts, i))


def _typed(text: Column, pattern: str, type_name: str) -> Column:
    return F.when(text.rlike(pattern), text.try_cast(type_name))


def is_blank(line: str = "line") -> Column:
    return F.col(line) == F.lit("")


def scan_ratings(lines: DataFrame) -> DataFrame:
    """Lenient parse of rating lines: four typed columns, unparsable fields null."""
    parts = F.split(F.col("line"), "::")
    return lines.where(~is_blank()).select(
        "archive_id",
        "line_no",
        _typed(_field(parts, 0), SIGNED_INT, "bigint").alias("user_id"),
        _typed(_field(parts, 1), SIGNED_INT, "bigint").alias("movie_id"),
        _typed(_field(parts, 2), DECIMAL, "double").alias("rating"),
        _typed(_field(parts, 3), SIGNED_INT, "bigint").alias("rated_at"),
    )


def load_ratings(lines: DataFrame, *origin: str) -> DataFrame:
    """Strict parse of rating lines with a quarantine ``reason`` (null for valid lines).

    ``origin`` names the columns that tell where a line is from, archive_id by default.

    Valid: exactly four fields; user and movie ids and the time unsigned integers; the
    rating a decimal equal to a half star from 0.5 to 5.0. Blank lines are dropped.
    """
    parts = F.split(F.col("line"), "::")
    user = _typed(_field(parts, 0), UNSIGNED_INT, "bigint")
    movie = _typed(_field(parts, 1), UNSIGNED_INT, "bigint")
    rating = _typed(_field(parts, 2), DECIMAL, "double")
    rated_at = _typed(_field(parts, 3), UNSIGNED_INT, "bigint")
    reason = (
        F.when(F.size(parts) != 4, F.lit("field_count"))
        .when(user.isNull(), F.lit("bad_user_id"))
        .when(movie.isNull(), F.lit("bad_movie_id"))
        .when(~is_valid_rating(rating), F.lit("bad_rating"))
        .when(rated_at.isNull(), F.lit("bad_rated_at"))
    )
    return lines.where(~is_blank()).select(
        *(origin or ("archive_id",)),
        "line_no",
        user.alias("user_id"),
        movie.alias("movie_id"),
        rating.alias("rating"),
        rated_at.alias("rated_at"),
        "line",
        reason.alias("reason"),
    )


def _three_fields(line: Column) -> tuple[Column, Column, Column]:
    parts = F.split(line, "::", 3)
    return (
        F.trim(F.get(parts, 0)),
        F.coalesce(F.get(parts, 1), F.lit("")),
        F.coalesce(F.get(parts, 2), F.lit("")),
    )


def scan_movies(lines: DataFrame) -> DataFrame:
    """Catalogue lines cut at their first two '::' into id, title and genres."""
    mid, title, genres = _three_fields(F.col("line"))
    return lines.where(~is_blank()).select(
        "archive_id",
        "line_no",
        _typed(mid, SIGNED_INT, "bigint").alias("movie_id"),
        title.alias("title"),
        genres.alias("genres"),
    )


def load_movies(lines: DataFrame, *origin: str) -> DataFrame:
    """Catalogue-change lines with a quarantine ``reason`` when the id is not numeric.

    ``origin`` is as in ``load_ratings``.
    """
    mid, title, genres = _three_fields(F.col("line"))
    movie = _typed(mid, UNSIGNED_INT, "bigint")
    return lines.where(~is_blank()).select(
        *(origin or ("archive_id",)),
        "line_no",
        movie.alias("movie_id"),
        title.alias("title"),
        genres.alias("genres"),
        "line",
        F.when(movie.isNull(), F.lit("bad_movie_id")).alias("reason"),
    )
