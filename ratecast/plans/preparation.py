"""Preparation queries over a folder of input tables.

Each function takes a Spark session and the folder holding the tables and returns a
DataFrame. The SQL constants state the same results for DuckDB over views named like
the tables; the test suite runs both and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratecast.operators import prepare
from ratecast.sources.tables import Tables
from ratecast.workspace import Workspace, write_table

VALID_RATING_SQL = "rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)"

UTC_YEAR_SQL = "CAST(year(DATE '1970-01-01' + CAST(floor(rated_at / 86400) AS INTEGER)) AS INTEGER)"

MOVIE_DIMENSION_SQL = """
SELECT coalesce(m.movie_id, f.movie_id) AS movie_id,
       m.title AS raw_title,
       regexp_replace(m.title, '\\s+\\([0-9]+\\)', '') AS title,
       m.genres,
       CASE WHEN f.movie_id IS NOT NULL THEN f.release_year
            ELSE TRY_CAST(nullif(regexp_extract(m.title, '\\(([0-9]+)\\)', 1), '') AS INTEGER) END
         AS release_year
FROM movies m FULL OUTER JOIN year_fixes f ON m.movie_id = f.movie_id
"""

CLEAN_RATINGS_SQL = f"""
WITH dim AS ({MOVIE_DIMENSION_SQL})
SELECT r.user_id, r.movie_id, r.rating, d.title, d.genres, d.release_year,
       {UTC_YEAR_SQL} AS rate_year,
       {UTC_YEAR_SQL} - d.release_year AS year_diff
FROM ratings r LEFT JOIN dim d ON r.movie_id = d.movie_id
WHERE {VALID_RATING_SQL}
"""

ENRICH_RATINGS_SQL = """
SELECT r.user_id, r.movie_id, r.rating, r.rated_at, m.title, m.genres
FROM ratings r LEFT JOIN movies m ON r.movie_id = m.movie_id
"""

EXTRACT_RELEASE_YEAR_SQL = """
SELECT movie_id, title,
       TRY_CAST(nullif(regexp_extract(title, '\\(([0-9]+)\\)', 1), '') AS INTEGER) AS release_year
FROM movies
"""

STRIP_TITLE_YEAR_SQL = """
SELECT movie_id, regexp_replace(title, '\\s+\\([0-9]+\\)', '') AS clean_title FROM movies
"""

OVERRIDE_BY_KEY_SQL = """
SELECT m.movie_id,
       TRY_CAST(nullif(regexp_extract(m.title, '\\(([0-9]+)\\)', 1), '') AS INTEGER) AS raw_year,
       CASE WHEN f.movie_id IS NOT NULL THEN f.release_year
            ELSE TRY_CAST(nullif(regexp_extract(m.title, '\\(([0-9]+)\\)', 1), '') AS INTEGER) END
         AS release_year,
       f.movie_id IS NOT NULL AS corrected
FROM movies m LEFT JOIN year_fixes f ON m.movie_id = f.movie_id
"""

RATING_YEAR_SQL = f"""
SELECT user_id, movie_id, rated_at, to_timestamp(rated_at) AS rated_ts, {UTC_YEAR_SQL} AS rate_year
FROM ratings
"""

TITLE_YEAR_AUDIT_SQL = """
WITH f AS (
  SELECT m.movie_id, m.title,
         CAST(len(regexp_extract_all(m.title, '\\([0-9]+\\)')) AS INTEGER) AS n_numbers,
         TRY_CAST(nullif(regexp_extract(m.title, '\\(([0-9]+)\\)', 1), '') AS INTEGER) AS raw_year,
         y.movie_id IS NOT NULL AS has_fix,
         y.release_year AS fix_year
  FROM movies m LEFT JOIN year_fixes y ON m.movie_id = y.movie_id)
SELECT movie_id, title, n_numbers, raw_year, has_fix,
       CASE WHEN has_fix THEN fix_year ELSE raw_year END AS release_year
FROM f WHERE n_numbers <> 1 OR has_fix
"""


def clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ratings with cleaned title, genres, corrected release year and UTC rating year.

    Writes the cleaned table to a new folder and returns it read back.
    """
    t = Tables(spark, data_dir)
    out = Workspace.for_session(spark, "tables").run("clean_ratings")
    return write_table(prepare.clean_ratings(t.ratings, t.movies, t.year_fixes), out.path("ratings"))


def enrich_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating with its movie's raw title and genres; unmatched ratings kept."""
    t = Tables(spark, data_dir)
    return prepare.enrich_ratings(t.ratings, t.movies)


def extract_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie, the release year read from the first bracketed number of its title."""
    t = Tables(spark, data_dir)
    return prepare.movie_years(t.movies)


def strip_title_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie, the title without its bracketed year."""
    t = Tables(spark, data_dir)
    return prepare.clean_titles(t.movies)


def override_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie, the title year, the corrected year and whether a correction applied."""
    t = Tables(spark, data_dir)
    return prepare.apply_year_fixes(t.movies, t.year_fixes)


def rating_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rating's UTC instant and UTC calendar year."""
    t = Tables(spark, data_dir)
    return prepare.rating_years(t.ratings)


def title_year_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies whose title year is missing, ambiguous or corrected, for review."""
    t = Tables(spark, data_dir)
    return prepare.title_year_audit(t.movies, t.year_fixes)


def epoch_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rating's epoch seconds as a UTC instant."""
    return prepare.epoch_to_timestamp(Tables(spark, data_dir).ratings)


def derive_and_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid enriched ratings with the year columns derived and rated_at dropped, before
    corrections and title cleaning are applied."""
    t = Tables(spark, data_dir)
    return prepare.derive_year_columns(prepare.enrich_ratings(prepare.valid_ratings(t.ratings), t.movies))


def year_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cleaned rating: corrected release year, UTC rating year and their difference."""
    t = Tables(spark, data_dir)
    clean = prepare.clean_ratings(t.ratings, t.movies, t.year_fixes)
    return clean.select("user_id", "movie_id", "release_year", "rate_year", "year_diff")


EPOCH_TO_TIMESTAMP_SQL = """
SELECT user_id, movie_id, rated_at, to_timestamp(rated_at) AS rated_ts FROM ratings
"""

DERIVE_AND_DROP_SQL = f"""
SELECT r.user_id, r.movie_id, r.rating, m.title, m.genres,
       TRY_CAST(nullif(regexp_extract(m.title, '\\(([0-9]+)\\)', 1), '') AS INTEGER) AS release_year,
       {UTC_YEAR_SQL} AS rate_year,
       {UTC_YEAR_SQL} - TRY_CAST(nullif(regexp_extract(m.title, '\\(([0-9]+)\\)', 1), '') AS INTEGER) AS year_diff
FROM ratings r LEFT JOIN movies m ON r.movie_id = m.movie_id
WHERE {VALID_RATING_SQL}
"""

YEAR_DIFF_SQL = f"""WITH clean AS ({CLEAN_RATINGS_SQL})
SELECT user_id, movie_id, release_year, rate_year, year_diff FROM clean
"""
