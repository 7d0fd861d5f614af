"""Exploration queries over the cleaned ratings, and data-quality queries over raw rows.

Each query function takes a Spark session and the folder of input tables. The SQL
constants state the same results for DuckDB over views named like the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecast.operators import prepare, profile, quality, trends
from ratecast.plans.preparation import CLEAN_RATINGS_SQL, VALID_RATING_SQL
from ratecast.sources.tables import Tables
from ratecast.workspace import Workspace, materialize, write_table


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    clean = prepare.clean_ratings(t.ratings, t.movies, t.year_fixes)
    return clean


def cleaned_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned table's user_id, movie_id and rating, read without the catalogue join.

    Cleaning keeps exactly the valid ratings, one row each: movie ids are unique in the
    catalogue and in the corrections, so the lookup never adds or drops a row. Profiles
    that only count users, movies and ratings therefore skip the join and read three
    columns of the rating table, with the validity filter pushed into the scan.
    """
    t = Tables(spark, data_dir)
    keys = prepare.valid_ratings(t.ratings).select("user_id", "movie_id", "rating")
    return keys


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of the cleaned rating table."""
    keys = cleaned_keys(spark, data_dir)
    n_columns = len(prepare.CLEAN_COLUMNS)
    return keys.agg(F.count(F.lit(1)).alias("n_rows")).select("n_rows", F.lit(n_columns).cast("int").alias("n_columns"))


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users and movies with valid ratings."""
    return profile.distinct_counts(cleaned_keys(spark, data_dir))


def global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of all valid ratings."""
    return profile.global_mean(cleaned_keys(spark, data_dir))


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per rating value."""
    return profile.rating_distribution(cleaned_keys(spark, data_dir))


def ratings_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ratings given by each user."""
    return profile.counts_per(cleaned_keys(spark, data_dir), "user_id")


def ratings_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ratings received by each movie."""
    return profile.counts_per(cleaned_keys(spark, data_dir), "movie_id")


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six-number summaries of ratings per user and of the user id column."""
    counts = materialize(profile.counts_per(cleaned_keys(spark, data_dir), "user_id"))
    return profile.activity_summary(counts, "user_id")


def movie_popularity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six-number summaries of ratings per movie and of the movie id column."""
    counts = materialize(profile.counts_per(cleaned_keys(spark, data_dir), "movie_id"))
    return profile.activity_summary(counts, "movie_id")


def user_activity_distribution(spark: SparkSession, data_dir: str, cap: int = profile.USER_CAP) -> DataFrame:
    """Users per rating count, flagged within the activity cap of 141."""
    counts = profile.counts_per(cleaned_keys(spark, data_dir), "user_id")
    return profile.count_distribution(counts, cap, "n_users")


def movie_popularity_distribution(spark: SparkSession, data_dir: str, cap: int = profile.MOVIE_CAP) -> DataFrame:
    """Movies per rating count, flagged within the popularity cap of 565."""
    counts = profile.counts_per(cleaned_keys(spark, data_dir), "movie_id")
    return profile.count_distribution(counts, cap, "n_movies")


def filter_by_count(
    spark: SparkSession, data_dir: str, user_cap: float | None = profile.USER_CAP, movie_cap: float | None = profile.MOVIE_CAP
) -> DataFrame:
    """Users and movies with at most so many valid ratings; a null cap is the third quartile."""
    return profile.filter_by_count(cleaned_keys(spark, data_dir), user_cap, movie_cap)


def user_dispersion(spark: SparkSession, data_dir: str, cap: int = profile.USER_CAP) -> DataFrame:
    """Per user with at most 141 ratings: count and sample standard deviation."""
    return profile.user_dispersion(cleaned_keys(spark, data_dir), cap)


def left_join_natural(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user rating deviation joined to per-user row count on their shared column.

    Two aggregates and a join on ``user_id`` (the column both share), as a profile is
    often assembled; ``user_dispersion`` computes the same pair in one aggregate.
    """
    rows = cleaned_keys(spark, data_dir)
    deviation = rows.groupBy("user_id").agg(F.stddev_samp("rating").alias("rating_sd"))
    counts = profile.counts_per(rows, "user_id")
    return deviation.join(counts, "user_id", "left").select("user_id", "rating_sd", "n")


def movie_age_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie: Pearson correlation of years-since-release and rating."""
    return profile.movie_age_correlation(cleaned(spark, data_dir))


def correlation_histogram(spark: SparkSession, data_dir: str, bins: int = 250) -> DataFrame:
    """250-bin equal-width histogram of the per-movie correlations."""
    corr = materialize(profile.movie_age_correlation(cleaned(spark, data_dir)))
    return profile.equal_width_histogram(corr, "correlation", bins)


def preview_rows(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """First three cleaned rows by user, movie, rating year and rating."""
    return profile.preview_rows(cleaned(spark, data_dir), n)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users and movies with valid ratings."""
    t = Tables(spark, data_dir)
    return profile.approx_distinct_counts(prepare.valid_ratings(t.ratings))


def approx_activity_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of ratings per user and per movie."""
    t = Tables(spark, data_dir)
    return profile.approx_activity_quartiles(prepare.valid_ratings(t.ratings))


def quarantine_invalid_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating rows failing validation, with the reason, written to a table of their own."""
    out = Workspace.for_session(spark, "tables").run("invalid_ratings")
    return write_table(quality.quarantine_invalid_ratings(Tables(spark, data_dir).ratings), out.path("quarantine"))


def duplicate_rating_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating rows delivered more than once, with their copies."""
    return quality.duplicate_rating_rows(Tables(spark, data_dir).ratings)


def rerated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """User-movie pairs rated more than once."""
    return quality.rerated_pairs(Tables(spark, data_dir).ratings)


def orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings per movie id missing from the catalogue."""
    t = Tables(spark, data_dir)
    return quality.orphan_ratings(t.ratings, t.movies)


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB).

CLEAN_CTE = f"WITH clean AS ({CLEAN_RATINGS_SQL})"

TABLE_SHAPE_SQL = f"{CLEAN_CTE} SELECT count(*) AS n_rows, 8 AS n_columns FROM clean"

DISTINCT_COUNTS_SQL = f"{CLEAN_CTE} SELECT count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies FROM clean"

GLOBAL_MEAN_SQL = f"{CLEAN_CTE} SELECT avg(rating) AS mu FROM clean"

RATING_DISTRIBUTION_SQL = f"{CLEAN_CTE} SELECT rating, count(*) AS n FROM clean GROUP BY rating"

RATINGS_PER_USER_SQL = f"{CLEAN_CTE} SELECT user_id, count(*) AS n FROM clean GROUP BY user_id"

RATINGS_PER_MOVIE_SQL = f"{CLEAN_CTE} SELECT movie_id, count(*) AS n FROM clean GROUP BY movie_id"


def _six_numbers_sql(key: str) -> str:
    def row(field: str) -> str:
        return (
            f"SELECT '{field}' AS field, CAST(min({field}) AS DOUBLE) AS min_value, "
            f"quantile_cont({field}, 0.25) AS q1, quantile_cont({field}, 0.5) AS median, "
            f"avg({field}) AS mean, quantile_cont({field}, 0.75) AS q3, CAST(max({field}) AS DOUBLE) AS max_value "
            f"FROM per"
        )

    return f"""{CLEAN_CTE}, per AS (SELECT {key}, count(*) AS n FROM clean GROUP BY {key})
{row(key)} UNION ALL {row('n')}"""


USER_ACTIVITY_SUMMARY_SQL = _six_numbers_sql("user_id")
MOVIE_POPULARITY_SUMMARY_SQL = _six_numbers_sql("movie_id")

USER_ACTIVITY_DISTRIBUTION_SQL = f"""{CLEAN_CTE}, per AS (SELECT user_id, count(*) AS n FROM clean GROUP BY user_id)
SELECT n, count(*) AS n_users, n <= 141 AS within_cap FROM per GROUP BY n"""

MOVIE_POPULARITY_DISTRIBUTION_SQL = f"""{CLEAN_CTE}, per AS (SELECT movie_id, count(*) AS n FROM clean GROUP BY movie_id)
SELECT n, count(*) AS n_movies, n <= 565 AS within_cap FROM per GROUP BY n"""

FILTER_BY_COUNT_SQL = f"""{CLEAN_CTE}
SELECT 'user' AS kind, user_id AS id, count(*) AS n FROM clean GROUP BY user_id HAVING count(*) <= 141
UNION ALL
SELECT 'movie', movie_id, count(*) FROM clean GROUP BY movie_id HAVING count(*) <= 565"""

USER_DISPERSION_SQL = f"""{CLEAN_CTE}
SELECT user_id, count(*) AS n, stddev_samp(rating) AS rating_sd FROM clean GROUP BY user_id HAVING count(*) <= 141"""

MOVIE_AGE_CORRELATION_SQL = f"""{CLEAN_CTE}
SELECT movie_id, count(*) AS n,
       CASE WHEN count(year_diff) = count(*) AND count(*) >= 2
                 AND var_samp(year_diff) > 0 AND var_samp(rating) > 0
            THEN covar_samp(year_diff, rating) / sqrt(var_samp(year_diff) * var_samp(rating)) END AS correlation
FROM clean GROUP BY movie_id"""

CORRELATION_HISTOGRAM_SQL = f"""WITH corr AS ({MOVIE_AGE_CORRELATION_SQL}),
v AS (SELECT correlation AS v FROM corr WHERE correlation IS NOT NULL),
w AS (SELECT min(v) AS lo, CASE WHEN max(v) > min(v) THEN (max(v) - min(v)) / 249 ELSE 0.1 END AS w FROM v),
b AS (SELECT greatest(ceil(v / w - 0.5 - 1e-8), floor(lo / w + 0.5 + 1e-8)) AS bin FROM v CROSS JOIN w),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin),
r AS (SELECT unnest(range(CAST(min(bin) AS BIGINT), CAST(max(bin) AS BIGINT) + 1)) AS bin FROM c)
SELECT r.bin * w.w AS bin_center, CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM r CROSS JOIN w LEFT JOIN c ON c.bin = r.bin"""

PREVIEW_ROWS_SQL = f"{CLEAN_CTE} SELECT * FROM clean ORDER BY user_id, movie_id, rate_year, rating LIMIT 3"

QUARANTINE_INVALID_RATINGS_SQL = f"""
SELECT user_id, movie_id, rating, rated_at,
       CASE WHEN rating IS NULL THEN 'null_rating'
            WHEN NOT ({VALID_RATING_SQL}) THEN 'bad_rating'
            ELSE 'bad_time' END AS reason
FROM ratings WHERE rating IS NULL OR NOT ({VALID_RATING_SQL}) OR rated_at <= 0"""

DUPLICATE_RATING_ROWS_SQL = """
SELECT user_id, movie_id, rating, rated_at, count(*) AS copies
FROM ratings GROUP BY user_id, movie_id, rating, rated_at HAVING count(*) >= 2"""

RERATED_PAIRS_SQL = f"""WITH d AS (SELECT DISTINCT user_id, movie_id, rating, rated_at FROM ratings WHERE {VALID_RATING_SQL}),
g AS (SELECT user_id, movie_id, count(*) AS n_ratings, min(rated_at) AS first_rated_at,
             max(rated_at) AS last_rated_at, count(DISTINCT rating) AS n_values
      FROM d GROUP BY user_id, movie_id HAVING count(*) >= 2),
l AS (SELECT d.user_id, d.movie_id, max(d.rating) AS last_rating
      FROM d JOIN g ON d.user_id = g.user_id AND d.movie_id = g.movie_id AND d.rated_at = g.last_rated_at
      GROUP BY d.user_id, d.movie_id)
SELECT g.user_id, g.movie_id, n_ratings, first_rated_at, last_rated_at, last_rating, n_values
FROM g JOIN l ON g.user_id = l.user_id AND g.movie_id = l.movie_id"""

ORPHAN_RATINGS_SQL = """
SELECT movie_id, count(*) AS n_rows, count(DISTINCT user_id) AS n_users
FROM ratings WHERE movie_id NOT IN (SELECT movie_id FROM movies) GROUP BY movie_id"""

LEFT_JOIN_NATURAL_SQL = f"""{CLEAN_CTE},
d AS (SELECT user_id, stddev_samp(rating) AS rating_sd FROM clean GROUP BY user_id),
c AS (SELECT user_id, count(*) AS n FROM clean GROUP BY user_id)
SELECT d.user_id, d.rating_sd, c.n FROM d LEFT JOIN c ON d.user_id = c.user_id"""


def genre_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings, raters, movies and mean rating per single genre and rating year, with totals."""
    t = Tables(spark, data_dir)
    return trends.genre_trends(prepare.clean_ratings(t.ratings, t.movies, t.year_fixes))


GENRE_TRENDS_SQL = f"""
WITH clean AS (SELECT row_number() OVER () AS id, * FROM ({CLEAN_RATINGS_SQL})),
named AS (SELECT id, list_distinct(list_filter(list_transform(string_split(lower(genres), '|'), lambda x: trim(x, ' ')), lambda x: x <> '')) AS names FROM clean),
g AS (SELECT id, unnest(CASE WHEN len(names) > 0 THEN names ELSE ['(none)'] END) AS genre FROM named),
r AS (SELECT c.*, g.genre FROM clean c JOIN g ON g.id = c.id UNION ALL SELECT *, NULL FROM clean)
SELECT genre, rate_year, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies, avg(rating) AS mean_rating
FROM r GROUP BY GROUPING SETS ((genre, rate_year), (genre))"""
