"""Streaming queries over the rating table read as a stream of files.

Each call takes in the input that earlier calls, in this session or before, have not seen,
and returns the sink's current table, which equals the same aggregate computed in one
batch. Checkpoint and sink lie together in the shared folder, one for each source folder.
New files are taken in; once a file that was read is gone or changed, the table was
rewritten, and a new checkpoint and sink start from its beginning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratecast.sources.tables import table_path
from ratecast.streaming import ratings as R
from ratecast.workspace import Workspace, new_run_id, partition_values, source_files, source_id


def stream_folder(spark: SparkSession, data_dir: str, name: str) -> Workspace:
    """Checkpoint and sink of one query over one source folder, found again after a stop.

    The folder keeps a list of the source's files as of each call. Any of them that no longer
    is as listed makes this call begin a new folder.
    """
    source = Workspace(Workspace.for_session(spark, "streams").path(name, f"source-{source_id(data_dir)}"))
    files = source_files(spark, table_path(data_dir, "ratings"))
    begun = sorted(int(x) for x in partition_values(spark, source.root, "since"))
    if begun:
        folder = Workspace(source.path(f"since={begun[-1]}"))
        listed = spark.read.schema(files.schema).option("recursiveFileLookup", "true").parquet(folder.path("files"))
        if listed.join(files, files.columns, "left_anti").limit(1).count() == 0:
            files.join(listed, files.columns, "left_anti").write.parquet(folder.path("files", new_run_id()))
            return folder
    folder = Workspace(source.path(f"since={(begun or [0])[-1] + 1}"))
    files.write.parquet(folder.path("files", new_run_id()))
    return folder


def stream_movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-movie count, sum and mean of valid ratings."""
    return R.movie_rating_stats(R.rating_stream(spark, data_dir), stream_folder(spark, data_dir, "movie_rating_stats"))


def stream_daily_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-UTC-day row counts and mean valid rating; late rows update old days."""
    return R.daily_rating_counts(R.rating_stream(spark, data_dir), stream_folder(spark, data_dir, "daily_rating_counts"))


def stream_latest_pair_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's latest valid rating of each movie, upserted by key."""
    return R.latest_pair_rating(R.rating_stream(spark, data_dir), stream_folder(spark, data_dir, "latest_pair_rating"))


def stream_ratings_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated, deduplicated rating rows; invalid rows quarantined; late rows kept."""
    return R.ratings_ingest(R.rating_stream(spark, data_dir), stream_folder(spark, data_dir, "ratings_ingest"))


def stream_late_rating_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings arriving more than a day behind the stream's event-time high-water mark."""
    return R.late_rating_audit(R.rating_stream(spark, data_dir), stream_folder(spark, data_dir, "late_rating_audit"))


STREAM_MOVIE_RATING_STATS_SQL = """
SELECT movie_id, count(*) AS n, sum(rating) AS rating_sum, sum(rating) / count(*) AS rating_mean
FROM ratings WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0) GROUP BY movie_id"""

STREAM_DAILY_RATING_COUNTS_SQL = """
SELECT DATE '1970-01-01' + CAST(floor(rated_at / 86400) AS INTEGER) AS day,
       count(*) AS n_rows,
       count(*) FILTER (WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)) AS n_valid,
       avg(rating) FILTER (WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)) AS mean_rating
FROM ratings GROUP BY 1"""

STREAM_LATEST_PAIR_RATING_SQL = """
WITH v AS (SELECT * FROM ratings WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)),
g AS (SELECT user_id, movie_id, max(rated_at) AS rated_at, count(*) AS n_events FROM v GROUP BY user_id, movie_id)
SELECT g.user_id, g.movie_id, max(v.rating) AS rating, g.rated_at, g.n_events
FROM g JOIN v ON v.user_id = g.user_id AND v.movie_id = g.movie_id AND v.rated_at = g.rated_at
GROUP BY g.user_id, g.movie_id, g.rated_at, g.n_events"""

STREAM_RATINGS_INGEST_SQL = """
SELECT DISTINCT user_id, movie_id, rating, rated_at FROM ratings
WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0) AND rated_at > 0"""
