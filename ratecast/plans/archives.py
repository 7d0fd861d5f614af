"""Queries over the zip exports: scanning, loading, merging and the catalogue upsert.

Loaded rows live in an ``ArchiveStore`` below the session's checkpoint folder, so a
repeated call, a re-delivered archive or a restart after a failure never loads an
archive's rows twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecast.functions.columns import tab_delimited
from ratecast.operators import prepare
from ratecast.sources import archives as A
from ratecast.sources import export_files
from ratecast.sources import lines as L
from ratecast.sources import store as S
from ratecast.sources.tables import Tables
from ratecast.workspace import Workspace, write_table


def _archives(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).rating_archives


def scan_archive_member(spark: SparkSession, data_dir: str, member_suffix: str = "/ratings.dat") -> DataFrame:
    """Text lines of the matching member of every export, re-deliveries included."""
    return A.member_lines(_archives(spark, data_dir), member_suffix)


def list_archive_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members of every export with size, line count and the archive they duplicate."""
    return A.list_members(_archives(spark, data_dir))


def scan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """ratings.dat lines of all exports parsed leniently into four typed columns."""
    return L.scan_ratings(A.member_lines(_archives(spark, data_dir), "/ratings.dat"))


def scan_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """movies.dat lines of all exports split into exactly three text fields."""
    return L.scan_movies(A.member_lines(_archives(spark, data_dir), "/movies.dat"))


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """movies.dat lines of all exports split into three text fields, then typed: the id
    as a number (null when it does not parse), title and genres as text."""
    lines = A.member_lines(_archives(spark, data_dir), "/movies.dat").where(F.col("line") != "")
    parts = F.split(F.col("line"), "::", 3)
    text = lines.select(
        "archive_id",
        "line_no",
        F.get(parts, 0).alias("movie_id"),
        F.coalesce(F.get(parts, 1), F.lit("")).alias("title"),
        F.coalesce(F.get(parts, 2), F.lit("")).alias("genres"),
    )
    return prepare.cast_columns(text, {"movie_id": "double"})


def normalize_delimiter(spark: SparkSession, data_dir: str) -> DataFrame:
    """ratings.dat lines with every '::' replaced by a tab."""
    lines = A.member_lines(_archives(spark, data_dir), "/ratings.dat")
    return lines.select("archive_id", "line_no", tab_delimited("line").alias("tab_line"))


def ingest_archive_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rating lines of every distinct export, loaded once per content."""
    store = S.ArchiveStore.for_session(spark)
    return S.ingest_ratings(store, _archives(spark, data_dir))


def ingest_archive_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue-change lines with a numeric id, of every distinct export."""
    store = S.ArchiveStore.for_session(spark)
    return S.ingest_movies(store, _archives(spark, data_dir))


def merge_archive_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rating table plus every loaded export row, each archive exactly once.

    Writes the merged table to a new folder, with the archives in it beside it in
    ``archives``, and returns it read back.
    """
    t = Tables(spark, data_dir)
    store = S.ArchiveStore.for_session(spark)
    out = Workspace(store.root).run("merged")
    merged = write_table(S.merge_ratings(t.ratings, store, t.rating_archives), out.path("ratings"))
    write_table(A.distinct_archives(t.rating_archives).select("archive_id", "digest", "received_at"), out.path("archives"))
    return merged


def upsert_movie_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue with the exports' changes merged in, written as a new table."""
    t = Tables(spark, data_dir)
    store = S.ArchiveStore.for_session(spark)
    merged = S.upsert_catalog(t.movies, store, t.rating_archives)
    out = Workspace(store.root).run("catalog")
    return write_table(merged, out.path("movies"))


def load_export_folder(spark: SparkSession, folder: str, movies: DataFrame) -> DataFrame:
    """Ratings of all zip exports that lie as files in ``folder``, with title and genres.

    Titles and genres come from the exports themselves and else from ``movies``. Writes the
    joined table to a new folder and returns it read back; beside it lie ``unreadable_files``
    (file_name, error) and ``rejected_lines`` (file_name, line_no, line, reason).
    """
    exports = export_files.read_exports(spark, folder)
    out = Workspace.for_session(spark, "tables").run("load_export_folder")
    rejected = exports.ratings.select("file_name", "line_no", "line", "reason").where(F.col("reason").isNotNull())
    write_table(exports.unreadable, out.path("unreadable_files"))
    write_table(rejected, out.path("rejected_lines"))
    return write_table(export_files.exported_ratings(movies, exports), out.path("ratings"))
