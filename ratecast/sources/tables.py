"""Typed readers for the four input tables.

Every source gets a declared schema, never an inferred one, so a change upstream fails
loudly instead of silently retyping a column. Paths are arguments: a folder holding
``ratings.parquet``, ``movies.parquet``, ``year_fixes.parquet`` and
``rating_archives.parquet``, or explicit per-table paths.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RATINGS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("rated_at", T.LongType()),
    ]
)

MOVIES_SCHEMA = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.StringType()),
    ]
)

YEAR_FIXES_SCHEMA = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("release_year", T.IntegerType()),
    ]
)

ARCHIVES_SCHEMA = T.StructType(
    [
        T.StructField("archive_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("content", T.BinaryType()),
    ]
)

SCHEMAS = {
    "ratings": RATINGS_SCHEMA,
    "movies": MOVIES_SCHEMA,
    "year_fixes": YEAR_FIXES_SCHEMA,
    "rating_archives": ARCHIVES_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


@dataclass(frozen=True)
class Tables:
    """The input tables of one data folder, read lazily."""

    spark: SparkSession
    folder: str

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, table_path(self.folder, name), name)

    @property
    def ratings(self) -> DataFrame:
        return self._read("ratings")

    @property
    def movies(self) -> DataFrame:
        return self._read("movies")

    @property
    def year_fixes(self) -> DataFrame:
        return self._read("year_fixes")

    @property
    def rating_archives(self) -> DataFrame:
        return self._read("rating_archives")
