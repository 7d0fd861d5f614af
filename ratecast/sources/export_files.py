"""Zip exports lying as files in a folder, on any file system that Spark reads.

Each file is opened once, in one task: the lines of its rating and movie members, its digest
and any error are written together, and everything else works on that table. So one broken
file never stops a load, and never leaves half of its lines behind. A file has to fit into a
task's memory (and Spark's limit of 2 GB for a binary value).
"""

from __future__ import annotations

import hashlib
import io
import lzma
import sys
import zipfile
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecast.operators.joins import lookup
from ratecast.sources import lines as L
from ratecast.sources.archives import member_line_batches
from ratecast.workspace import folder_names, materialize

SUFFIXES = {"/ratings.dat": "ratings", "/movies.dat": "movies"}
#: What reading a damaged, encrypted or oddly packed zip raises.
UNREADABLE = (zipfile.BadZipFile, zlib.error, lzma.LZMAError, EOFError, OSError, RuntimeError, ValueError)
READ_SCHEMA = "path string, kind string, line_no bigint, line string, digest string"

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The lines of each file, and a last row of kind 'read' or 'unreadable' with its digest."""
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            state, error = "read", None
            try:
                with zipfile.ZipFile(io.BytesIO(content)) as exported:
                    for info in exported.infolist():
                        kind = next((SUFFIXES[x] for x in SUFFIXES if info.filename.endswith(x)), None)
                        if kind and not info.is_dir():
                            for found in member_line_batches(0, exported, info):
                                yield found.assign(path=path, kind=kind, digest=None)[["path", "kind", "line_no", "line", "digest"]]
            except UNREADABLE as problem:
                state, error = "unreadable", f"{type(problem).__name__}: {problem}"
            digest = hashlib.sha256(content).hexdigest()
            yield pd.DataFrame({"path": [path], "kind": [state], "line_no": [0], "line": [error], "digest": [digest]})


@dataclass(frozen=True)
class ExportFolder:
    """What a folder of exports holds.

    ``files`` are the files taken (file_name, number), ``repeated`` those whose bytes another
    file has too, ``unreadable`` those that are no readable zip, with the error. ``ratings``
    and ``movies`` are all lines of the files taken, typed, with a ``reason`` where invalid.
    """

    files: DataFrame
    repeated: DataFrame
    unreadable: DataFrame
    ratings: DataFrame
    movies: DataFrame


def read_exports(spark: SparkSession, folder: str) -> ExportFolder:
    """Read every file right in ``folder`` whose name ends in '.zip'; others are left alone.

    Exports are ordered by the number that is their name (7.zip), then by name; names that
    are no number come last. Of files with equal bytes the first is taken. Names that begin
    with a dot or an underscore are hidden from Spark and not read.
    """
    found = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(folder)
    read = materialize(found.select("path", "content").mapInPandas(_read, READ_SCHEMA), columnar=True)
    name = F.element_at(F.split("path", "/"), -1)
    number = F.regexp_extract("file_name", r"^([0-9]+)\.zip$", 1)
    ends = read.where("kind IN ('read', 'unreadable')").select(
        "path", name.alias("file_name"), "kind", F.col("line").alias("error"), "digest"
    ).withColumn("number", F.when(number != "", number.try_cast("bigint")))
    ends = materialize(ends)
    good = ends.where("kind = 'read'")
    first = good.groupBy("digest").agg(F.min(F.struct(F.col("number").isNull(), "number", "file_name", "path"))["path"].alias("first"))
    marked = materialize(lookup(good, first, "digest"))
    files = materialize(marked.where(F.col("path") == F.col("first")).select("path", "file_name", "number"))

    def lines(kind: str) -> DataFrame:
        return lookup(read.where(F.col("kind") == kind).select("path", "line_no", "line"), files, "path", "inner")

    names = [(x,) for x in folder_names(spark, folder) or [] if x.endswith(".zip") and x[0] not in "._"]
    empty = spark.createDataFrame(names, "file_name string").join(ends, "file_name", "left_anti")  # Spark skips these
    return ExportFolder(
        files.drop("path"),
        marked.where(F.col("path") != F.col("first")).select("file_name", "number"),
        ends.where("kind = 'unreadable'").select("file_name", "error").union(empty.select("file_name", F.lit("no content"))),
        L.load_ratings(lines("ratings"), "file_name"),
        L.load_movies(lines("movies"), "file_name", "number"),
    )


def exported_catalogue(movies: DataFrame, exports: ExportFolder) -> DataFrame:
    """The catalogue (movie_id, title, genres) with the movies that the exports name replaced.

    The line in the last export wins, there the last line. It replaces both title and
    genres, untrimmed, also by nothing.
    """
    order = F.struct(F.col("number").isNull(), "number", "file_name", "line_no", "title", "genres")
    last = exports.movies.where(F.col("reason").isNull()).groupBy("movie_id").agg(F.max(order).alias("last"))
    both = movies.select("movie_id", "title", "genres").join(last, "movie_id", "full_outer")
    return both.select(
        "movie_id",
        *[F.when(F.col("last").isNotNull(), F.col(f"last.{x}")).otherwise(F.col(x)).alias(x) for x in ("title", "genres")],
    )


def exported_ratings(movies: DataFrame, exports: ExportFolder) -> DataFrame:
    """Every valid rating line of the exports with title and genres: the joined rating table."""
    rows = exports.ratings.where(F.col("reason").isNull())
    columns = ["file_name", "line_no", "user_id", "movie_id", "rating", "rated_at"]
    return lookup(rows.select(*columns), materialize(exported_catalogue(movies, exports)), "movie_id", null_safe=False)
