"""A restartable store for rows loaded from zip exports.

Layout below ``root``::

    ratings/batch=<id>/digest=<sha256>/part-*.parquet   every non-blank ratings.dat line
    movies/batch=<id>/digest=<sha256>/part-*.parquet    every non-blank movies.dat line
    loaded/<kind>/batch=<id>/part-*.parquet              the digests that a batch loaded
    catalog/run-<id>/                                    merged catalogues, one per run

Each load writes all not-yet-loaded archives in one Spark job, so a batch is committed
whole or not at all: its digests are recorded after its lines, and readers only take
batches that are recorded. A line's ``reason`` is null when it loaded and names the problem when
it was quarantined; both kinds live in the same committed batch, so the quarantine can
never disagree with the load.

Archives are keyed by the SHA-256 of their bytes: a re-delivered archive has a digest
that is already stored and adds nothing, and a load that is run again after a stop picks
up exactly the archives whose batch never committed. If two concurrent runs stored the
same digest, readers keep only the earliest batch for it. Nothing here ever deletes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecast.operators.joins import lookup
from ratecast.sources import archives as A
from ratecast.sources import lines as L
from ratecast.workspace import Workspace, known_rows, materialize, new_run_id, partition_values

RATING_LINES_SCHEMA = (
    "archive_id bigint, line_no bigint, user_id bigint, movie_id bigint, rating double, "
    "rated_at bigint, line string, reason string, batch string, digest string"
)
MOVIE_LINES_SCHEMA = (
    "archive_id bigint, line_no bigint, movie_id bigint, title string, genres string, "
    "line string, reason string, batch string, digest string"
)

KINDS = {
    "ratings": ("/ratings.dat", L.load_ratings, RATING_LINES_SCHEMA),
    "movies": ("/movies.dat", L.load_movies, MOVIE_LINES_SCHEMA),
}


@dataclass(frozen=True)
class ArchiveStore:
    spark: SparkSession
    root: str

    @classmethod
    def for_session(cls, spark: SparkSession, name: str = "archive_store") -> "ArchiveStore":
        return cls(spark, Workspace.for_session(spark, name).root)

    def _path(self, kind: str) -> str:
        return f"{self.root.rstrip('/')}/{kind}"

    def stored(self, kind: str) -> DataFrame:
        """All committed lines of a kind, one batch per digest."""
        schema = KINDS[kind][2]
        if not partition_values(self.spark, self._path(kind), "batch"):
            return self.spark.createDataFrame([], schema)
        df = self.spark.read.schema(schema).option("basePath", self._path(kind)).parquet(self._path(kind))
        return df.join(self.stored_digests(kind), ["digest", "batch"], "left_semi")

    def stored_digests(self, kind: str) -> DataFrame:
        """(digest, batch) of every archive already loaded for a kind, also of those without lines."""
        path = self._path(f"loaded/{kind}")
        if not partition_values(self.spark, path, "batch"):
            return self.spark.createDataFrame([], "digest string, batch string")
        loaded = self.spark.read.schema("digest string, batch string").option("basePath", path).parquet(path)
        return loaded.groupBy("digest").agg(F.min("batch").alias("batch"))

    def load(self, kind: str, archives: DataFrame, wanted: DataFrame | None = None) -> None:
        """Load every distinct archive not yet stored for ``kind``, in one committed batch.

        ``wanted`` is the stored list of ``distinct_archives``, where it is already known.
        """
        suffix, parse, schema = KINDS[kind]
        wanted = materialize(A.distinct_archives(archives)) if wanted is None else wanted
        done = self.stored_digests(kind).select("digest")
        todo = materialize(wanted.join(done, "digest", "left_anti").select("archive_id", "digest"))
        if known_rows(todo) == 0:
            return
        chosen = lookup(archives, todo, "archive_id", "inner")
        parsed = parse(A.member_lines(chosen, suffix))
        tagged = lookup(parsed, todo, "archive_id", "inner")
        batch = new_run_id()
        columns = [f.split()[0] for f in schema.split(", ") if not f.startswith(("batch", "digest"))]
        tagged.select(*columns, "digest").write.partitionBy("digest").parquet(f"{self._path(kind)}/batch={batch}")
        todo.select("digest").distinct().write.parquet(f"{self._path(f'loaded/{kind}')}/batch={batch}")

    def loaded(self, kind: str, archives: DataFrame) -> DataFrame:
        """Committed lines of the archives' distinct contents, under the id of the archive
        that first delivered each content. Loads whatever is missing first."""
        wanted = materialize(A.distinct_archives(archives))  # the only pass that hashes the archives
        self.load(kind, archives, wanted)
        keepers = wanted.select(F.col("archive_id").alias("__keeper"), "received_at", "digest")
        rows = lookup(self.stored(kind), keepers, "digest", "inner")
        return rows.withColumn("archive_id", F.col("__keeper")).drop("__keeper")


def ingest_ratings(store: ArchiveStore, archives: DataFrame) -> DataFrame:
    """Valid rating lines of every distinct archive, typed."""
    rows = store.loaded("ratings", archives)
    return rows.where(F.col("reason").isNull()).select(
        "archive_id", "line_no", "user_id", "movie_id", "rating", "rated_at"
    )


def rating_quarantine(store: ArchiveStore, archives: DataFrame) -> DataFrame:
    """Rejected rating lines with archive, line number, raw text and reason."""
    rows = store.loaded("ratings", archives)
    return rows.where(F.col("reason").isNotNull()).select("archive_id", "line_no", "line", "reason")


def ingest_movies(store: ArchiveStore, archives: DataFrame) -> DataFrame:
    """Valid catalogue-change lines of every distinct archive, typed."""
    rows = store.loaded("movies", archives)
    return rows.where(F.col("reason").isNull()).select("archive_id", "line_no", "movie_id", "title", "genres")


def movie_quarantine(store: ArchiveStore, archives: DataFrame) -> DataFrame:
    rows = store.loaded("movies", archives)
    return rows.where(F.col("reason").isNotNull()).select("archive_id", "line_no", "line", "reason")


def merge_ratings(ratings: DataFrame, store: ArchiveStore, archives: DataFrame) -> DataFrame:
    """The rating table's own rows (archive_id and line_no null) plus every loaded export row.

    The merged table is the union of the base table and the store's committed
    partitions, so appending an archive never rewrites the base table.
    """
    base = ratings.select(
        "user_id",
        "movie_id",
        "rating",
        "rated_at",
        F.lit(None).cast("bigint").alias("archive_id"),
        F.lit(None).cast("bigint").alias("line_no"),
    )
    loaded = ingest_ratings(store, archives).select(
        "user_id", "movie_id", "rating", "rated_at", "archive_id", "line_no"
    )
    return base.unionByName(loaded)


def upsert_catalog(movies: DataFrame, store: ArchiveStore, archives: DataFrame) -> DataFrame:
    """The catalogue with every change applied by movie_id.

    The change from the archive received last wins (ties: higher archive id, then the
    later line). A change replaces title and genres whole; unchanged movies keep their row.
    """
    changes = store.loaded("movies", archives).where(F.col("reason").isNull())
    latest = changes.groupBy("movie_id").agg(
        F.max(F.struct("received_at", "archive_id", "line_no", "title", "genres")).alias("c")
    )
    latest = latest.select(
        "movie_id",
        F.col("c.title").alias("new_title"),
        F.col("c.genres").alias("new_genres"),
        F.col("c.archive_id").alias("changed_by"),
    )
    merged = movies.select("movie_id", "title", "genres").join(latest, "movie_id", "full_outer")
    changed = F.col("changed_by").isNotNull()
    return merged.select(
        "movie_id",
        F.when(changed, F.col("new_title")).otherwise(F.col("title")).alias("title"),
        F.when(changed, F.col("new_genres")).otherwise(F.col("genres")).alias("genres"),
        "changed_by",
    )
