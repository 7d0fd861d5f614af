"""What one session stores is found by the next one on the same folder.

Ratings and archives are made up for the tests.
"""

from __future__ import annotations

import io
import os
import zipfile
from datetime import datetime

import pytest

from ratecast.plans import archives, preparation, production, profiling, streams
from ratecast.streaming import ratings as R
from ratecast.workspace import Workspace

RATINGS = "user_id bigint, movie_id bigint, rating double, rated_at bigint"
START = 1_000_000_000


def export(**members: str) -> bytes:
    held = io.BytesIO()
    with zipfile.ZipFile(held, "w") as z:
        for name, text in members.items():
            z.writestr(f"export/{name}.dat", text)
    return held.getvalue()


@pytest.fixture()
def tables(spark, scratch) -> str:
    """A folder of tables whose ratings are stored as part files."""
    rows = [(user, movie, float(1 + (user + movie) % 5), START + user * 60 + movie) for user in range(1, 9) for movie in (10, 11, 12)]
    rows += [(1, 10, 7.0, START), (2, 11, None, START)]
    spark.createDataFrame(rows, RATINGS).repartition(3).write.parquet(f"{scratch}/in/ratings.parquet")
    movies = [(10, "Harbor (1999)", "Drama"), (11, "Window (1980)", None), (12, "Stone", "Comedy")]
    spark.createDataFrame(movies, "movie_id bigint, title string, genres string").write.parquet(f"{scratch}/in/movies.parquet")
    spark.createDataFrame([(12, 1970)], "movie_id bigint, release_year int").write.parquet(f"{scratch}/in/year_fixes.parquet")
    zips = [
        (1, "a.zip", datetime(2020, 1, 1), export(ratings=f"20::10::4::{START}\n21::13::5::{START}\nbad\n", movies="13::River (2001)::Drama\nx::y::z\n")),
        (2, "b.zip", datetime(2020, 1, 2), export(movies="10::Harbor, new (1999)::Crime\n")),
    ]
    schema = "archive_id bigint, file_name string, received_at timestamp, content binary"
    spark.createDataFrame(zips, schema).write.parquet(f"{scratch}/in/rating_archives.parquet")
    return f"{scratch}/in"


@pytest.fixture()
def next_session(spark, scratch):
    """Make Spark use a new checkpoint folder in the same place, as each session does."""
    before = spark.sparkContext.getCheckpointDir().rpartition("/")[0]

    def begin() -> None:
        spark.sparkContext.setCheckpointDir(f"{scratch}/shared")

    begin()
    yield begin
    spark.sparkContext.setCheckpointDir(before)


STREAMS = [
    streams.stream_movie_rating_stats,
    streams.stream_daily_rating_counts,
    streams.stream_latest_pair_rating,
    streams.stream_ratings_ingest,
]


@pytest.mark.parametrize("query", STREAMS, ids=lambda f: f.__name__)
def test_streams_read_part_files_and_go_on_after_a_stop(spark, tables, next_session, scratch, query):
    one_file = f"{scratch}/one"
    spark.read.parquet(f"{tables}/ratings.parquet").coalesce(1).write.parquet(f"{one_file}/parts")
    (part,) = [x for x in os.listdir(f"{one_file}/parts") if x.startswith("part")]
    os.link(f"{one_file}/parts/{part}", f"{one_file}/ratings.parquet")
    rows = sorted(query(spark, tables).collect())
    assert rows and rows == sorted(query(spark, one_file).collect())
    next_session()
    assert sorted(query(spark, tables).collect()) == rows


def test_late_audit_reads_part_files(spark, tables, next_session):
    late = [(99, 10, 3.0, START - 10 * 86400)]
    for number in range(2):
        spark.createDataFrame(late, RATINGS).coalesce(1).write.mode("append").parquet(f"{tables}/ratings.parquet")
    assert streams.stream_late_rating_audit(spark, tables).where("user_id = 99").count() >= 1


def test_a_missing_table_is_an_error(spark, scratch):
    with pytest.raises(FileNotFoundError):
        R.rating_stream(spark, scratch)


def test_archives_are_loaded_once(spark, tables, next_session):
    first = sorted(archives.ingest_archive_ratings(spark, tables).collect())
    assert [tuple(r)[2:] for r in first] == [(20, 10, 4.0, START), (21, 13, 5.0, START)]
    store = Workspace.for_session(spark, "archive_store")
    batches = spark.read.parquet(store.path("loaded", "ratings")).count()
    assert batches == 2  # the export without rating lines is recorded too
    next_session()
    assert sorted(archives.ingest_archive_ratings(spark, tables).collect()) == first
    assert spark.read.parquet(store.path("loaded", "ratings")).count() == batches
    movies = {(r["archive_id"], r["movie_id"], r["title"], r["genres"]) for r in archives.ingest_archive_movies(spark, tables).collect()}
    assert movies == {(1, 13, "River (2001)", "Drama"), (2, 10, "Harbor, new (1999)", "Crime")}
    lines = {r["tab_line"] for r in archives.normalize_delimiter(spark, tables).collect()}
    assert f"20\t10\t4\t{START}" in lines and "bad" in lines


def test_scores_come_from_the_published_model(spark, tables, next_session):
    published = production.fit_production_model(spark, tables).collect()
    production.refit_model_with_archives(spark, tables)
    next_session()
    registry = production.ModelRegistry.for_tables(spark, tables)
    assert len(registry.versions()) == 2 and sum("-ratings-5-" in x for x in registry.versions()) == 1
    effects = {(r["effect"], r["key"]): r["value"] for r in published}
    scored = {r["movie_id"] if "movie_id" in r else r["line_no"]: r for r in production.score_new_ratings(spark, tables).collect()}
    assert len(registry.versions()) == 2
    assert ("user", "20") not in effects
    assert all(r["prediction"] == 0.0 and r["error"] == r["rating"] for r in scored.values())


def test_result_tables_are_written(spark, tables, next_session):
    def written(name: str) -> int:
        return spark.read.option("recursiveFileLookup", "true").parquet(Workspace.for_session(spark, name).root).count()

    assert preparation.clean_ratings(spark, tables).count() == written("tables/clean_ratings") == 24
    assert profiling.quarantine_invalid_ratings(spark, tables).count() == written("tables/invalid_ratings") == 2
    assert archives.merge_archive_ratings(spark, tables).count() == 28
    kept = spark.read.parquet(Workspace.for_session(spark, "archive_store/merged").path("*", "archives"))
    assert sorted(r["archive_id"] for r in kept.collect()) == [1, 2]
