"""Replayed history and a watched model, when ratings change or arrive in pieces.

All ratings are made up for the tests.
"""

from __future__ import annotations

import random

import pytest
from ratecast.plans import production, streams

CLEAN = "user_id bigint, movie_id bigint, year_diff int, genres string, rating double, rate_year int"
RATINGS = "user_id bigint, movie_id bigint, rating double, rated_at bigint"
YEAR = 31_557_600


def clean_rows(years: range, seed: int = 1) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (rng.randint(1, 9), m, y - 1990 if m % 3 else None, [None, "Drama", "Crime"][m % 3], rng.randint(1, 10) / 2, y)
        for y in years for m in rng.choices(range(y % 5, 12), k=20)
    ]


def rating_rows(n: int, seed: int) -> list[tuple]:
    rng = random.Random(seed)
    return [(rng.randint(1, 20), rng.randint(1, 9), rng.randint(1, 11) / 2, 35 * YEAR + rng.randint(0, 10 * YEAR)) for _ in range(n)]


def write_tables(spark, folder: str, parts: list[list[tuple]]) -> None:
    for rows in parts:
        spark.createDataFrame(rows, RATINGS).coalesce(1).write.mode("append").parquet(f"{folder}/ratings.parquet")


@pytest.fixture()
def movie_tables(spark, scratch):
    def make(name: str) -> str:
        rows = [(m, f"Film ({1980 + m})", "Drama" if m % 2 else None) for m in range(1, 9)]
        spark.createDataFrame(rows, "movie_id bigint, title string, genres string").write.parquet(f"{scratch}/{name}/movies.parquet")
        spark.createDataFrame([(2, 1999)], "movie_id bigint, release_year int").write.parquet(f"{scratch}/{name}/year_fixes.parquet")
        return f"{scratch}/{name}"

    return make


def by_month(frame) -> dict:
    return {r["month"]: tuple(r)[1:] for r in frame.collect()}


def test_rewritten_tables_are_noticed(spark, movie_tables):
    folder = movie_tables("rewritten")
    write_tables(spark, folder, [[(1, 1, 4.0, YEAR), (2, 1, 3.0, YEAR)]])
    assert [r["n"] for r in streams.stream_movie_rating_stats(spark, folder).collect()] == [2]
    first = production.published_model(spark, folder)
    assert production.published_model(spark, folder).mu == first.mu == 3.5
    write_tables(spark, folder, [[(3, 1, 5.0, YEAR)]])
    assert [tuple(r) for r in streams.stream_movie_rating_stats(spark, folder).collect()] == [(1, 3, 12.0, 4.0)]
    spark.createDataFrame([(1, 1, 1.0, YEAR), (2, 1, 1.0, YEAR)], RATINGS).write.mode("overwrite").parquet(f"{folder}/ratings.parquet")
    assert [tuple(r) for r in streams.stream_movie_rating_stats(spark, folder).collect()] == [(1, 2, 2.0, 1.0)]
    assert production.published_model(spark, folder).mu == 1.0
