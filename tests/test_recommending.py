"""Similar movies and recommendations against plain Python. All ratings are made up."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from ratecast.operators import recommend

RATINGS = "user_id bigint, movie_id bigint, rating double, rated_at bigint"


def made_up_ratings(movies: int = 60, users: int = 80) -> list[tuple]:
    """User 0 rated every movie, most of them again later."""
    rng = random.Random(7)
    rows = [(0, m, rng.randint(1, 10) / 2, t) for m in range(movies) for t in range(rng.randint(1, 3))]
    for user in range(1, users):
        rows += [(user, m, rng.randint(1, 10) / 2, rng.randint(1, 3)) for m in rng.sample(range(movies), rng.randint(1, 12))]
    return rows + [(5, 1, 7.0, 9), (5, 2, None, 9), (900, 3, 4.0, 1)]


def plain_similarities(rows: list[tuple], lam: float) -> dict:
    last: dict = {}
    for user, movie, rating, at in rows:
        if rating in [k / 2 for k in range(1, 11)]:
            last[user, movie] = max(last.get((user, movie), (-1, 0)), (at, rating))
    users: dict = {}
    for (user, movie), (_, rating) in last.items():
        users.setdefault(user, {})[movie] = rating
    lean = {u: {m: r - sum(own.values()) / len(own) for m, r in own.items()} for u, own in users.items()}
    square: dict = {}
    sums: dict = {}
    for own in lean.values():
        for a, x in own.items():
            square[a] = square.get(a, 0) + x * x
            for b, y in own.items():
                if a != b:
                    total, n = sums.get((a, b), (0, 0))
                    sums[a, b] = total + x * y, n + 1
    return {
        (a, b): (total / math.sqrt(square[a] * square[b]) * n / (n + lam), n) for (a, b), (total, n) in sums.items() if square[a] * square[b]
    }


def test_free_places(spark):
    rng = random.Random(1)
    cases = [[], [0], list(range(12)), list(range(20)), [19, 0, 0, 2], *[rng.choices(range(20), k=k) for k in range(1, 40)]]
    frame = spark.createDataFrame([(n, x) for n, x in enumerate(cases)], "n int, taken array<bigint>")
    for places, n in ((20, 5), (20, 30), (1, 1), (0, 3)):
        for r in frame.select("taken", recommend.free_places(F.col("taken"), n, places).alias("free")).collect():
            assert r["free"] == [k for k in range(places) if k not in r["taken"]][:n]


def test_users_get_the_first_movies_they_lack_without_a_cross_join(spark, capsys):
    scores = {m: round(4 - m % 7 / 10, 6) for m in range(30)}
    movies = spark.createDataFrame([(m, s) for m, s in scores.items()], "movie_id bigint, score double")
    rated = [(u, m) for u in range(9) for m in range(0, 30, u + 1)] + [(50, 999), (8, 0)]
    found = recommend.best_unrated(spark.createDataFrame(rated, "user_id bigint, movie_id bigint"), movies, 4)
    got: dict = {}
    for r in sorted(found.collect(), key=lambda r: r["rank"]):
        got.setdefault(r["user_id"], []).append(r["movie_id"])
    order = sorted(scores, key=lambda m: (-scores[m], m))
    users = {u for u, _ in rated}
    assert got == {u: left for u in users if (left := [m for m in order if (u, m) not in set(rated)][:4])}
    found.explain()
    plan = capsys.readouterr().out
    assert "Cartesian" not in plan and "NestedLoop" not in plan
