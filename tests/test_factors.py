"""Hidden factors find made-up structure and leave ratings without any alone."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from ratecast.operators import model as M
from ratecast.plans import modelling

RATINGS = "user_id bigint, movie_id bigint, rating double, rated_at bigint"
EARLY, LATE = 1_200_000_000, 1_340_000_000


def errors(scored) -> tuple[float, float]:
    row = scored.where("scored").agg(M.rmse(F.col("rating"), F.col("prediction")), M.rmse(F.col("rating"), F.col("base"))).first()
    return row[0], row[1]


def test_structure_is_found_and_unknown_users_keep_their_base(spark, scratch):
    """Users like one half of the movies and dislike the other, or the other way round."""
    rng = random.Random(3)
    movies, users = range(10**12, 10**12 + 120), range(5, 205)
    side = {x: rng.choice([-1, 1]) for x in [*movies, *users]}
    rows = []
    for user in users:
        seen = rng.sample(movies, 75)
        rows += [(user, m, 3.0 + side[user] * side[m], EARLY if n < 60 else LATE) for n, m in enumerate(seen)]
    rows.append((999, movies[0], 4.0, LATE))
    spark.createDataFrame(rows, RATINGS).write.parquet(f"{scratch}/ratings.parquet")
    names = [(m, f"Film ({1950 + m % 7})", "Drama") for m in movies]
    spark.createDataFrame(names, "movie_id bigint, title string, genres string").write.parquet(f"{scratch}/movies.parquet")
    spark.createDataFrame([], "movie_id bigint, release_year int").write.parquet(f"{scratch}/year_fixes.parquet")
    scored = modelling.factor_model_scores(spark, scratch).cache()
    assert scored.count() == 200 * 15 + 1
    with_taste, base = errors(scored)
    assert with_taste < 0.5 * base
    unknown = scored.where("user_id = 999").first()
    assert (unknown["base"], unknown["scored"], unknown["prediction"]) == (0.0, False, 0.0)


def test_error_does_not_grow_where_there_is_no_structure(spark, data_root):
    with_taste, base = errors(modelling.factor_model_scores(spark, os.path.join(data_root, "sf0.01")))
    assert with_taste <= 1.01 * base
