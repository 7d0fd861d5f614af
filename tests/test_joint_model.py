"""Effects fitted together equal a dense least-squares solution."""

from __future__ import annotations

import random

import numpy as np
import pytest
from compare import duckdb_rows
from pyspark.sql import functions as F

from ratecast.operators import model as M
from ratecast.operators.joint import fit_jointly
from ratecast.plans import modelling
from ratecast.plans.preparation import CLEAN_RATINGS_SQL

COLUMNS = "user_id bigint, movie_id bigint, year_diff int, genres string, rating double"


def made_up_ratings(seed: int) -> list[tuple]:
    """One account has a third of the rows; ages and genres can be null; rows repeat."""
    rng = random.Random(seed)
    genres = {m: rng.choice(["Drama", "drama", "Drama ", None, "War|Comedy"]) for m in range(25)}
    released = {m: rng.choice([None, *range(1980, 2005)]) for m in range(25)}
    rows = []
    for _ in range(500):
        user, movie = (1 if rng.random() < 0.33 else rng.randrange(2, 60)), min(rng.randrange(25), rng.randrange(25))
        age = None if released[movie] is None else 2000 + user % 9 - released[movie]
        rows.append((user, movie, age, genres[movie], rng.randrange(1, 11) / 2))
    return rows + rows[:40]


def dense_effects(rows: list[tuple], lam: float) -> dict:
    """Ridge regression on indicator columns: one per group of each effect."""
    groups = {}
    for row in rows:
        for kind in range(4):
            groups.setdefault((kind, row[kind]), len(groups))
    x = np.zeros((len(rows), len(groups)))
    for at, row in enumerate(rows):
        for kind in range(4):
            x[at, groups[kind, row[kind]]] = 1
    y = np.array([row[4] for row in rows])
    found = np.linalg.solve(x.T @ x + lam * np.eye(len(groups)), x.T @ (y - y.mean()))
    return {group: found[at] for group, at in groups.items()}


@pytest.mark.parametrize("lam", [0.1, 5.0])
def test_effects_equal_the_dense_solution(spark, lam):
    rows = made_up_ratings(int(lam))
    fitted = fit_jointly(spark.createDataFrame(rows, COLUMNS), lam)
    wanted = dense_effects(rows, lam)
    kinds = {"user_id": 0, "movie_id": 1, "year_diff": 2, "genres": 3}
    found = {(kinds[e.key], row[e.key]): row[e.name] for e, t in zip(fitted.effects, fitted.tables) for row in t.collect()}
    assert found.keys() == wanted.keys()
    assert max(abs(found[group] - wanted[group]) for group in wanted) < 1e-4


def test_a_catalogue_of_many_ages(spark):
    rng = random.Random(3)
    rows = [(rng.randrange(40), movie := rng.randrange(30), rng.randrange(160), f"g{movie % 4}", rng.randrange(1, 11) / 2) for _ in range(900)]
    fitted = fit_jointly(spark.createDataFrame(rows, COLUMNS), 2.0)
    wanted = dense_effects(rows, 2.0)
    ages = {row["year_diff"]: row["b_v"] for row in fitted.tables[2].collect()}
    assert len(ages) > 150
    assert max(abs(b - wanted[(2, age)]) for age, b in ages.items()) < 1e-4


def test_a_single_rating_and_wrong_input(spark):
    one = spark.createDataFrame([(1, 2, None, None, 3.5)], COLUMNS)
    assert M.predict(one, fit_jointly(one)).first()["prediction"] == 3.5
    with pytest.raises(ValueError, match="empty"):
        fit_jointly(one.limit(0))
    with pytest.raises(ValueError, match="above 0"):
        fit_jointly(one, 0.0)
    with pytest.raises(ValueError, match="genres string"):
        fit_jointly(one.union(one.withColumn("genres", F.lit("War"))))


def test_test_ratings_are_scored_as_by_the_dense_solution(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = duckdb_rows(folder, f"SELECT user_id, movie_id, year_diff, genres, rating, rate_year FROM ({CLEAN_RATINGS_SQL})")[1]
    train = [row for row in rows if row[5] <= 2011]
    effects, mu = dense_effects(train, 5.0), np.mean([row[4] for row in train])

    def prediction(row: tuple) -> float:
        groups = [(kind, row[kind]) for kind in range(4)]
        return mu + sum(effects[group] for group in groups) if all(group in effects for group in groups) else 0.0

    wanted = sorted((*map(str, row[:5]), prediction(row)) for row in rows if 2012 <= row[5] <= 2013)
    found = sorted((*map(str, row[:5]), row["prediction"]) for row in modelling.joint_bias_model(spark, folder).collect())
    assert [row[:5] for row in found] == [row[:5] for row in wanted]
    assert max(abs(a[5] - b[5]) for a, b in zip(found, wanted)) < 1e-3
