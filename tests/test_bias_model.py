"""The sequential bias model on a six-row training set with effects worked out by hand.

The rows are made up for the test; every expected effect is an exact fraction.
"""

from __future__ import annotations

import math
import re

import pytest
from pyspark.sql import functions as F

from ratecast.operators import evaluate as E
from ratecast.operators import joins
from ratecast.operators import model as M

SCHEMA = "user_id bigint, movie_id bigint, year_diff int, genres string, rating double"
TRAIN = [
    (1, 10, 0, "A", 5.0),
    (1, 20, 1, "B", 3.0),
    (2, 10, 1, "A", 3.0),
    (2, 20, 1, "B", 3.0),
    (3, 10, 0, "A", 4.5),
    (3, 30, 2, "A", 2.5),
]
TEST = [(2, 30, 1, "A", 3.0), (3, 20, 0, "B", 2.0), (1, 40, 0, "A", 4.0)]

PLAIN = {
    "b_i": {10: 2 / 3, 20: -1 / 2, 30: -1},
    "b_u": {1: 5 / 12, 2: -7 / 12, 3: 1 / 6},
    "b_v": {0: 7 / 24, 1: -5 / 36, 2: -1 / 6},
    "b_w": {"A": -1 / 9, "B": 2 / 9},
}
SHRUNKEN_0 = {**PLAIN, "b_v": {0: 7 / 48, 1: -5 / 108, 2: -1 / 6}, "b_w": {"A": -53 / 3456, "B": 7 / 108}}
SHRUNKEN_1 = {
    "b_i": {10: 1 / 2, 20: -1 / 3, 30: -1 / 2},
    "b_u": {1: 5 / 18, 2: -7 / 18, 3: 0.0},
    "b_v": {0: 11 / 54, 1: -5 / 72, 2: -1 / 4},
    "b_w": {"A": 1 / 864, "B": -1 / 72},
}
SUM_1 = {**SHRUNKEN_1, "b_v": {0: 11 / 27, 1: -5 / 24, 2: -1 / 4}, "b_w": {"A": -53 / 1080, "B": 7 / 108}}


def effects_of(fitted: M.FittedModel) -> dict:
    out = {}
    for i, e in enumerate(fitted.effects):
        out[e.name] = {r[0]: r[1] for r in fitted.table(i).collect()}
    return out


def assert_effects(got: dict, want: dict) -> None:
    for name, values in want.items():
        assert set(got[name]) == set(values), name
        for k, v in values.items():
            assert math.isclose(got[name][k], v, abs_tol=1e-12), (name, k, got[name][k], v)


@pytest.fixture()
def rows(spark):
    return spark.createDataFrame(TRAIN, SCHEMA), spark.createDataFrame(TEST, SCHEMA)


@pytest.mark.parametrize(
    "effects,lam,want,test_rmse",
    [
        (M.PLAIN_EFFECTS, 0.0, PLAIN, 2.620563),
        (M.SHRUNKEN_EFFECTS, 0.0, SHRUNKEN_0, 2.530345),
        (M.SHRUNKEN_EFFECTS, 1.0, SHRUNKEN_1, 2.452825),
        (M.SUM_EFFECTS, 1.0, SUM_1, 2.523467),
    ],
)
def test_effects_and_rmse(rows, effects, lam, want, test_rmse):
    train, test = rows
    fitted = M.fit(train, effects, (lam,))
    assert math.isclose(fitted.mu, 3.5)
    assert_effects(effects_of(fitted), want)
    summary = E.score_summary(test, fitted).first()
    assert round(summary["rmse"], 6) == test_rmse
    assert summary["n_unscored"] == 1 and summary["n_rows"] == 3


def test_unseen_key_scores_zero_not_mu(rows):
    train, test = rows
    fitted = M.fit(train, M.SHRUNKEN_EFFECTS, (5.0,))
    scored = {r["movie_id"]: (r["prediction"], r["scored"]) for r in M.predict(test, fitted).collect()}
    assert scored[40] == (0.0, False)
    assert scored[30][1] and scored[20][1]


def test_plain_models_one_to_four(rows):
    train, test = rows
    got = {r["model"]: (r["method"], round(r["rmse"], 6), r["n_unscored"]) for r in E.compare_models(train, test).collect()}
    assert got == {
        1: ("movie", 2.397916, 1),
        2: ("movie+user", 2.485607, 1),
        3: ("movie+user+age", 2.557379, 1),
        4: ("movie+user+age+genre", 2.620563, 1),
    }


def test_grid_fit_equals_separate_fits(rows):
    train, test = rows
    grid = M.fit(train, M.SHRUNKEN_EFFECTS, (0.0, 1.0, 5.0))
    for lam in (0.0, 1.0, 5.0):
        single = M.fit(train, M.SHRUNKEN_EFFECTS, (lam,))
        assert_effects(effects_of(grid.at(lam)), effects_of(single))
    sweep = {r["lam"]: r["rmse"] for r in E.sweep_fitted(grid, test).collect()}
    assert round(sweep[0.0], 6) == 2.530345 and round(sweep[1.0], 6) == 2.452825


def test_sum_form_at_zero_penalty_equals_plain(rows):
    train, _ = rows
    assert_effects(effects_of(M.fit(train, M.SUM_EFFECTS, (0.0,))), PLAIN)


def test_null_keys_are_their_own_group(spark):
    train = spark.createDataFrame(
        [(1, 10, None, None, 4.0), (1, 10, 1, "A", 3.0), (2, 10, None, None, 5.0)], SCHEMA
    )
    test = spark.createDataFrame([(1, 10, None, None, 4.0), (2, 10, 7, "A", 4.0)], SCHEMA)
    fitted = M.fit(train, M.PLAIN_EFFECTS, (0.0,))
    ages = {r["year_diff"]: r["n"] for r in fitted.table(2).collect()}
    assert ages == {None: 2, 1: 1}
    scored = {r["year_diff"]: r["scored"] for r in M.predict(test, fitted).collect()}
    assert scored == {None: True, 7: False}


def test_long_grids_are_scored_in_chunks(rows, monkeypatch):
    train, test = rows
    grid = M.fit(train, M.SHRUNKEN_EFFECTS, (0.0, 0.5, 1.0, 1.5, 2.0))
    whole = {r["lam"]: r["rmse"] for r in E.sweep_fitted(grid, test).collect()}
    monkeypatch.setattr(E, "VARIANTS_PER_PASS", 2)
    chunked = {r["lam"]: r["rmse"] for r in E.sweep_fitted(grid, test).collect()}
    assert whole.keys() == chunked.keys() and all(math.isclose(whole[k], chunked[k]) for k in whole)
    assert round(whole[0.0], 6) == 2.530345 and round(whole[1.0], 6) == 2.452825


def test_a_grid_shuffles_no_column_per_penalty_with_the_rows(spark, monkeypatch, capsys):
    monkeypatch.setattr(joins, "BROADCAST_BUDGET_BYTES", 0)
    train, test = spark.createDataFrame(TRAIN, SCHEMA), spark.createDataFrame(TEST, SCHEMA)
    grid = M.fit(train, M.SHRUNKEN_EFFECTS[:2], (0.0, *range(1, 20)))
    M.attach(test, grid).explain("formatted")
    shuffled = re.findall(r"\) Exchange\nInput \[(\d+)\]: \[([^\]]*)\]", capsys.readouterr().out)
    widths = [int(n) for n, columns in shuffled if "rating#" in columns]
    assert len(widths) == 2 and max(widths) < 12
    one = M.fit(train, M.SHRUNKEN_EFFECTS[:2], (1.0,))
    alone = [tuple(r) for r in M.attach(test, one).select("user_id", "movie_id", "b_i", "b_u").collect()]
    among = [tuple(r) for r in M.attach(test, grid).select("user_id", "movie_id", "b_i_1", "b_u_1").collect()]
    assert sorted(alone, key=str) == sorted(among, key=str)


def test_quantile_pairs_work_out_the_grid_once(spark):
    rows = spark.createDataFrame([(0.0, 3.0), (1.0, 1.0), (1.0, 3.0)], "lam double, x double")
    pairs = E.quantile_pairs(rows.groupBy("lam").agg(F.avg("x").alias("rmse")))
    assert "Aggregate" not in pairs._jdf.queryExecution().executedPlan().toString()
    assert sorted(tuple(r) for r in pairs.collect()) == [(1, 0.0, 2.0), (2, 1.0, 3.0)]
