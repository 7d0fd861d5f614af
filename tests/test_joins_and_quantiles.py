"""The salted lookup equals the broadcast one, and the refined quantiles equal numpy's."""

from __future__ import annotations

import numpy as np
import pytest

from ratecast.operators import joins, quantiles


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_equals_broadcast(spark, how, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_PART", 100)
    # one hot key holding most rows, a null key, and a key missing from the table
    rows = spark.createDataFrame(
        [(1, i) for i in range(3000)] + [(2, 1), (None, 5), (None, 6), (9, 1)], "k bigint, v bigint"
    )
    table = spark.createDataFrame([(1, "one", 3000), (2, "two", 1), (None, "null", 2)], "k bigint, name string, n bigint")
    plain = joins.lookup(rows, table, "k", how)
    salted = joins.lookup(rows, table, "k", how, budget=0, weight="n")
    salted_counted = joins.lookup(rows, table, "k", how, budget=0)
    assert _rows(plain) == _rows(salted) == _rows(salted_counted)


def test_hot_keys_are_split_in_proportion_to_their_rows(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_PART", 100)
    rows = spark.range(10_000).selectExpr("if(id % 10 = 0, 1, if(id % 50 = 1, 2, id)) as k", "id as v")
    assert {r["k"]: r["parts"] for r in joins.hot_keys(rows, "k").collect()} == {1: 10, 2: 3}


def test_long_texts_count_against_the_broadcast_budget(spark):
    table = spark.createDataFrame([(n, "x" * 1000) for n in range(50)], "k bigint, title string")
    assert joins.fits_broadcast(table, 60_000) and not joins.fits_broadcast(table, 40_000)
    assert not joins.fits_broadcast(table, 40_000, rows=50)


def test_lookup_rejects_clashing_columns(spark):
    rows = spark.createDataFrame([(1, 2)], "k bigint, n bigint")
    table = spark.createDataFrame([(1, 3)], "k bigint, n bigint")
    with pytest.raises(ValueError):
        joins.lookup(rows, table, "k")


def test_refined_quantiles_match_numpy(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "DISTINCT_LIMIT", 50)
    monkeypatch.setattr(quantiles, "BUCKETS", 16)
    rng = np.random.default_rng(3)
    values = np.concatenate([rng.integers(0, 10**9, 2000), np.full(500, 7), rng.normal(0, 1, 300) * 1000])
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,)], "v double")
    got = quantiles.exact_quantiles(df, "v", (0.25, 0.5, 0.75, 0.9))
    want = np.quantile(values, [0.25, 0.5, 0.75, 0.9])
    assert np.allclose(got, want, rtol=0, atol=1e-6)


@pytest.mark.parametrize("query", ["compare_models", "lambda_sweep", "holdout_coverage_gaps"])
def test_queries_on_the_salted_path_match_sql(spark, data_root, monkeypatch, query):
    # every lookup shuffles and salts hot keys instead of broadcasting
    from compare import assert_same_rows
    from ratecast.plans import modelling

    monkeypatch.setattr(joins, "BROADCAST_BUDGET_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_PART", 200)
    data_dir = f"{data_root}/odd"
    assert_same_rows(getattr(modelling, query)(spark, data_dir), data_dir, getattr(modelling, f"{query.upper()}_SQL"))
