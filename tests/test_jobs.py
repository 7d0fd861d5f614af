"""The jobs agree with their parts, and the approximate profiles stay within bounds."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from ratecast.operators import evaluate as E
from ratecast.operators import model as M
from ratecast.operators import prepare
from ratecast.plans import jobs, profiling
from ratecast.sources.tables import Tables

SCORING = ["user_id", "movie_id", "year_diff", "genres", "rating"]


def _written_splits(spark, out):
    inner = spark.read.parquet(f"{out}/inner")
    outer = spark.read.parquet(f"{out}/splits")
    return (
        inner.where("split = 'train'").select(*SCORING),
        inner.where("split = 'test'").select(*SCORING),
        outer.where("split = 'holdout'").select(*SCORING),
    )


def _rows(df, places=9):
    return sorted(tuple(round(v, places) if isinstance(v, float) else v for v in r) for r in df.collect())


@pytest.fixture(scope="module")
def report(spark, data_root):
    import tempfile

    out = tempfile.mkdtemp(prefix="ratecast-report-") + "/run"
    ledger = jobs.rating_model_report(spark, f"{data_root}/sf0.01", out)
    return out, ledger


def test_report_rows_equal_their_parts(spark, report):
    out, ledger = report
    train, test, holdout = _written_splits(spark, out)
    comparison = E.compare_models(train, test)
    final = E.holdout_rmse(train, holdout, 5.0)
    want = E.results_ledger(comparison, final, with_unscored=True)
    assert _rows(ledger) == _rows(want)
    assert [r["set"] for r in ledger.orderBy("position").collect()] == ["test"] * 4 + ["holdout"]


def test_report_sweep_equals_separate_fits(spark, report):
    out, _ = report
    train, test, _ = _written_splits(spark, out)
    sweep = {r["lam"]: r["rmse"] for r in spark.read.parquet(f"{out}/sweep").collect()}
    assert sorted(sweep) == [k / 2 for k in range(21)]
    for lam in (0.0, 3.5, 10.0):
        fitted = M.fit(train, M.SHRUNKEN_EFFECTS, (lam,))
        alone = E.score_summary(test, fitted).first()["rmse"]
        assert math.isclose(sweep[lam], alone, rel_tol=1e-9)


def test_report_holdout_never_feeds_the_fit(spark, report):
    out, _ = report
    train, _, holdout = _written_splits(spark, out)
    effects = spark.read.parquet(f"{out}/final_effects/b_i")
    fitted = M.fit(train, M.SHRUNKEN_EFFECTS, (5.0,))
    assert _rows(effects) == _rows(fitted.table(0))
    assert holdout.count() > 0


def test_tuning_job_marks_one_best(spark, data_root, scratch):
    out = f"{scratch}/tune"
    marked = jobs.tune_shrinkage(spark, f"{data_root}/sf0.001", out).collect()
    assert len(marked) == 21 and sum(r["is_best"] for r in marked) == 1
    best = min(marked, key=lambda r: (r["rmse"], r["lam"]))
    assert best["is_best"]
    train, test, _ = _written_splits(spark, out)
    assert _rows(spark.read.parquet(f"{out}/sweep")) == _rows(E.lambda_sweep(train, test))


def test_comparison_job_equals_compare_models(spark, data_root, scratch):
    out = f"{scratch}/compare"
    got = jobs.compare_bias_models(spark, f"{data_root}/sf0.001", out)
    train, test, _ = _written_splits(spark, out)
    assert _rows(got) == _rows(E.compare_models(train, test))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_profiles_within_bounds(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    valid = prepare.valid_ratings(Tables(spark, data_dir).ratings)
    exact = valid.agg(F.count_distinct("user_id").alias("u"), F.count_distinct("movie_id").alias("m")).first()
    approx = profiling.approx_distinct_counts(spark, data_dir).first()
    for got, want in ((approx["n_users"], exact["u"]), (approx["n_movies"], exact["m"])):
        assert got == want if want < 1000 else abs(got - want) <= 0.05 * want
    for kind, key in (("user", "user_id"), ("movie", "movie_id")):
        counts = sorted(r["n"] for r in valid.groupBy(key).agg(F.count("*").alias("n")).collect())
        row = [r for r in profiling.approx_activity_quartiles(spark, data_dir).collect() if r["kind"] == kind][0]
        for p, got in ((0.25, row["q1"]), (0.5, row["median"]), (0.75, row["q3"])):
            exact_rank = math.ceil(p * len(counts))
            ranks = [i + 1 for i, c in enumerate(counts) if c == got]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= 0.01 * len(counts)
