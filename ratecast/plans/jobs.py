"""The analysis jobs: prepare splits, compare models, tune, report, profile.

Every job writes its tables to a fresh run folder (``out_dir`` when given, otherwise a
new ``run-<id>`` folder below the session's checkpoint folder) and returns the result
read back from what it wrote, so the lineage of the answer is the written table. The
seeded splits depend only on row content, so re-running a job reproduces every table.

Tables written, per job:

* ``build_dev_holdout``: ``quarantine`` (rows with a null or off-scale rating) and
  ``splits`` partitioned by ``split`` = dev / holdout (one job, so both sides commit
  together);
* ``compare_bias_models``: the above, ``inner`` partitioned by split = train / test, and
  ``effects/<name>`` for the four plain effects;
* ``tune_shrinkage``: the above splits and ``sweep``;
* ``rating_model_report``: all splits, ``plain_effects/<name>``, ``sweep``,
  ``final_effects/<name>`` (penalty 5) and ``ledger``;
* ``profile_ratings``: ``summary`` plus the distribution tables beside it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecast.operators import evaluate as E
from ratecast.operators import model as M
from ratecast.operators import prepare, profile, quality, split
from ratecast.plans.profiling import CLEAN_CTE
from ratecast.plans.splitting import HOLDOUT_SEED, HOLDOUT_SHARE, inner_split, rating_rows
from ratecast.sources.tables import Tables
from ratecast.workspace import Workspace, write_table

FINAL_PENALTY = 5.0


@dataclass(frozen=True)
class Splits:
    out: Workspace
    dev: DataFrame
    holdout: DataFrame
    train: DataFrame | None = None
    test: DataFrame | None = None


def _workspace(spark: SparkSession, job: str, out_dir: str | None) -> Workspace:
    return Workspace(out_dir) if out_dir else Workspace.for_session(spark, "jobs").run(job)


def prepare_dev_holdout(spark: SparkSession, data_dir: str, out: Workspace) -> Splits:
    """Quarantine invalid ratings, draw the covered hold-out and write both cleaned sides."""
    t = Tables(spark, data_dir)
    write_table(
        quality.quarantine_invalid_ratings(t.ratings).where(F.col("reason") != "bad_time"),
        out.path("quarantine"),
    )
    labelled = split.covered_holdout(rating_rows(t), p=HOLDOUT_SHARE, seed=HOLDOUT_SEED, stored=True)
    cleaned = prepare.clean_labelled(labelled, t.movies, t.year_fixes, ["split"])
    cleaned.write.partitionBy("split").parquet(out.path("splits"))
    both = spark.read.parquet(out.path("splits")).select(*prepare.CLEAN_COLUMNS, "split")
    return Splits(
        out=out,
        dev=both.where(F.col("split") == "dev").select(*prepare.CLEAN_COLUMNS),
        holdout=both.where(F.col("split") == "holdout").select(*prepare.CLEAN_COLUMNS),
    )


def prepare_train_test(spark: SparkSession, splits: Splits) -> Splits:
    """Split the development rows 90/10 (seed 125) and write train and test together."""
    inner = inner_split(splits.dev, stored=True)
    inner.write.partitionBy("split").parquet(splits.out.path("inner"))
    both = spark.read.parquet(splits.out.path("inner"))
    return Splits(
        out=splits.out,
        dev=splits.dev,
        holdout=splits.holdout,
        train=both.where(F.col("split") == "train").select(*E.SCORING_COLUMNS),
        test=both.where(F.col("split") == "test").select(*E.SCORING_COLUMNS),
    )


def _write_effects(fitted: M.FittedModel, folder: str) -> None:
    for i, e in enumerate(fitted.effects):
        fitted.table(i).write.parquet(f"{folder}/{e.name}")


def build_dev_holdout(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The preparation job: covered hold-out split, both sides cleaned and written."""
    splits = prepare_dev_holdout(spark, data_dir, _workspace(spark, "build_dev_holdout", out_dir))
    return splits.dev.withColumn("split", F.lit("dev")).unionByName(
        splits.holdout.withColumn("split", F.lit("holdout"))
    )


def compare_bias_models(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The model comparison job: plain models 1-4 fitted on train, scored on test."""
    out = _workspace(spark, "compare_bias_models", out_dir)
    s = prepare_train_test(spark, prepare_dev_holdout(spark, data_dir, out))
    fitted = M.fit(s.train, M.PLAIN_EFFECTS, (0.0,))
    _write_effects(fitted, out.path("effects"))
    return write_table(E.compare_fitted(fitted, s.test), out.path("comparison"))


def tune_shrinkage(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The tuning job: sweep the penalty 0..10 by 0.5 on train/test and mark the best."""
    out = _workspace(spark, "tune_shrinkage", out_dir)
    s = prepare_train_test(spark, prepare_dev_holdout(spark, data_dir, out))
    grid = M.fit(s.train, M.SHRUNKEN_EFFECTS, M.PENALTY_GRID)
    sweep = write_table(E.sweep_fitted(grid, s.test), out.path("sweep"))
    return E.mark_best(sweep)


def rating_model_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole analysis: split, clean, compare, tune, refit at penalty 5, score hold-out once.

    The hold-out is read only for the final score; the penalty-5 model is the grid fit's
    penalty-5 column, identical to a separate fit at 5 on the same training rows.
    """
    out = _workspace(spark, "rating_model_report", out_dir)
    s = prepare_train_test(spark, prepare_dev_holdout(spark, data_dir, out))
    # The plain model and the 21 shrunken variants share every pass over the rows.
    variants = M.variants_for(M.PLAIN_EFFECTS, (0.0,)) + M.variants_for(M.SHRUNKEN_EFFECTS, M.PENALTY_GRID)
    both = M.fit(s.train, M.PLAIN_EFFECTS, variants=variants)
    plain = both.variant(0)
    grid = both.subset(range(1, len(variants)))
    _write_effects(plain, out.path("plain_effects"))
    comparison = E.compare_fitted(plain, s.test)
    write_table(E.sweep_fitted(grid, s.test), out.path("sweep"))
    final = grid.at(FINAL_PENALTY, [e.form for e in M.SHRUNKEN_EFFECTS])
    _write_effects(final, out.path("final_effects"))
    scored = E.score_summary(s.holdout, final)
    ledger = E.results_ledger(comparison, scored, with_unscored=True)
    return write_table(ledger, out.path("ledger"))


def profile_ratings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The exploration job: one summary row, with the distribution tables written beside it."""
    out = _workspace(spark, "profile_ratings", out_dir)
    t = Tables(spark, data_dir)
    clean = write_table(prepare.clean_ratings(t.ratings, t.movies, t.year_fixes), out.path("clean"))
    users = profile.counts_per(clean, "user_id")
    movies = profile.counts_per(clean, "movie_id")
    write_table(profile.rating_distribution(clean), out.path("rating_distribution"))
    write_table(profile.count_distribution(users, profile.USER_CAP, "n_users"), out.path("user_activity_distribution"))
    write_table(
        profile.count_distribution(movies, profile.MOVIE_CAP, "n_movies"), out.path("movie_popularity_distribution")
    )
    write_table(profile.user_dispersion(clean), out.path("user_dispersion"))
    corr = write_table(profile.movie_age_correlation(clean), out.path("movie_age_correlation"))
    write_table(profile.equal_width_histogram(corr, "correlation", 250), out.path("correlation_histogram"))
    return write_table(profile.profile_summary(clean), out.path("summary"))

# Reference SQL (DuckDB) for the summary row of ``profile_ratings``.
PROFILE_RATINGS_SQL = f"""{CLEAN_CTE},
pu AS (SELECT user_id, count(*) AS n FROM clean GROUP BY user_id),
pm AS (SELECT movie_id, count(*) AS n FROM clean GROUP BY movie_id),
rd AS (SELECT rating, row_number() OVER (ORDER BY count(*) DESC, rating DESC) AS rk FROM clean GROUP BY rating)
SELECT (SELECT count(*) FROM clean) AS n_rows,
       (SELECT count(DISTINCT user_id) FROM clean) AS n_users,
       (SELECT count(DISTINCT movie_id) FROM clean) AS n_movies,
       (SELECT avg(rating) FROM clean) AS mu,
       (SELECT rating FROM rd WHERE rk = 1) AS top_rating,
       (SELECT rating FROM rd WHERE rk = 2) AS second_rating,
       (SELECT quantile_cont(n, 0.75) FROM pu) AS user_q3,
       (SELECT quantile_cont(n, 0.75) FROM pm) AS movie_q3,
       (SELECT max(n) FROM pu) AS max_per_user,
       (SELECT max(n) FROM pm) AS max_per_movie,
       (SELECT count(*) FROM clean WHERE year_diff IS NULL) AS null_year_diff,
       (SELECT count(*) FROM clean WHERE genres IS NULL) AS null_genres,
       (SELECT count(*) FROM clean WHERE movie_id NOT IN (SELECT movie_id FROM movies)) AS unmatched_rows"""
