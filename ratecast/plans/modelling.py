"""Model queries on a time-based split of the cleaned ratings.

The split is fixed by rating year so that results are exactly reproducible: training
rows are rated in 2011 or earlier, test rows in 2012 or 2013, hold-out rows in 2014 or
later. (The seeded, coverage-repaired split lives in ``ratecast.plans.jobs``.)

Each query function takes a Spark session and the folder of input tables. The SQL
constants state the same results for DuckDB over views named like the tables.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecast.functions.columns import year_start
from ratecast.operators import bootstrap
from ratecast.operators import evaluate as E
from ratecast.operators import factors as taste
from ratecast.operators import model as M
from ratecast.operators import prepare
from ratecast.operators.joins import lookup
from ratecast.operators.joint import fit_jointly
from ratecast.plans.preparation import CLEAN_RATINGS_SQL
from ratecast.sources.tables import Tables
from ratecast.workspace import Workspace, materialize, write_table

TRAIN_LAST_YEAR = 2011
TEST_LAST_YEAR = 2013


@dataclass(frozen=True)
class YearSplit:
    """The three sides of the rating-year split, each planned when it is first used."""

    tables: Tables

    @cached_property
    def _movies(self) -> DataFrame:
        """The movie table that all sides look up, built once; its size is then known."""
        found = prepare.movie_dimension(self.tables.movies, self.tables.year_fixes)
        return materialize(found.select("movie_id", "genres", "release_year"))

    def ratings(self, first_year: int | None, last_year: int | None) -> DataFrame:
        """Raw ratings of some rating years, as a time range that is pushed into the scan."""
        rows, at = self.tables.ratings, F.col("rated_at")
        if first_year is not None:
            rows = rows.where(at >= year_start(first_year))
        return rows if last_year is None else rows.where(at < year_start(last_year + 1))

    def _side(self, first_year: int | None, last_year: int | None) -> DataFrame:
        rows = lookup(prepare.valid_ratings(self.ratings(first_year, last_year)), self._movies, "movie_id", null_safe=False)
        return prepare.add_year_features(rows).select(*E.SCORING_COLUMNS)

    @cached_property
    def train(self) -> DataFrame:
        return self._side(None, TRAIN_LAST_YEAR)

    @cached_property
    def training(self) -> M.Training:
        """The rows of ``train`` for a fit, which looks movies up by itself."""
        return prepare.training_rows(self.ratings(None, TRAIN_LAST_YEAR), self._movies)

    @cached_property
    def test(self) -> DataFrame:
        return self._side(TRAIN_LAST_YEAR + 1, TEST_LAST_YEAR)

    @cached_property
    def holdout(self) -> DataFrame:
        return self._side(TEST_LAST_YEAR + 1, None)


def _split(spark: SparkSession, data_dir: str) -> YearSplit:
    """The rating-year split, with each side's time range pushed into the rating scan.

    A rating year up to Y is exactly rated_at before the start of year Y + 1 (UTC), so
    each side filters the raw ``rated_at`` column: Parquet skips row groups and files
    by their min/max, and since ratings arrive roughly in time order the test and
    hold-out sides read only the recent part of the table. Each side is recomputed
    (scan, filter, catalogue lookup) rather than written out, which costs less than a
    copy of the table.
    """
    return YearSplit(Tables(spark, data_dir))


def _effect(spark: SparkSession, data_dir: str, effects, lam: float, index: int) -> DataFrame:
    s = _split(spark, data_dir)
    wanted = effects[: index + 1]
    if {e.key for e in wanted} <= {"movie_id", "user_id"}:  # nothing from the catalogue
        train = prepare.valid_ratings(s.ratings(None, TRAIN_LAST_YEAR))
    else:
        train = s.training
    return M.fit(train, wanted, (lam,)).table(index)


def movie_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain movie effect: mean deviation of each movie's training ratings from mu."""
    return _effect(spark, data_dir, M.PLAIN_EFFECTS, 0.0, 0)


def user_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain user effect on what the movie effect leaves."""
    return _effect(spark, data_dir, M.PLAIN_EFFECTS, 0.0, 1)


def age_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain years-since-release effect on what movie and user effects leave."""
    return _effect(spark, data_dir, M.PLAIN_EFFECTS, 0.0, 2)


def genre_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain whole-genre-string effect on what the earlier effects leave."""
    return _effect(spark, data_dir, M.PLAIN_EFFECTS, 0.0, 3)


def movie_effect_reg(spark: SparkSession, data_dir: str, lam: float = 5.0) -> DataFrame:
    """Shrunken movie effect at penalty ``lam``."""
    return _effect(spark, data_dir, M.SHRUNKEN_EFFECTS, lam, 0)


def user_effect_reg(spark: SparkSession, data_dir: str, lam: float = 5.0) -> DataFrame:
    """Shrunken user effect at penalty ``lam``."""
    return _effect(spark, data_dir, M.SHRUNKEN_EFFECTS, lam, 1)


def age_effect_reg(spark: SparkSession, data_dir: str, lam: float = 5.0) -> DataFrame:
    """Shrunken age effect at penalty ``lam``, mean residual over (n + penalty)."""
    return _effect(spark, data_dir, M.SHRUNKEN_EFFECTS, lam, 2)


def genre_effect_reg(spark: SparkSession, data_dir: str, lam: float = 5.0) -> DataFrame:
    """Shrunken genre effect at penalty ``lam``, mean residual over (n + penalty)."""
    return _effect(spark, data_dir, M.SHRUNKEN_EFFECTS, lam, 3)


def predict_ratings(spark: SparkSession, data_dir: str, lam: float = 5.0) -> DataFrame:
    """Test rows scored by the shrunken four-effect model at penalty ``lam``."""
    s = _split(spark, data_dir)
    fitted = M.fit(s.training, M.SHRUNKEN_EFFECTS, (lam,))
    return M.predict(s.test, fitted, keep=E.SCORING_COLUMNS)


def factor_model_scores(spark: SparkSession, data_dir: str, lam: float = 5.0) -> DataFrame:
    """Test rows scored by the shrunken model alone and with users' hidden tastes added.

    Writes the user and movie vectors and the scores to a new folder.
    """
    s = _split(spark, data_dir)
    fitted = M.fit(s.training, M.SHRUNKEN_EFFECTS, (lam,))
    factors = taste.fit_factors(s.train, fitted)
    out = Workspace.for_session(spark, "tables").run("factor_model_scores")
    stored = taste.Factors(write_table(factors.users, out.path("users")), write_table(factors.movies, out.path("movies")))
    scored = taste.score(s.test.select("user_id", "movie_id", "year_diff", "genres", "rating"), fitted, stored)
    return scored.select("user_id", "movie_id", "rating", "base", "scored", "prediction")


def joint_bias_model(spark: SparkSession, data_dir: str, lam: float = 5.0) -> DataFrame:
    """Test rows scored by the model whose four effects are fitted together at penalty ``lam``.

    Writes the mean and one table per effect to a new folder, and scores with them.
    """
    s = _split(spark, data_dir)
    fitted = fit_jointly(s.train, lam)
    out = Workspace.for_session(spark, "tables").run("joint_bias_model")
    write_table(spark.createDataFrame([(fitted.mu, fitted.n_rows)], "mu double, n bigint"), out.path("mean"))
    stored = tuple(write_table(table, out.path(effect.key)) for effect, table in zip(fitted.effects, fitted.tables))
    return M.predict(s.test, replace(fitted, tables=stored), keep=E.SCORING_COLUMNS)


def fill_missing_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows under the plain four-effect model: the raw prediction (null when a key
    was unseen in training) and the prediction with a missing value replaced by 0.0."""
    s = _split(spark, data_dir)
    fitted = M.fit(s.training, M.PLAIN_EFFECTS, (0.0,))
    raw = M.prediction(fitted)
    return M.attach(s.test, fitted).select(
        "user_id", "movie_id", "rating", raw.alias("raw_prediction"), F.coalesce(raw, F.lit(0.0)).alias("prediction")
    )


def rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of the penalty-5 shrunken model over the test rows."""
    scored = predict_ratings(spark, data_dir)
    return scored.agg(
        M.rmse(F.col("rating"), F.col("prediction")).alias("rmse"), F.count(F.lit(1)).alias("n")
    )


def attach_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows with the four plain effects looked up."""
    s = _split(spark, data_dir)
    return E.attach_plain_effects(s.training, s.test)


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test RMSE of the plain movie, +user, +age and +genre models."""
    s = _split(spark, data_dir)
    return E.compare_models(s.training, s.test)


def rmse_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """95% intervals for the test RMSE of each plain model, and for its gain over the one before."""
    s = _split(spark, data_dir)
    fitted = M.fit(s.training, M.PLAIN_EFFECTS, (0.0,))
    models = range(1, len(fitted.effects) + 1)
    predictions = [F.coalesce(M.prediction(fitted, upto=k), F.lit(0.0)).alias(f"p{k}") for k in models]
    scored = M.attach(s.test.select(*E.SCORING_COLUMNS), fitted).select(*E.SCORING_COLUMNS, *predictions)
    methods = F.array(*[F.lit(x) for x in E.MODEL_METHODS])
    found = bootstrap.rmse_intervals(scored, "rating", [f"p{k}" for k in models]).withColumn("method", methods[F.col("model") - 1])
    return found.select("model", "method", "rmse", "rmse_low", "rmse_high", "gain", "gain_low", "gain_high")


def missing_prediction_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows each plain model cannot score."""
    s = _split(spark, data_dir)
    return E.missing_prediction_count(s.training, s.test)


def lambda_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test RMSE of the shrunken model for penalties 0, 0.5, ..., 10."""
    s = _split(spark, data_dir)
    return E.lambda_sweep(s.training, s.test)


def best_lambda(spark: SparkSession, data_dir: str) -> DataFrame:
    """The penalty with the least test RMSE."""
    return E.best_lambda(lambda_sweep(spark, data_dir))


def quantile_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal quantiles of penalty and RMSE from the sweep."""
    return E.quantile_pairs(lambda_sweep(spark, data_dir))


def final_holdout_rmse(spark: SparkSession, data_dir: str, lam: float = 5.0) -> DataFrame:
    """Hold-out RMSE of the shrunken model at penalty ``lam`` fitted on training rows only."""
    s = _split(spark, data_dir)
    return E.holdout_rmse(s.training, s.holdout, lam)


def sum_form_holdout_rmse(spark: SparkSession, data_dir: str, lam: float = 5.0) -> DataFrame:
    """Hold-out RMSE when every shrunken effect is a sum over (n + penalty)."""
    s = _split(spark, data_dir)
    return E.holdout_rmse(s.training, s.holdout, lam, M.SUM_EFFECTS)


def results_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four plain models on test and the final shrunken model on the hold-out."""
    s = _split(spark, data_dir)
    variants = M.variants_for(M.PLAIN_EFFECTS, (0.0,)) + M.variants_for(M.SHRUNKEN_EFFECTS, (5.0,))
    both = M.fit(s.training, M.PLAIN_EFFECTS, variants=variants)
    return E.results_ledger(E.compare_fitted(both.variant(0), s.test), E.score_summary(s.holdout, both.variant(1)))


def holdout_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out rows with a user, movie, age or genre never seen in training."""
    s = _split(spark, data_dir)
    return E.coverage_gaps(s.train, s.holdout)


def rmse_by_user_activity(spark: SparkSession, data_dir: str, lam: float = 5.0) -> DataFrame:
    """Hold-out RMSE of the shrunken model per band of the user's training ratings.

    A user's band is the power of ten at or below their number of training rows
    (1, 10, 100, ...), or 0 for users unseen in training; the bands show how much the
    error depends on how much the model knows about the user.
    """
    s = _split(spark, data_dir)
    fitted = M.fit(s.training, M.SHRUNKEN_EFFECTS, (lam,))
    return E.rmse_by_band(s.holdout, fitted)


def rmse_by_movie_popularity(spark: SparkSession, data_dir: str, lam: float = 5.0) -> DataFrame:
    """Hold-out RMSE of the shrunken model per power-of-ten band of the movie's training
    ratings (0 for movies unseen in training), the movie-side view of the same question."""
    s = _split(spark, data_dir)
    fitted = M.fit(s.training, M.SHRUNKEN_EFFECTS, (lam,))
    return E.rmse_by_band(s.holdout, fitted, effect=0)


def movie_shrinkage(spark: SparkSession, data_dir: str, lam: float = 5.0) -> DataFrame:
    """Per training movie: the plain movie effect, the shrunken one and how far it moved."""
    s = _split(spark, data_dir)
    movie = M.SHRUNKEN_EFFECTS[:1]
    both = M.fit(s.training, movie, variants=M.variants_for(movie, (0.0, lam)))
    return both.table(0).select(
        "movie_id",
        "n",
        F.col("b_i_0").alias("b_plain"),
        F.col("b_i_1").alias("b_shrunk"),
        (F.col("b_i_0") - F.col("b_i_1")).alias("shift"),
    )


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB). Effects are built per penalty in a ``lams`` table so that the
# same text states a single fit and the whole grid.

_SPLIT_CTE = f"""
clean AS ({CLEAN_RATINGS_SQL}),
train AS (SELECT user_id, movie_id, year_diff, genres, rating FROM clean WHERE rate_year <= 2011),
test AS (SELECT user_id, movie_id, year_diff, genres, rating FROM clean WHERE rate_year BETWEEN 2012 AND 2013),
holdout AS (SELECT user_id, movie_id, year_diff, genres, rating FROM clean WHERE rate_year >= 2014),
mu AS (SELECT avg(rating) AS mu, count(*) AS n FROM train)"""


def _agg(form: str, x: str) -> str:
    return f"sum({x}) / (count(*) + l.lam)" if form == "sum" else f"avg({x}) / (count(*) + l.lam)"


def _effects_cte(forms: tuple[str, str, str, str], lams: str) -> str:
    fi, fu, fv, fw = forms
    return f"""{_SPLIT_CTE},
lams AS (SELECT CAST(lam AS DOUBLE) AS lam FROM ({lams}) v(lam)),
e_i AS (SELECT l.lam, t.movie_id, {_agg(fi, 't.rating - mu.mu')} AS b_i, count(*) AS n
        FROM train t CROSS JOIN mu CROSS JOIN lams l GROUP BY l.lam, t.movie_id),
e_u AS (SELECT l.lam, t.user_id, {_agg(fu, 't.rating - mu.mu - i.b_i')} AS b_u, count(*) AS n
        FROM train t CROSS JOIN mu CROSS JOIN lams l
        JOIN e_i i ON i.lam = l.lam AND i.movie_id = t.movie_id
        GROUP BY l.lam, t.user_id),
e_v AS (SELECT l.lam, t.year_diff, {_agg(fv, 't.rating - mu.mu - i.b_i - u.b_u')} AS b_v, count(*) AS n
        FROM train t CROSS JOIN mu CROSS JOIN lams l
        JOIN e_i i ON i.lam = l.lam AND i.movie_id = t.movie_id
        JOIN e_u u ON u.lam = l.lam AND u.user_id = t.user_id
        GROUP BY l.lam, t.year_diff),
e_w AS (SELECT l.lam, t.genres, {_agg(fw, 't.rating - mu.mu - i.b_i - u.b_u - v.b_v')} AS b_w, count(*) AS n
        FROM train t CROSS JOIN mu CROSS JOIN lams l
        JOIN e_i i ON i.lam = l.lam AND i.movie_id = t.movie_id
        JOIN e_u u ON u.lam = l.lam AND u.user_id = t.user_id
        JOIN e_v v ON v.lam = l.lam AND v.year_diff IS NOT DISTINCT FROM t.year_diff
        GROUP BY l.lam, t.genres)"""


def _scored_cte(rows: str) -> str:
    return f"""scored AS (
  SELECT l.lam, r.user_id, r.movie_id, r.year_diff, r.genres, r.rating,
         i.b_i, u.b_u, v.b_v, w.b_w,
         mu.mu + i.b_i + u.b_u + v.b_v + w.b_w AS raw
  FROM {rows} r CROSS JOIN mu CROSS JOIN lams l
  LEFT JOIN e_i i ON i.lam = l.lam AND i.movie_id = r.movie_id
  LEFT JOIN e_u u ON u.lam = l.lam AND u.user_id = r.user_id
  LEFT JOIN e_v v ON v.lam = l.lam AND v.year_diff IS NOT DISTINCT FROM r.year_diff
  LEFT JOIN e_w w ON w.lam = l.lam AND w.genres IS NOT DISTINCT FROM r.genres)"""


_PLAIN = _effects_cte(("sum", "sum", "sum", "sum"), "VALUES (0)")
_SHRUNKEN_5 = _effects_cte(("sum", "sum", "mean", "mean"), "VALUES (5)")
_SUM_5 = _effects_cte(("sum", "sum", "sum", "sum"), "VALUES (5)")
_SHRUNKEN_GRID = _effects_cte(("sum", "sum", "mean", "mean"), "SELECT range / 2.0 FROM range(0, 21)")

MOVIE_EFFECT_SQL = f"WITH {_PLAIN} SELECT movie_id, b_i, n FROM e_i"
USER_EFFECT_SQL = f"WITH {_PLAIN} SELECT user_id, b_u, n FROM e_u"
AGE_EFFECT_SQL = f"WITH {_PLAIN} SELECT year_diff, b_v, n FROM e_v"
GENRE_EFFECT_SQL = f"WITH {_PLAIN} SELECT genres, b_w, n FROM e_w"
MOVIE_EFFECT_REG_SQL = f"WITH {_SHRUNKEN_5} SELECT movie_id, b_i, n FROM e_i"
USER_EFFECT_REG_SQL = f"WITH {_SHRUNKEN_5} SELECT user_id, b_u, n FROM e_u"
AGE_EFFECT_REG_SQL = f"WITH {_SHRUNKEN_5} SELECT year_diff, b_v, n FROM e_v"
GENRE_EFFECT_REG_SQL = f"WITH {_SHRUNKEN_5} SELECT genres, b_w, n FROM e_w"

PREDICT_RATINGS_SQL = f"""WITH {_SHRUNKEN_5}, {_scored_cte('test')}
SELECT user_id, movie_id, year_diff, genres, rating, coalesce(raw, 0.0) AS prediction, raw IS NOT NULL AS scored
FROM scored"""

RMSE_SQL = f"""WITH {_SHRUNKEN_5}, {_scored_cte('test')}
SELECT sqrt(avg(power(rating - coalesce(raw, 0.0), 2))) AS rmse, count(*) AS n FROM scored"""

ATTACH_EFFECTS_SQL = f"""WITH {_PLAIN}, {_scored_cte('test')}
SELECT user_id, movie_id, year_diff, genres, rating, b_i, b_u, b_v, b_w FROM scored"""

_MODEL_PREDICTIONS = """
  SELECT 1 AS model, 'movie' AS method, rating, mu.mu + b_i AS raw FROM scored CROSS JOIN mu
  UNION ALL SELECT 2, 'movie+user', rating, mu.mu + b_i + b_u FROM scored CROSS JOIN mu
  UNION ALL SELECT 3, 'movie+user+age', rating, mu.mu + b_i + b_u + b_v FROM scored CROSS JOIN mu
  UNION ALL SELECT 4, 'movie+user+age+genre', rating, mu.mu + b_i + b_u + b_v + b_w FROM scored CROSS JOIN mu"""

COMPARE_MODELS_SQL = f"""WITH {_PLAIN}, {_scored_cte('test')}, per_model AS ({_MODEL_PREDICTIONS})
SELECT CAST(model AS INTEGER) AS model, method,
       sqrt(avg(power(rating - coalesce(raw, 0.0), 2))) AS rmse,
       CAST(count(*) FILTER (WHERE raw IS NULL) AS BIGINT) AS n_unscored
FROM per_model GROUP BY model, method"""

MISSING_PREDICTION_COUNT_SQL = f"""WITH {_PLAIN}, {_scored_cte('test')}, per_model AS ({_MODEL_PREDICTIONS})
SELECT CAST(model AS INTEGER) AS model,
       CAST(count(*) FILTER (WHERE raw IS NULL) AS BIGINT) AS n_unscored,
       CAST(count(*) AS BIGINT) AS n_rows
FROM per_model GROUP BY model"""

LAMBDA_SWEEP_SQL = f"""WITH {_SHRUNKEN_GRID}, {_scored_cte('test')}
SELECT lam, sqrt(avg(power(rating - coalesce(raw, 0.0), 2))) AS rmse FROM scored GROUP BY lam"""

BEST_LAMBDA_SQL = f"""WITH sweep AS ({LAMBDA_SWEEP_SQL})
SELECT lam, rmse FROM sweep ORDER BY rmse, lam LIMIT 1"""

QUANTILE_PAIRS_SQL = f"""WITH sweep AS ({LAMBDA_SWEEP_SQL}),
xs AS (SELECT CAST(row_number() OVER (ORDER BY lam) AS INTEGER) AS i, lam AS lam_q FROM sweep),
ys AS (SELECT CAST(row_number() OVER (ORDER BY rmse) AS INTEGER) AS i, rmse AS rmse_q FROM sweep)
SELECT xs.i, lam_q, rmse_q FROM xs JOIN ys ON xs.i = ys.i"""

FINAL_HOLDOUT_RMSE_SQL = f"""WITH {_SHRUNKEN_5}, {_scored_cte('holdout')}
SELECT sqrt(avg(power(rating - coalesce(raw, 0.0), 2))) AS rmse, count(*) AS n_rows,
       count(*) FILTER (WHERE raw IS NULL) AS n_unscored FROM scored"""

SUM_FORM_HOLDOUT_RMSE_SQL = f"""WITH {_SUM_5}, {_scored_cte('holdout')}
SELECT sqrt(avg(power(rating - coalesce(raw, 0.0), 2))) AS rmse, count(*) AS n_rows,
       count(*) FILTER (WHERE raw IS NULL) AS n_unscored FROM scored"""

RESULTS_LEDGER_SQL = f"""WITH cmp AS ({COMPARE_MODELS_SQL}), fin AS ({FINAL_HOLDOUT_RMSE_SQL})
SELECT model AS position, 'test' AS "set", method, rmse FROM cmp
UNION ALL
SELECT 5, 'holdout', 'movie+user+age+genre, shrunken, lam 5', rmse FROM fin"""

HOLDOUT_COVERAGE_GAPS_SQL = f"""WITH {_SPLIT_CTE},
flags AS (
  SELECT h.user_id NOT IN (SELECT user_id FROM train) AS new_user,
         h.movie_id NOT IN (SELECT movie_id FROM train) AS new_movie,
         NOT EXISTS (SELECT 1 FROM train t WHERE t.year_diff IS NOT DISTINCT FROM h.year_diff) AS new_age,
         NOT EXISTS (SELECT 1 FROM train t WHERE t.genres IS NOT DISTINCT FROM h.genres) AS new_genre
  FROM holdout h)
SELECT count(*) AS n_rows,
       count(*) FILTER (WHERE new_user) AS new_user,
       count(*) FILTER (WHERE new_movie) AS new_movie,
       count(*) FILTER (WHERE new_age) AS new_age,
       count(*) FILTER (WHERE new_genre) AS new_genre,
       count(*) FILTER (WHERE new_user OR new_movie OR new_age OR new_genre) AS any_new
FROM flags"""

RMSE_BY_USER_ACTIVITY_SQL = f"""WITH {_SHRUNKEN_5}, {_scored_cte('holdout')},
per_user AS (SELECT user_id, count(*) AS n FROM train GROUP BY user_id),
banded AS (
  SELECT s.rating, s.raw,
         CASE WHEN p.n IS NULL THEN 0 ELSE CAST(power(10, floor(log10(p.n) + 1e-9)) AS BIGINT) END AS band_low
  FROM scored s LEFT JOIN per_user p ON p.user_id = s.user_id)
SELECT band_low, count(*) AS n_rows, count(*) FILTER (WHERE raw IS NULL) AS n_unscored,
       sqrt(avg(power(rating - coalesce(raw, 0.0), 2))) AS rmse
FROM banded GROUP BY band_low"""

MOVIE_SHRINKAGE_SQL = f"""WITH {_SPLIT_CTE}
SELECT movie_id, count(*) AS n, sum(rating - mu.mu) / count(*) AS b_plain,
       sum(rating - mu.mu) / (count(*) + 5.0) AS b_shrunk,
       sum(rating - mu.mu) / count(*) - sum(rating - mu.mu) / (count(*) + 5.0) AS shift
FROM train CROSS JOIN mu GROUP BY movie_id"""

FILL_MISSING_PREDICTION_SQL = f"""WITH {_PLAIN}, {_scored_cte('test')}
SELECT user_id, movie_id, rating, raw AS raw_prediction, coalesce(raw, 0.0) AS prediction FROM scored"""

RMSE_BY_MOVIE_POPULARITY_SQL = f"""WITH {_SHRUNKEN_5}, {_scored_cte('holdout')},
per_movie AS (SELECT movie_id, count(*) AS n FROM train GROUP BY movie_id),
banded AS (
  SELECT s.rating, s.raw,
         CASE WHEN p.n IS NULL THEN 0 ELSE CAST(power(10, floor(log10(p.n) + 1e-9)) AS BIGINT) END AS band_low
  FROM scored s LEFT JOIN per_movie p ON p.movie_id = s.movie_id)
SELECT band_low, count(*) AS n_rows, count(*) FILTER (WHERE raw IS NULL) AS n_unscored,
       sqrt(avg(power(rating - coalesce(raw, 0.0), 2))) AS rmse
FROM banded GROUP BY band_low"""
