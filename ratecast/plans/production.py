"""The published model: fit on all cleaned ratings, store versions, score and refit.

A model version is one Parquet table in long form (effect, key, value, n) with one
'mu' row, written in a single Spark job to its own ``version=<id>`` folder, so a
version is either complete or absent and readers never mix two versions. Versions are
never overwritten: a refit writes a new one beside the old ones.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecast.operators import model as M
from ratecast.operators import prepare
from ratecast.operators.joins import lookup
from ratecast.plans.preparation import CLEAN_RATINGS_SQL
from ratecast.sources import store as S
from ratecast.sources.tables import Tables, table_path
from ratecast.workspace import Workspace, content_id, folder_names, new_run_id, partition_values, source_id

KINDS = ("movie", "user", "age", "genre")
KEY_TYPES = {"movie": "bigint", "user": "bigint", "age": "int", "genre": "string"}
LONG_SCHEMA = "effect string, key string, value double, n bigint, version string"


@dataclass(frozen=True)
class ModelRegistry:
    spark: SparkSession
    root: str

    @classmethod
    def for_tables(cls, spark: SparkSession, data_dir: str) -> "ModelRegistry":
        """The models fitted on one folder of tables, in this session or before."""
        return cls(spark, Workspace.for_session(spark, f"models/rating_bias/source-{source_id(data_dir)}").root)

    def publish(self, fitted: M.FittedModel, fitted_on: str = "ratings") -> str:
        """Write a single-penalty model as a new version and return the version id.

        The id begins with the time and ends with ``fitted_on``, which names the rows and
        parameters of the fit.
        """
        version = f"{time.strftime('%Y%m%d%H%M%S', time.gmtime())}-{new_run_id()}-{fitted_on}"
        M.long_form(fitted, KINDS).write.parquet(f"{self.root}/version={version}")
        return version

    def versions(self, fitted_on: str = "") -> list[str]:
        """All complete versions, oldest first, or those whose id ends with ``fitted_on``."""
        found = partition_values(self.spark, self.root, "version")
        written = [x for x in found if "_SUCCESS" in (folder_names(self.spark, f"{self.root}/version={x}") or [])]
        return [x for x in written if x.endswith(fitted_on)]

    def read(self, version: str | None = None) -> DataFrame:
        """One version in long form (the latest when none is named)."""
        if version is None:
            known = self.versions()
            if not known:
                raise LookupError(f"no model published under {self.root}")
            version = known[-1]
        return self.spark.read.schema(LONG_SCHEMA).parquet(f"{self.root}/version={version}").drop("version")

    def load(self, version: str | None = None) -> M.FittedModel:
        """A stored version as a fitted model ready for scoring."""
        long = self.read(version)
        mu_row = long.where(F.col("effect") == "mu").first()
        tables = []
        for kind, e in zip(KINDS, M.SHRUNKEN_EFFECTS):
            tables.append(
                long.where(F.col("effect") == kind).select(
                    F.col("key").cast(KEY_TYPES[kind]).alias(e.key), F.col("value").alias(e.name), "n"
                )
            )
        stored = M.Variant(tuple(e.form for e in M.SHRUNKEN_EFFECTS), float("nan"))
        return M.FittedModel(mu_row["value"], mu_row["n"], M.SHRUNKEN_EFFECTS, (stored,), tuple(tables))


def fit_production(rows: M.Training, lam: float = 5.0) -> M.FittedModel:
    """The shrunken model (sum, sum, mean, mean forms) fitted on every valid rating."""
    return M.fit(rows, M.SHRUNKEN_EFFECTS, (lam,))


def _fitted_on(spark: SparkSession, data_dir: str, lam: float) -> str:
    """Names the penalty and the files that a model is fitted on, as they are now."""
    files = content_id(spark, *[table_path(data_dir, name) for name in ("ratings", "movies", "year_fixes")])
    return f"ratings-{lam:g}-{files}"


def _publish(spark: SparkSession, data_dir: str, lam: float) -> str:
    t, fitted_on = Tables(spark, data_dir), _fitted_on(spark, data_dir, lam)
    fitted = fit_production(prepare.training_rows(t.ratings, prepare.movie_dimension(t.movies, t.year_fixes)), lam)
    return ModelRegistry.for_tables(spark, data_dir).publish(fitted, fitted_on)


def published_model(spark: SparkSession, data_dir: str, lam: float = 5.0) -> M.FittedModel:
    """The model last published for the ratings as they are now; fitted first if there is none.

    Models refitted with exports are left aside. A table that was added to or rewritten since
    the last fit needs a new model.
    """
    registry = ModelRegistry.for_tables(spark, data_dir)
    published = registry.versions(f"-{_fitted_on(spark, data_dir, lam)}")
    return registry.load(published[-1] if published else _publish(spark, data_dir, lam))


def fit_production_model(spark: SparkSession, data_dir: str, lam: float = 5.0) -> DataFrame:
    """Fit on all cleaned ratings, publish a version and return it in long form."""
    return ModelRegistry.for_tables(spark, data_dir).read(_publish(spark, data_dir, lam))


def clean_with_catalog(rows: DataFrame, catalog: DataFrame, year_fixes: DataFrame) -> DataFrame:
    """``prepare.clean_ratings`` using a merged catalogue; extra row columns are kept."""
    extra = [c for c in rows.columns if c not in ("user_id", "movie_id", "rating", "rated_at")]
    dim = prepare.movie_dimension(catalog.select("movie_id", "title", "genres"), year_fixes).drop("raw_title")
    joined = lookup(prepare.valid_ratings(rows), dim, "movie_id", "left")
    return prepare.add_year_features(joined).select(*prepare.CLEAN_COLUMNS, *extra)


def score_new_ratings(spark: SparkSession, data_dir: str, lam: float = 5.0) -> DataFrame:
    """Score the ratings loaded from exports with the model last published for the tables.

    Models refitted with exports are left aside, as they have seen these ratings.
    """
    t = Tables(spark, data_dir)
    fitted = published_model(spark, data_dir, lam)
    store = S.ArchiveStore.for_session(spark)
    catalog = S.upsert_catalog(t.movies, store, t.rating_archives)
    rows = clean_with_catalog(S.ingest_ratings(store, t.rating_archives), catalog, t.year_fixes)
    scored = M.predict(rows, fitted, keep=["archive_id", "line_no", "rating"])
    return scored.withColumn("error", F.col("rating") - F.col("prediction"))


def refit_model_with_archives(spark: SparkSession, data_dir: str, lam: float = 5.0) -> DataFrame:
    """Refit on the table's ratings plus loaded export ratings with the merged catalogue,
    publish it as a new version beside the old ones and return it in long form."""
    t = Tables(spark, data_dir)
    store = S.ArchiveStore.for_session(spark)
    merged = S.merge_ratings(t.ratings, store, t.rating_archives)
    catalog = S.upsert_catalog(t.movies, store, t.rating_archives)
    rows = prepare.training_rows(merged, prepare.movie_dimension(catalog.select("movie_id", "title", "genres"), t.year_fixes))
    registry = ModelRegistry.for_tables(spark, data_dir)
    version = registry.publish(fit_production(rows, lam), f"exports-{lam:g}")
    return registry.read(version)


def model_version_diff(spark: SparkSession, data_dir: str, lam: float = 5.0) -> DataFrame:
    """What a refit with the loaded exports changes in each effect of the published model.

    For review before the refit goes live. Both versions are in the registry afterwards.
    """
    before = M.long_form(published_model(spark, data_dir, lam), KINDS)
    return M.effect_changes(before, refit_model_with_archives(spark, data_dir, lam))


# Reference SQL (DuckDB) for the published model fitted on every cleaned row at penalty 5.
FIT_PRODUCTION_MODEL_SQL = f"""WITH clean AS ({CLEAN_RATINGS_SQL}),
mu AS (SELECT avg(rating) AS mu, count(*) AS n FROM clean),
e_i AS (SELECT c.movie_id, sum(c.rating - mu.mu) / (count(*) + 5.0) AS b_i, count(*) AS n
        FROM clean c CROSS JOIN mu GROUP BY c.movie_id),
e_u AS (SELECT c.user_id, sum(c.rating - mu.mu - i.b_i) / (count(*) + 5.0) AS b_u, count(*) AS n
        FROM clean c CROSS JOIN mu JOIN e_i i ON i.movie_id = c.movie_id GROUP BY c.user_id),
e_v AS (SELECT c.year_diff, avg(c.rating - mu.mu - i.b_i - u.b_u) / (count(*) + 5.0) AS b_v, count(*) AS n
        FROM clean c CROSS JOIN mu JOIN e_i i ON i.movie_id = c.movie_id JOIN e_u u ON u.user_id = c.user_id
        GROUP BY c.year_diff),
e_w AS (SELECT c.genres, avg(c.rating - mu.mu - i.b_i - u.b_u - v.b_v) / (count(*) + 5.0) AS b_w, count(*) AS n
        FROM clean c CROSS JOIN mu JOIN e_i i ON i.movie_id = c.movie_id JOIN e_u u ON u.user_id = c.user_id
        JOIN e_v v ON v.year_diff IS NOT DISTINCT FROM c.year_diff GROUP BY c.genres)
SELECT 'mu' AS effect, CAST(NULL AS VARCHAR) AS key, mu AS value, n FROM mu
UNION ALL SELECT 'movie', CAST(movie_id AS VARCHAR), b_i, n FROM e_i
UNION ALL SELECT 'user', CAST(user_id AS VARCHAR), b_u, n FROM e_u
UNION ALL SELECT 'age', CAST(year_diff AS VARCHAR), b_v, n FROM e_v
UNION ALL SELECT 'genre', genres, b_w, n FROM e_w"""
