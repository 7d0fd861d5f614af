"""Model evaluation: model comparison, penalty sweep, hold-out scoring and the ledger.

Scoring sets are scanned once per question: every model or penalty of a comparison is
one more column in the same aggregate, and the per-model rows come from ``stack``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratecast.operators import model as M
from ratecast.operators.joins import key_set, lookup
from ratecast.workspace import materialize

MODEL_METHODS = ("movie", "movie+user", "movie+user+age", "movie+user+age+genre")
FINAL_METHOD = "movie+user+age+genre, shrunken, lam 5"

SCORING_COLUMNS = ["user_id", "movie_id", "year_diff", "genres", "rating"]


def _stack(df: DataFrame, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Turn one wide row into len(rows) rows with SQL ``stack``; schema is 'name type, ...'."""
    parts = []
    for r in rows:
        parts.extend(r)
    fields = [f.strip().split()[0] for f in schema.split(",")]
    return df.selectExpr(f"stack({len(rows)}, {', '.join(parts)}) AS ({', '.join(fields)})")


def compare_models(train: DataFrame | M.Training, test: DataFrame) -> DataFrame:
    """Test RMSE and unscored rows of the plain models using the first 1..4 effects."""
    return compare_fitted(M.fit(train, M.PLAIN_EFFECTS, (0.0,)), test)


def compare_fitted(fitted: M.FittedModel, test: DataFrame) -> DataFrame:
    """Test RMSE and unscored rows of the models using the first 1..K fitted effects."""
    scored = M.attach(test.select(*SCORING_COLUMNS), fitted)
    aggs = []
    for k in range(1, len(fitted.effects) + 1):
        raw = M.prediction(fitted, upto=k)
        aggs.append(M.rmse(F.col("rating"), F.coalesce(raw, F.lit(0.0))).alias(f"rmse_{k}"))
        aggs.append(F.count_if(raw.isNull()).alias(f"unscored_{k}"))
    wide = scored.agg(*aggs)
    rows = [
        (str(k), f"'{MODEL_METHODS[k - 1]}'", f"rmse_{k}", f"unscored_{k}")
        for k in range(1, len(fitted.effects) + 1)
    ]
    out = _stack(wide, rows, "model int, method string, rmse double, n_unscored bigint")
    return out.select(
        F.col("model").cast("int"), "method", F.col("rmse").cast("double"), F.col("n_unscored").cast("long")
    )


def missing_prediction_count(train: DataFrame | M.Training, test: DataFrame) -> DataFrame:
    """Per plain model 1..4: test rows it cannot score, and all test rows."""
    fitted = M.fit(train, M.PLAIN_EFFECTS, (0.0,))
    scored = M.attach(test.select(*SCORING_COLUMNS), fitted)
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for k in range(1, len(fitted.effects) + 1):
        aggs.append(F.count_if(M.prediction(fitted, upto=k).isNull()).alias(f"unscored_{k}"))
    wide = scored.agg(*aggs)
    rows = [(str(k), f"unscored_{k}", "n_rows") for k in range(1, len(fitted.effects) + 1)]
    out = _stack(wide, rows, "model int, n_unscored bigint, n_rows bigint")
    return out.select(F.col("model").cast("int"), F.col("n_unscored").cast("long"), F.col("n_rows").cast("long"))


def attach_plain_effects(train: DataFrame | M.Training, test: DataFrame) -> DataFrame:
    """Test rows with the four plain effects looked up; unseen keys give nulls."""
    fitted = M.fit(train, M.PLAIN_EFFECTS, (0.0,))
    return M.attach(test.select(*SCORING_COLUMNS), fitted).select(
        *SCORING_COLUMNS, "b_i", "b_u", "b_v", "b_w"
    )


def lambda_sweep(
    train: DataFrame | M.Training,
    test: DataFrame,
    lams: Sequence[float] = M.PENALTY_GRID,
    effects: Sequence[M.Effect] = M.SHRUNKEN_EFFECTS,
) -> DataFrame:
    """Test RMSE of the shrunken model refitted at every penalty of the grid."""
    return sweep_fitted(M.fit(train, effects, tuple(float(x) for x in lams)), test)


# Variants scored per pass: each carries four effect columns, and whole-stage codegen
# stops above spark.sql.codegen.maxFields (100 by default), so longer grids are chunked.
VARIANTS_PER_PASS = 22


def sweep_fitted(fitted: M.FittedModel, test: DataFrame) -> DataFrame:
    """Test RMSE of a grid-fitted model at every penalty of its grid."""
    lams = fitted.lams
    out = None
    for start in range(0, len(lams), VARIANTS_PER_PASS):
        js = list(range(start, min(start + VARIANTS_PER_PASS, len(lams))))
        part = fitted.subset(js)
        scored = M.attach(test.select(*SCORING_COLUMNS), part)
        aggs = [
            M.rmse(F.col("rating"), F.coalesce(M.prediction(part, j=None if len(js) == 1 else i), F.lit(0.0))).alias(
                f"rmse_{i}"
            )
            for i in range(len(js))
        ]
        wide = scored.agg(*aggs)
        rows = [(f"CAST({lams[j]!r} AS DOUBLE)", f"rmse_{i}") for i, j in enumerate(js)]
        chunk = _stack(wide, rows, "lam double, rmse double")
        out = chunk if out is None else out.unionByName(chunk)
    return out


def best_lambda(sweep: DataFrame) -> DataFrame:
    """The penalty with the least RMSE; the smallest penalty wins a tie."""
    return sweep.orderBy(F.col("rmse").asc(), F.col("lam").asc()).limit(1).select("lam", "rmse")


def mark_best(sweep: DataFrame) -> DataFrame:
    """The sweep with ``is_best`` true on exactly the row ``best_lambda`` picks."""
    best = best_lambda(sweep).select(F.col("lam").alias("__best"))
    return lookup(sweep, best.withColumn("__hit", F.lit(True)).withColumnRenamed("__best", "lam"), "lam", "left").select(
        "lam", "rmse", F.coalesce(F.col("__hit"), F.lit(False)).alias("is_best")
    )


def quantile_pairs(grid: DataFrame, x: str = "lam", y: str = "rmse") -> DataFrame:
    """Pair the i-th smallest ``x`` with the i-th smallest ``y`` of a small grid table.

    Meant for result grids (one row per penalty); both columns are ranked on their own. The
    grid is worked out once and stored, as each column reads it.
    """
    grid = materialize(grid)
    wx = Window.orderBy(F.col(x).asc())
    wy = Window.orderBy(F.col(y).asc())
    xs = grid.select(F.row_number().over(wx).cast("int").alias("i"), F.col(x).alias(f"{x}_q"))
    ys = grid.select(F.row_number().over(wy).cast("int").alias("i"), F.col(y).alias(f"{y}_q"))
    return xs.join(ys, "i").select("i", f"{x}_q", f"{y}_q")


def holdout_rmse(
    train: DataFrame | M.Training,
    holdout: DataFrame,
    lam: float = 5.0,
    effects: Sequence[M.Effect] = M.SHRUNKEN_EFFECTS,
) -> DataFrame:
    """One row: RMSE, rows and unscored rows of ``holdout`` under the model fitted on ``train``."""
    fitted = M.fit(train, effects, (float(lam),))
    return score_summary(holdout, fitted)


def score_summary(rows: DataFrame, fitted: M.FittedModel) -> DataFrame:
    scored = M.attach(rows.select(*SCORING_COLUMNS), fitted)
    raw = M.prediction(fitted)
    return scored.agg(
        M.rmse(F.col("rating"), F.coalesce(raw, F.lit(0.0))).alias("rmse"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(raw.isNull()).alias("n_unscored"),
    )


def results_ledger(comparison: DataFrame, final: DataFrame, with_unscored: bool = False) -> DataFrame:
    """Five labelled rows: the four plain models on test, then the final model on hold-out."""
    first = comparison.select(
        F.col("model").cast("int").alias("position"),
        F.lit("test").alias("set"),
        "method",
        "rmse",
        "n_unscored",
    )
    last = final.select(
        F.lit(len(MODEL_METHODS) + 1).cast("int").alias("position"),
        F.lit("holdout").alias("set"),
        F.lit(FINAL_METHOD).alias("method"),
        "rmse",
        "n_unscored",
    )
    out = first.unionByName(last)
    cols = ["position", "set", "method", "rmse"] + (["n_unscored"] if with_unscored else [])
    return out.select(*cols)


def coverage_gaps(train: DataFrame, rows: DataFrame) -> DataFrame:
    """One row over ``rows``: how many have a user, movie, age or genre unseen in ``train``."""
    out = rows.select(*SCORING_COLUMNS)
    flags = []
    for key, name in (("user_id", "new_user"), ("movie_id", "new_movie"), ("year_diff", "new_age"), ("genres", "new_genre")):
        seen = materialize(key_set(train, key).withColumnRenamed("n", f"__n_{name}"))
        out = lookup(out, seen, key, "left", weight=f"__n_{name}")
        flags.append((name, F.col(f"__n_{name}").isNull()))
    any_new = None
    for _, f in flags:
        any_new = f if any_new is None else any_new | f
    return out.agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(f).alias(name) for name, f in flags],
        F.count_if(any_new).alias("any_new"),
    )


def rmse_by_band(rows: DataFrame, fitted: M.FittedModel, effect: int = 1) -> DataFrame:
    """RMSE, rows and unscored rows per power-of-ten band of a key's training rows.

    ``effect`` picks the key (0 movie, 1 user): its effect table already holds every
    key's training count, so banding costs one more lookup on a table the scoring joins
    anyway; keys absent from it are band 0.
    """
    e = fitted.effects[effect]
    counts = fitted.tables[effect].select(e.key, F.col("n").alias("__key_n"))
    scored = M.attach(rows.select(*SCORING_COLUMNS), fitted)
    scored = lookup(
        scored, counts, e.key, "left", null_safe=e.nullable, weight="__key_n", table_rows=fitted.rows_of(effect)
    )
    raw = M.prediction(fitted)
    band = F.when(F.col("__key_n").isNull(), F.lit(0)).otherwise(
        F.pow(F.lit(10.0), F.floor(F.log10(F.col("__key_n")) + F.lit(1e-9))).cast("long")
    )
    return scored.groupBy(band.alias("band_low")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(raw.isNull()).alias("n_unscored"),
        M.rmse(F.col("rating"), F.coalesce(raw, F.lit(0.0))).alias("rmse"),
    )
