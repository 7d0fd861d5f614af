"""Error of a fitted model on ratings as they arrive, summed per month of the rating.

Each micro-batch is scored with the stored effects and reduced to one row per month, which
is added to the month's sums as they were after the batch before it. A batch that is run
again after a stop starts from the same sums, so it can't count twice, and a late rating
simply updates its old month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecast.functions.columns import utc_day, utc_year
from ratecast.operators import model as M
from ratecast.operators import prepare
from ratecast.operators.joins import lookup
from ratecast.streaming.changelog import KeyedChangeLog
from ratecast.streaming.ratings import run_available
from ratecast.workspace import Workspace, folder_names

SUMS = ["n_rows", "n_unscored", "error", "squares"]
SCHEMA = "month date, n_rows bigint, n_unscored bigint, error double, squares double"


def monthly_errors(rows: DataFrame, fitted: M.FittedModel, movies: DataFrame, first_year: int) -> DataFrame:
    """Per month of ``rated_at``: valid ratings from ``first_year`` on, and sums of their errors."""
    recent = prepare.valid_ratings(rows).where(utc_year("rated_at") >= first_year)
    known = prepare.add_year_features(lookup(recent, movies, "movie_id", null_safe=False))
    error = F.col("rating") - M.prediction(fitted)
    scored = M.attach(known.select("rated_at", "rating", *[e.key for e in fitted.effects]), fitted).select(
        F.trunc(utc_day("rated_at"), "month").alias("month"), error.alias("error")
    )
    return scored.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("error").isNull()).alias("n_unscored"),
        F.coalesce(F.sum("error"), F.lit(0.0)).alias("error"),
        F.coalesce(F.sum(F.col("error") * F.col("error")), F.lit(0.0)).alias("squares"),
    )


def model_drift(stream: DataFrame, fitted: M.FittedModel, movies: DataFrame, first_year: int, ws: Workspace) -> DataFrame:
    """(month, n_rows, n_unscored, mean_error, rmse) over all ratings the stream has brought so far.

    ``movies`` is the movie table of ``prepare.movie_dimension``. n_unscored counts ratings
    with an effect the model lacks; the errors leave them out and are null without others.
    """
    spark = stream.sparkSession
    log = KeyedChangeLog(spark, ws.path("table"), ("month",))

    def add(batch: DataFrame, batch_id: int) -> None:
        found = monthly_errors(batch, fitted, movies, first_year)
        if batch_id > 0 and folder_names(spark, log.log_path):
            before = log.as_of(["month", *SUMS], batch_id - 1).join(found.select("month"), "month", "left_semi")
            found = found.unionByName(before).groupBy("month").agg(*[F.sum(x).alias(x) for x in SUMS])
        log.append(found, batch_id)

    run_available(stream.writeStream.foreachBatch(add).option("checkpointLocation", ws.path("checkpoint")))
    sums = log.current(["month", *SUMS]) if folder_names(spark, log.log_path) else spark.createDataFrame([], SCHEMA)
    scored = F.nullif(F.col("n_rows") - F.col("n_unscored"), F.lit(0))
    return sums.select(
        "month", "n_rows", "n_unscored", (F.col("error") / scored).alias("mean_error"), F.sqrt(F.col("squares") / scored).alias("rmse")
    )
