"""Accounts that don't rate like a person, to be looked at before a model is fitted.

The three signs (ratings per hour, the favourite number of stars, repeated movies) are
counts per user and something else. They come from one pass with grouping sets, summed
before any shuffle, so an account with a third of all ratings needs no task of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecast.operators.timeline import rating_events

#: Ratings in one clock hour from which on an account is too fast: one every 12 seconds.
PER_HOUR = 300
#: Share of an account's ratings with the same stars from which on it is too uniform.
SAME_STARS = 0.9
#: Share of an account's ratings that repeat a movie from which on it is too repetitive.
REPEATS = 0.5
#: Ratings below which a share says nothing.
FEWEST = 50


def suspicious_raters(
    ratings: DataFrame, per_hour: int = PER_HOUR, same_stars: float = SAME_STARS, repeats: float = REPEATS, fewest: int = FEWEST
) -> DataFrame:
    """Accounts with at least one sign, and the figures behind it.

    Columns: user_id, n_ratings, n_movies, most_per_hour, top_share, repeat_share, and the
    flags too_fast, too_uniform and too_repetitive. Exact repeats of a rating are deliveries
    and count once; invalid ratings and those without a real time don't count.
    """
    events = rating_events(ratings).select("user_id", "movie_id", "rating", F.floor(F.col("rated_at") / 3600).alias("hour"))
    user = F.col("user_id")
    kinds = [F.col("hour"), F.col("rating"), F.col("movie_id")]
    counts = events.groupingSets([[user, kind] for kind in kinds], user, *kinds).agg(F.count(F.lit(1)).alias("n"))

    def of(kind: str) -> Column:
        return F.when(F.col(kind).isNotNull(), F.col("n"))

    found = counts.groupBy("user_id").agg(
        F.sum(of("movie_id")).alias("n_ratings"),
        F.count("movie_id").alias("n_movies"),
        F.max(of("hour")).alias("most_per_hour"),
        F.max(of("rating")).alias("top"),
    )
    enough = F.col("n_ratings") >= fewest
    judged = found.select(
        "user_id", "n_ratings", "n_movies", "most_per_hour",
        (F.col("top") / F.col("n_ratings")).alias("top_share"),
        (1 - F.col("n_movies") / F.col("n_ratings")).alias("repeat_share"),
    )
    return judged.select(
        "*",
        (F.col("most_per_hour") >= per_hour).alias("too_fast"),
        (enough & (F.col("top_share") >= same_stars)).alias("too_uniform"),
        (enough & (F.col("repeat_share") >= repeats)).alias("too_repetitive"),
    ).where("too_fast or too_uniform or too_repetitive")
