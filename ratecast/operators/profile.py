"""Profiles of the cleaned ratings: counts, distributions, summaries and correlations.

Every profile is a grouped aggregate with one key, so Spark runs it as a partial
aggregate before the shuffle and a final one after it; hot users and movies are
collapsed on the map side. Exact quartiles use the refinement in ``quantiles``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecast.operators.quantiles import exact_quantiles, six_numbers
from ratecast.workspace import known_rows, materialize, observed

USER_CAP = 141
MOVIE_CAP = 565


def table_shape(df: DataFrame) -> DataFrame:
    """One row: the number of rows and of columns."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows", F.lit(len(df.columns)).cast("int").alias("n_columns")
    )


def distinct_counts(df: DataFrame, user: str = "user_id", movie: str = "movie_id") -> DataFrame:
    """Exact numbers of distinct users and movies; a null would count as one value."""
    return df.agg(
        F.count_distinct(F.struct(user)).alias("n_users"),
        F.count_distinct(F.struct(movie)).alias("n_movies"),
    )


def global_mean(df: DataFrame, rating: str = "rating") -> DataFrame:
    return df.agg(F.avg(rating).alias("mu"))


def rating_distribution(df: DataFrame, rating: str = "rating") -> DataFrame:
    """Rows per rating value present."""
    return df.groupBy(rating).agg(F.count(F.lit(1)).alias("n"))


def counts_per(df: DataFrame, key: str) -> DataFrame:
    """Rows per key value."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))


def activity_summary(counts: DataFrame, key: str) -> DataFrame:
    """Six-number summary of the key column and of the count column of ``counts``."""
    spark = counts.sparkSession
    rows = []
    for field in (key, "n"):
        s = six_numbers(counts, field)
        rows.append((field, s["min_value"], s["q1"], s["median"], s["mean"], s["q3"], s["max_value"]))
    return spark.createDataFrame(
        rows,
        "field string, min_value double, q1 double, median double, mean double, q3 double, max_value double",
    )


def count_distribution(counts: DataFrame, cap: int | None, label: str) -> DataFrame:
    """Keys per count value, flagged when the count is within the cap (inclusive)."""
    cap_value = third_quartile(counts) if cap is None else cap
    return (
        counts.groupBy("n")
        .agg(F.count(F.lit(1)).alias(label))
        .withColumn("within_cap", F.col("n") <= F.lit(cap_value))
    )


def third_quartile(counts: DataFrame) -> float:
    return exact_quantiles(counts, "n", (0.75,))[0]


def filter_by_count(df: DataFrame, user_cap: float | None = USER_CAP, movie_cap: float | None = MOVIE_CAP) -> DataFrame:
    """Users and movies with at most ``cap`` rows; a null cap means the third quartile."""
    users = counts_per(df, "user_id")
    movies = counts_per(df, "movie_id")
    ucap = third_quartile(users) if user_cap is None else user_cap
    mcap = third_quartile(movies) if movie_cap is None else movie_cap
    u = users.where(F.col("n") <= F.lit(ucap)).select(F.lit("user").alias("kind"), F.col("user_id").alias("id"), "n")
    m = movies.where(F.col("n") <= F.lit(mcap)).select(F.lit("movie").alias("kind"), F.col("movie_id").alias("id"), "n")
    return u.unionByName(m)


def user_dispersion(df: DataFrame, cap: int = USER_CAP) -> DataFrame:
    """Per user with at most ``cap`` rows: the count and the sample standard deviation.

    One aggregate computes both, so the count and the deviation come from one shuffle. Equal
    ratings deviate by exactly 0, which partial variances alone would miss by rounding.
    """
    per = df.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp(F.col("rating").cast("double")).alias("rating_sd"),
        (F.min("rating") == F.max("rating")).alias("constant"),
    )
    deviation = F.when(F.col("constant"), F.lit(0.0)).otherwise(F.col("rating_sd"))
    return per.where(F.col("n") <= F.lit(cap)).select(
        "user_id", "n", F.when(F.col("n") > 1, deviation).alias("rating_sd")
    )


def movie_age_correlation(df: DataFrame, x: str = "year_diff", y: str = "rating") -> DataFrame:
    """Per movie: rows and Pearson correlation of ``x`` and ``y``.

    Null (never an error or NaN) when any ``x`` is null, when there are fewer than two
    rows, or when either column is constant: least and greatest value tell, as merged
    variances of a constant column can be off zero by rounding.
    """
    xd = F.col(x).cast("double")
    yd = F.col(y).cast("double")
    per = df.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(xd).alias("__nx"),
        F.count(yd).alias("__ny"),
        F.covar_samp(xd, yd).alias("__cov"),
        F.var_samp(xd).alias("__vx"),
        F.var_samp(yd).alias("__vy"),
        ((F.min(xd) < F.max(xd)) & (F.min(yd) < F.max(yd))).alias("__varies"),
    )
    ok = (
        (F.col("__nx") == F.col("n"))
        & (F.col("__ny") == F.col("n"))
        & (F.col("n") >= 2)
        & F.col("__varies")
    )
    return per.select(
        "movie_id", "n", F.when(ok, F.col("__cov") / F.sqrt(F.col("__vx") * F.col("__vy"))).alias("correlation")
    )


def equal_width_histogram(values: DataFrame, column: str, bins: int = 250) -> DataFrame:
    """Equal-width histogram of a column with bins centred on multiples of the width.

    Width w = (hi - lo) / (bins - 1), or 0.1 when hi = lo. Bin b covers
    ((b - 0.5)w, (b + 0.5)w]; values within 1e-8 w of an edge count as on it, and the
    least value goes to its nearest centre (the higher one on a tie). Every bin from
    the least value's to the greatest value's is listed, empty ones included.
    """
    v = values.select(F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull())
    lo, hi = v.agg(F.min("v"), F.max("v")).first()
    spark = values.sparkSession
    if lo is None:
        return spark.createDataFrame([], "bin_center double, n bigint")
    width = (hi - lo) / (bins - 1) if hi > lo else 0.1
    first_bin = F.floor(F.lit(lo) / F.lit(width) + F.lit(0.5 + 1e-8))
    bin_expr = F.greatest(F.ceil(F.col("v") / F.lit(width) - F.lit(0.5 + 1e-8)), first_bin)
    counts = v.groupBy(bin_expr.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    edges = counts.agg(F.min("bin").alias("b0"), F.max("bin").alias("b1"))
    all_bins = edges.select(F.explode(F.sequence("b0", "b1")).alias("bin"))
    return (
        all_bins.join(counts, "bin", "left")
        .select((F.col("bin") * F.lit(width)).alias("bin_center"), F.coalesce("n", F.lit(0)).cast("long").alias("n"))
    )


def profile_summary(clean: DataFrame) -> DataFrame:
    """One summary row of the cleaned ratings (see ``profile_ratings``).

    The per-user and per-movie count tables are written once; their row counts are the
    distinct users and movies and their largest counts are observed while writing, so
    no distinct aggregate over the rows is needed.
    """
    spark = clean.sparkSession
    base = clean.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("rating").alias("mu"),
        F.count_if(F.col("year_diff").isNull()).alias("null_year_diff"),
        F.count_if(F.col("genres").isNull()).alias("null_genres"),
        F.count_if(F.col("title").isNull()).alias("unmatched_rows"),
    ).first()
    top = (
        rating_distribution(clean)
        .orderBy(F.col("n").desc(), F.col("rating").desc())
        .limit(2)
        .collect()
    )
    users = materialize(counts_per(clean, "user_id"), top=F.max("n"))
    movies = materialize(counts_per(clean, "movie_id"), top=F.max("n"))
    row = (
        base["n_rows"],
        known_rows(users),
        known_rows(movies),
        base["mu"],
        top[0]["rating"] if len(top) > 0 else None,
        top[1]["rating"] if len(top) > 1 else None,
        third_quartile(users),
        third_quartile(movies),
        observed(users)["top"],
        observed(movies)["top"],
        base["null_year_diff"],
        base["null_genres"],
        base["unmatched_rows"],
    )
    return spark.createDataFrame(
        [row],
        "n_rows bigint, n_users bigint, n_movies bigint, mu double, top_rating double, second_rating double, "
        "user_q3 double, movie_q3 double, max_per_user bigint, max_per_movie bigint, null_year_diff bigint, "
        "null_genres bigint, unmatched_rows bigint",
    )


def preview_rows(df: DataFrame, n: int = 3) -> DataFrame:
    """The first n rows by user, movie, rating year and rating (a top-k, not a sort)."""
    return df.orderBy("user_id", "movie_id", "rate_year", "rating").limit(n)


def approx_distinct_counts(df: DataFrame, rsd: float = 0.01, exact_below: int = 2000) -> DataFrame:
    """HyperLogLog estimates of distinct users and movies, exact when they are small.

    At rsd 1% the estimate is far inside 5%; when an estimate is below ``exact_below``
    the exact count is taken instead, which costs little because the set is small.
    """
    est = df.agg(
        F.approx_count_distinct("user_id", rsd).alias("n_users"),
        F.approx_count_distinct("movie_id", rsd).alias("n_movies"),
    ).first()
    n_users, n_movies = est["n_users"], est["n_movies"]
    if n_users < exact_below:
        n_users = df.select("user_id").distinct().count()
    if n_movies < exact_below:
        n_movies = df.select("movie_id").distinct().count()
    return df.sparkSession.createDataFrame([(int(n_users), int(n_movies))], "n_users bigint, n_movies bigint")


def approx_activity_quartiles(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of rows per user and per movie (each a count that occurs)."""
    out = None
    for kind, key in (("user", "user_id"), ("movie", "movie_id")):
        q = counts_per(df, key).agg(
            F.percentile_approx("n", [0.25, 0.5, 0.75], accuracy).alias("q")
        ).select(
            F.lit(kind).alias("kind"),
            F.col("q")[0].cast("long").alias("q1"),
            F.col("q")[1].cast("long").alias("median"),
            F.col("q")[2].cast("long").alias("q3"),
        )
        out = q if out is None else out.unionByName(q)
    return out
