"""Each user's best movies among those they have not rated.

The order of the movies is the same for all users, as the model adds a user's effect to
every movie alike. So nobody has to be held against the whole catalogue: a user who rated
some of the leading movies gets the first places that remain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecast.operators.joins import lookup
from ratecast.operators.ranks import ranked
from ratecast.operators.trends import genre_names
from ratecast.workspace import known_rows, materialize


def free_places(taken: Column, n: int, places: int) -> Column:
    """The first ``n`` numbers from 0 on, below ``places``, that the array ``taken`` lacks.

    A taken place matters only if fewer than ``n`` free ones lie before it, and those
    before the place with index i in sorted order number place - i.
    """
    before = F.filter(F.array_sort(F.array_distinct(taken)), lambda place, at: place - at < n)
    last = F.least(F.lit(places), F.size(before) + n) - 1
    return F.when(last >= 0, F.array_except(F.sequence(F.lit(0), F.greatest(last, F.lit(0))).cast("array<long>"), before)).otherwise(
        F.array().cast("array<long>")
    )


def best_unrated(rated: DataFrame, movies: DataFrame, n: int = 10) -> DataFrame:
    """(user_id, rank, movie_id, ...): per user of ``rated`` the ``n`` best movies not in it.

    ``rated`` has user_id and movie_id, repeats allowed. ``movies`` has movie_id (unique),
    score and any further columns, which are kept; the highest score comes first, ties go to
    the lower movie_id. Users with fewer movies left get fewer rows.
    """
    placed = materialize(ranked(movies, [F.col("score").desc(), "movie_id"], "place"))
    places = known_rows(placed)
    users = lookup(rated.select("user_id", "movie_id"), placed.select("movie_id", "place"), "movie_id", null_safe=False)
    users = users.groupBy("user_id").agg(F.collect_set("place").alias("taken"))
    free = users.select("user_id", F.posexplode(free_places(F.col("taken"), n, places)).alias("at", "place"))
    chosen = lookup(free, placed, "place", "inner", null_safe=False)
    return chosen.select("user_id", (F.col("at") + 1).alias("rank"), *movies.columns)


def ranking_quality(lists: DataFrame, relevant: DataFrame, most: int = 10) -> DataFrame:
    """(k, n_users, hit_rate, precision, recall, ndcg) of recommendation lists cut at 1 to ``most``.

    ``lists`` has user_id, rank and movie_id, ``relevant`` the (user_id, movie_id) pairs that
    should have been found, each once. Averages go over the users of ``relevant``, also those
    without a list, and are null if there are none.
    """
    wanted = relevant.groupBy("user_id").agg(F.count(F.lit(1)).alias("wanted"))
    hits = lists.where(F.col("rank") <= most).join(relevant, ["user_id", "movie_id"], "left_semi")
    hits = hits.groupBy("user_id").agg(F.collect_list("rank").alias("ranks"))
    judged = wanted.join(hits, "user_id", "left").select("wanted", F.coalesce("ranks", F.array().cast("array<int>")).alias("ranks"))

    def gain(ranks: Column) -> Column:
        return F.aggregate(ranks, F.lit(0.0), lambda total, rank: total + F.lit(1.0) / F.log2(rank + F.lit(1.0)))

    def measured(k: int) -> Column:
        found = F.filter("ranks", lambda rank: rank <= k)
        best = gain(F.sequence(F.lit(1), F.least(F.lit(k), F.col("wanted").cast("int"))))
        return F.struct(
            F.lit(k).alias("k"), (F.size(found) > 0).cast("double").alias("hit"), (F.size(found) / F.lit(k)).alias("precision"),
            (F.size(found) / F.col("wanted")).alias("recall"), (gain(found) / best).alias("ndcg"),
        )

    per_user = judged.select(F.inline(F.array(*[measured(k) for k in range(1, most + 1)]))).groupBy("k").agg(
        F.count(F.lit(1)).alias("n_users"), *[F.avg(x).alias(y) for x, y in (("hit", "hit_rate"), ("precision", "precision"), ("recall", "recall"), ("ndcg", "ndcg"))]
    )
    cuts = relevant.sparkSession.range(1, most + 1).select(F.col("id").cast("int").alias("k"))
    return cuts.join(per_user, "k", "left").withColumn("n_users", F.coalesce("n_users", F.lit(0)))


def catalogue_coverage(lists: DataFrame, movies: DataFrame) -> DataFrame:
    """How much of the catalogue recommendation lists reach, per genre and decade of release.

    ``lists`` has a movie_id per recommendation; ``movies`` has movie_id (unique), genres and
    release_year. Columns: genre, decade (null where the year is unknown), n_movies,
    n_shown (movies on at least one list), share_shown, n_places (places on all lists). A
    movie counts under each of its genres.
    """
    places = materialize(lists.groupBy("movie_id").agg(F.count(F.lit(1)).alias("places")))
    shown = lookup(movies.select("movie_id", "genres", "release_year"), places, "movie_id", null_safe=False)
    decade = (F.floor(F.col("release_year") / 10) * 10).cast("int")
    named = shown.select(F.explode(genre_names(F.col("genres"))).alias("genre"), decade.alias("decade"), "places")
    reached = F.count("places")
    return named.groupBy("genre", "decade").agg(
        F.count(F.lit(1)).alias("n_movies"),
        reached.alias("n_shown"),
        (reached / F.count(F.lit(1))).alias("share_shown"),
        F.coalesce(F.sum("places"), F.lit(0)).alias("n_places"),
    )
