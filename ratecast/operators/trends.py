"""Ratings per genre and year, with totals in which each rating counts once.

Ratings are summed per movie and year before genres are split, as a genre belongs to a
movie; each different text of genres is split once. Only the number of different users needs
the users themselves: a user's genres of a year are the bits of a number, so that no rating
is repeated for each of its genres.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecast.operators.joins import lookup
from ratecast.operators.ranks import ranked
from ratecast.workspace import materialize

NO_GENRE = "(none)"


def genre_names(genres: Column) -> Column:
    """The different genre names in a '|'-joined text: trimmed, in lower case, ``(none)`` if there is none."""
    names = F.filter(F.array_distinct(F.transform(F.split(F.lower(genres), r"\|"), lambda x: F.trim(x))), lambda x: x != "")
    return F.when(F.size(names) > 0, names).otherwise(F.array(F.lit(NO_GENRE)))


def _genre_sets(names: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Sets of genres as bits: (genres, sets of part and bits) and the members (genre, part, bit).

    ``names`` lists the names in each genres text. A part holds 64 genres.
    """
    named = names.select("genres", F.explode("names").alias("genre"))
    numbered = ranked(named.select("genre").distinct(), ["genre"], "number")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("number") % 64).cast("int"))
    members = materialize(numbered.select("genre", F.floor(F.col("number") / 64).alias("part"), bit.alias("bit")), columnar=True)
    found = lookup(named, members, "genre").groupBy("genres", "part").agg(F.bit_or("bit").alias("bits"))
    return materialize(found.groupBy("genres").agg(F.collect_list(F.struct("part", "bits")).alias("sets")), columnar=True), members


def genre_trends(clean: DataFrame) -> DataFrame:
    """(genre, rate_year, n_ratings, n_users, n_movies, mean_rating) of cleaned ratings.

    Rows with a null rate_year are totals over all years, those with a null genre over all
    genres. A rating counts under each of its movie's genres, and once in totals over genres.
    """
    per_movie = clean.groupBy("movie_id", "genres", "rate_year").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"))
    per_movie = materialize(per_movie, columnar=True)
    names = F.concat(genre_names(F.col("genres")), F.array(F.lit(None).cast("string")))
    names = materialize(per_movie.select("genres").distinct().select("genres", names.alias("names")), columnar=True)
    groups = F.explode("names").alias("genre")
    movies = materialize(lookup(per_movie, names, "genres").select("movie_id", groups, "rate_year", "n", "total"), columnar=True)
    summed = [F.sum("n").alias("n_ratings"), F.count_distinct("movie_id").alias("n_movies"), (F.sum("total") / F.sum("n")).alias("mean_rating")]
    rated = movies.groupBy("genre", "rate_year").agg(*summed).union(
        movies.groupBy("genre").agg(*summed).select("genre", F.lit(None).cast("int"), "n_ratings", "n_movies", "mean_rating")
    )
    sets, members = _genre_sets(names)
    rows = lookup(clean.select("user_id", "genres", "rate_year"), sets, "genres").select("user_id", "rate_year", F.inline("sets"))
    users = materialize(rows.groupBy("user_id", "rate_year", "part").agg(F.bit_or("bits").alias("bits")), columnar=True)
    always = users.groupBy("user_id", "part").agg(F.bit_or("bits").alias("bits")).select("user_id", F.lit(None).cast("int").alias("rate_year"), "part", "bits")
    users = users.where(F.col("rate_year").isNotNull()).unionByName(always)
    member = (users["part"] == members["part"]) & (users["bits"].bitwiseAND(members["bit"]) != 0)
    raters = users.join(F.broadcast(members), member).groupBy("genre", "rate_year").agg(F.count(F.lit(1)).alias("n_users"))
    raters = raters.toDF("__genre", "__year", "n_users")
    same = F.col("genre").eqNullSafe(F.col("__genre")) & F.col("rate_year").eqNullSafe(F.col("__year"))
    return rated.join(raters, same).select("genre", "rate_year", "n_ratings", "n_users", "n_movies", "mean_rating")
