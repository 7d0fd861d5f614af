"""All four effects fitted together, so that none takes what belongs to another.

Minimises the squared errors of mu + b_i + b_u + b_v + b_w over the training rows plus
``lam`` times the sum of all squared effects, by conjugate gradients. Three things keep the
number of passes over the ratings small (about a dozen, whatever their number):

* users, by far the most effects, are never unknowns: given the others, a user's effect is
  the shrunken mean of what they leave, and each pass works that out;
* a movie has one genres string, so both effects enter as their sum, and the penalty alone
  decides how a genre's movies share it;
* each step is corrected for movies and ages exactly (the preconditioner), which leaves the
  solver only the ties between them and the users.

Ratings enter as one row per user, movie and age, so an account that rates the same movies
over and over is no larger than the catalogue times the years. Each pass shuffles these
narrow rows by user, and what it finds per movie and age. What is kept per movie stays in
Spark tables. Only ages, whole years, are numbered and collected.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from ratecast.operators import model as M
from ratecast.operators.joins import lookup
from ratecast.workspace import known_rows, materialize, observed

#: The solver stops when the error that a step could still remove is this share of the first.
TOLERANCE = 1e-11
MOST_PASSES = 200


def _sum_over_ages(values: np.ndarray) -> Column:
    """Per movie: the sum of a value per age, weighted by the movie's ratings at that age."""
    by_age = F.lit(values.tolist())
    return F.aggregate("terms", F.lit(0.0), lambda total, term: total + term["n"] * F.get(by_age, term["age"]))


def _beyond_users(cells: DataFrame, value: Column, lam: float) -> DataFrame:
    """Per movie, the part of ``value`` (summed over a cell's ratings) that no user effect takes.

    ``terms`` lists it by age: (age, n ratings, left).
    """
    taken = F.sum(value).over(W.partitionBy("user_id")) / (F.col("n_user") + F.lit(lam))
    left = cells.select("movie_id", "age", "n", (value - F.col("n") * taken).alias("left"))
    by_age = left.groupBy("movie_id", "age").agg(F.sum("n").alias("n"), F.sum("left").alias("left"))
    return by_age.groupBy("movie_id").agg(F.collect_list(F.struct("age", "n", "left")).alias("terms"), F.sum("left").alias("left"))


def _age_sums(movies: DataFrame, ages: int, movie_value: Column) -> tuple[np.ndarray, np.ndarray]:
    """Per age: what is left, and ``movie_value`` weighted by the ratings of each movie."""
    terms = movies.select(F.explode("terms").alias("term"), movie_value.alias("value"))
    sums = terms.groupBy("term.age").agg(F.sum("term.left"), F.sum(F.col("term.n") * F.col("value"))).collect()
    left, weighted = np.zeros(ages), np.zeros(ages)
    for age, a, b in sums:
        left[age], weighted[age] = a, b
    return left, weighted


def _inverse(matrix: np.ndarray) -> np.ndarray:
    """Inverse of a positive definite matrix by Gauss-Jordan elimination.

    ``numpy.linalg.inv`` starts threads from about a hundred rows on, and they can hang in a
    process that has forked, as one that started Spark has.
    """
    left = matrix.copy()
    for at in range(len(left)):
        pivot, others = left[at, at], left[:, at].copy()
        others[at] = 0.0
        left[:, at] = 0.0
        left[at, at] = 1.0
        left[at] /= pivot
        left -= np.outer(others, left[at])
    return left


def _age_correction(movies: DataFrame, age_rows: np.ndarray, lam: float) -> np.ndarray:
    """Inverse of the ages' equations after movies have taken their part."""
    one, two = (F.explode("terms").alias(x) for x in ("one", "two"))
    pairs = movies.select("terms", "weight", one).select("one", "weight", two)
    shared = pairs.groupBy(F.col("one.age").alias("a"), F.col("two.age").alias("b")).agg(
        F.sum(F.col("one.n") * F.col("two.n") / F.col("weight"))
    )
    equations = np.diag(age_rows + lam)
    for a, b, amount in shared.collect():
        equations[a, b] -= amount
    return _inverse(equations)


def fit_jointly(train: DataFrame, lam: float = 5.0) -> M.FittedModel:
    """The model whose effects together have the least penalised squared error on ``train``.

    Needs user_id, movie_id, year_diff, genres and rating. Each movie must have one genres
    string, as rows from a catalogue have. Null ages and genres are groups of their own.
    """
    if lam <= 0:
        raise ValueError("the penalty must be above 0, as the effects are not unique without one")
    lam = float(lam)
    grouped = materialize(
        train.groupBy("user_id", "movie_id", "year_diff", "genres").agg(
            F.count(F.lit(1)).alias("n"), F.sum(F.col("rating").cast("double")).alias("total")
        ),
        columnar=True,
        n=F.sum("n"),
        total=F.sum("total"),
    )
    n_rows = int(observed(grouped)["n"] or 0)
    if n_rows == 0:
        raise ValueError("cannot fit a model on an empty training set")
    mu = observed(grouped)["total"] / n_rows

    found = grouped.groupBy("year_diff").agg(F.sum("n").alias("n")).orderBy("year_diff").collect()
    age_rows = np.array([float(row["n"]) for row in found])
    ages = train.sparkSession.createDataFrame([(row["year_diff"], at) for at, row in enumerate(found)], "year_diff int, age int")
    titles = materialize(
        grouped.groupBy("movie_id", "genres").agg(F.sum("n").alias("n")).withColumn("strings", F.count(F.lit(1)).over(W.partitionBy("movie_id"))),
        strings=F.max("strings"),
    )
    if observed(titles)["strings"] > 1:
        raise ValueError("a movie has more than one genres string")
    titles = titles.drop("strings").withColumn("movies", F.count(F.lit(1)).over(W.partitionBy("genres")))

    user = W.partitionBy("user_id")
    numbered = lookup(grouped.drop("genres"), ages, "year_diff").drop("year_diff")
    cells = materialize(
        numbered.select(
            "user_id", "movie_id", "age", "n", (F.col("total") - F.col("n") * F.lit(mu)).alias("rest"), F.sum("n").over(user).alias("n_user")
        )
    )

    # movies: weight is the diagonal of their equations; value, rest and step are the solver's vectors
    first = _beyond_users(cells, F.col("rest"), lam).withColumnRenamed("left", "rest")
    movies = materialize(
        titles.join(first, "movie_id").select(
            "movie_id", "genres", "n", "movies", "terms", "rest", (F.col("n") + F.lit(lam)).alias("weight"), F.lit(0.0).alias("value")
        ),
        size=F.sum(F.col("rest") * F.col("rest") / F.col("weight")),
    )
    n_movies = known_rows(movies)
    correction = _age_correction(movies, age_rows, lam)
    age_rest, taken = _age_sums(movies, len(found), F.col("rest") / F.col("weight"))
    age_value = np.zeros(len(found))
    age_step = correction @ (age_rest - taken)
    left = start = observed(movies)["size"] + (age_rest - taken) @ age_step
    movies = movies.withColumn("step", (F.col("rest") - _sum_over_ages(age_step)) / F.col("weight"))

    for _ in range(MOST_PASSES):
        if left <= TOLERANCE * start:
            break
        # what the step changes in the equations of movies and ages
        stepped = lookup(cells, movies.select("movie_id", "step"), "movie_id", null_safe=False, table_rows=n_movies)
        moved = F.col("n") * (F.col("step") + F.get(F.lit(age_step.tolist()), F.col("age")))
        change = _beyond_users(stepped, moved, lam)
        of_genre = F.sum("step").over(W.partitionBy("genres")) / (F.col("movies") + 1)
        solved = materialize(
            movies.drop("terms").join(change, "movie_id").withColumn("change", F.col("left") + F.lit(lam) * (F.col("step") - of_genre)).drop("left"),
            along=F.sum(F.col("step") * F.col("change")),
            rest_rest=F.sum(F.col("rest") * F.col("rest") / F.col("weight")),
            rest_change=F.sum(F.col("rest") * F.col("change") / F.col("weight")),
            change_change=F.sum(F.col("change") * F.col("change") / F.col("weight")),
        )
        sums = observed(solved)
        age_change, taken_change = _age_sums(solved, len(found), F.col("change") / F.col("weight"))
        age_change += lam * age_step
        length = left / (sums["along"] + age_step @ age_change)

        age_value = age_value + length * age_step
        age_rest = age_rest - length * age_change
        taken = taken - length * taken_change
        corrected = correction @ (age_rest - taken)
        size = sums["rest_rest"] - 2 * length * sums["rest_change"] + length**2 * sums["change_change"]
        before, left = left, max(size, 0.0) + (age_rest - taken) @ corrected
        turn = left / before
        age_step = corrected + turn * age_step
        rest = F.col("rest") - F.lit(length) * F.col("change")
        movies = solved.select(
            "movie_id", "genres", "n", "movies", "terms", "weight",
            rest.alias("rest"),
            (F.col("value") + F.lit(length) * F.col("step")).alias("value"),
            ((rest - _sum_over_ages(corrected)) / F.col("weight") + F.lit(turn) * F.col("step")).alias("step"),
        )
    else:
        raise RuntimeError(f"the effects have not settled after {MOST_PASSES} passes")

    valued = lookup(cells, movies.select("movie_id", "value"), "movie_id", null_safe=False, table_rows=n_movies)
    unexplained = F.col("rest") - F.col("n") * (F.col("value") + F.get(F.lit(age_value.tolist()), F.col("age")))
    users = valued.groupBy("user_id").agg((F.sum(unexplained) / (F.sum("n") + F.lit(lam))).alias("b_u"), F.sum("n").alias("n"))
    genre = F.sum("value").over(W.partitionBy("genres")) / (F.col("movies") + 1)
    shared = materialize(movies.select("movie_id", "genres", "n", "value", genre.alias("b_w")))
    tables = (
        materialize(shared.select("movie_id", (F.col("value") - F.col("b_w")).alias("b_i"), "n")),
        materialize(users),
        train.sparkSession.createDataFrame(
            [(row["year_diff"], float(b), row["n"]) for row, b in zip(found, age_value)], "year_diff int, b_v double, n bigint"
        ),
        materialize(shared.groupBy("genres").agg(F.first("b_w").alias("b_w"), F.sum("n").alias("n"))),
    )
    sizes = (known_rows(tables[0]), known_rows(tables[1]), len(found), known_rows(tables[3]))
    return M.FittedModel(mu, n_rows, M.PLAIN_EFFECTS, M.variants_for(M.PLAIN_EFFECTS, (lam,)), tables, sizes)
