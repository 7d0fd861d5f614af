"""Genres over the years, on ratings that are made up for the test."""

from __future__ import annotations

from itertools import product

from ratecast.operators.trends import genre_trends


def test_users_count_once_in_each_of_many_genres(spark):
    texts = ["|".join(f"G{(7 * movie + k) % 150}" for k in range(movie % 5)) or None for movie in range(90)]
    rows = [(user, movie, 1.0 + user % 4, texts[movie], year) for user, movie in product(range(12), range(90)) if (user * movie) % 3 == 0
            for year in ([2001, 2001, 2003] if movie % 2 else [2002, None])]
    got = {}
    for row in genre_trends(spark.createDataFrame(rows, "user_id long, movie_id long, rating double, genres string, rate_year int")).collect():
        got.setdefault((row["genre"], row["rate_year"]), set()).add(row["n_users"])
    want = {}
    for user, _, _, text, year in rows:
        for genre, at in product([*(text.lower().split("|") if text else ["(none)"]), None], {year, None}):
            want.setdefault((genre, at), set()).add(user)
    assert len(want) > 300
    assert got == {key: {len(users)} for key, users in want.items()}
