"""A fit that looks movies up by itself gives the effects of one on cleaned ratings."""

import pytest

from ratecast.operators import joins, prepare
from ratecast.operators import model as M
from ratecast.sources.tables import MOVIES_SCHEMA, RATINGS_SCHEMA, YEAR_FIXES_SCHEMA


@pytest.mark.parametrize("budget", [joins.BROADCAST_BUDGET_BYTES, 0])
def test_effects_match_cleaned_ratings_and_movies_are_looked_up_once(spark, monkeypatch, budget):
    day = 86_400
    ratings = [(u, m, 0.5 + (u * m) % 10 / 2, day * 365 * (30 + (u + m) % 5)) for u in range(12) for m in range(9)]
    ratings = spark.createDataFrame([*ratings, ratings[0], (1, 2, None, day)], RATINGS_SCHEMA)
    # movie 8 is in no catalogue, movie 1 has no genres
    movies = spark.createDataFrame([(m, f"Film {m} ({1980 + m})", "Drama" if m % 2 == 0 else None) for m in range(8)], MOVIES_SCHEMA)
    fixes = spark.createDataFrame([(3, 1970)], YEAR_FIXES_SCHEMA)
    want = M.fit(prepare.clean_ratings(ratings, movies, fixes), lams=(0.0, 5.0))

    monkeypatch.setattr(joins, "BROADCAST_BUDGET_BYTES", budget)
    looked_up = []
    monkeypatch.setattr(M, "lookup", lambda rows, table, key, *a, **k: looked_up.append((key, "rated_at" in rows.columns)) or joins.lookup(rows, table, key, *a, **k))
    got = M.fit(prepare.training_rows(ratings, prepare.movie_dimension(movies, fixes)), lams=(0.0, 5.0))

    assert looked_up.count(("movie_id", True)) == 1
    assert (got.mu, got.n_rows) == (pytest.approx(want.mu), want.n_rows)
    for at in range(4):
        sides = [{r[0]: tuple(r)[1:] for r in fitted.table(at).collect()} for fitted in (got, want)]
        assert sides[0].keys() == sides[1].keys()
        for key, values in sides[0].items():
            assert values == pytest.approx(sides[1][key])
