"""Each sign of an account that is no person is found on its own."""

from __future__ import annotations

from ratecast.operators.accounts import suspicious_raters

HOUR, START = 3600, 1_200_000_000 // 3600 * 3600


def test_each_sign_is_found_and_ordinary_accounts_are_not(spark):
    stars = [1.0, 2.5, 3.0, 4.5]
    rows = [(1, m, stars[m % 4], START + 10 * m) for m in range(300)]  # 300 in one hour
    rows += [(2, m, 5.0 if m else 1.0, START + HOUR * m) for m in range(50)]  # one of fifty differs
    rows += [(3, m % 20, stars[m % 4], START + HOUR * m) for m in range(60)]  # twenty movies, three times each
    rows += [(4, m, stars[m % 4], START + HOUR * m) for m in range(60)]
    rows += [(4, 7, 4.5, START + HOUR * 7)] * 500  # one rating delivered again and again
    rows += [(5, 1, 5.0, START + HOUR * m) for m in range(49)]  # too few to tell
    rows += [(6, m, 45.0, START) for m in range(400)] + [(6, m, None, START) for m in range(400)]  # not valid
    found = suspicious_raters(spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double, rated_at bigint"))
    assert {row["user_id"]: (row["too_fast"], row["too_uniform"], row["too_repetitive"]) for row in found.collect()} == {
        1: (True, False, False),
        2: (False, True, False),
        3: (False, False, True),
    }
