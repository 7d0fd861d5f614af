"""Hand-checkable edge cases of titles, times, line splits and aggregates.

All rows here are made up for the tests.
"""

from __future__ import annotations

import math

from ratecast.operators import evaluate, joins, prepare, profile
from ratecast.operators.quantiles import exact_quantiles
from ratecast.sources import lines as L

TITLES = [
    (1, "Alpha (1995)", 1995, "Alpha"),
    (2, "Beta (06) (1994)", 6, "Beta (1994)"),
    (3, "Gamma", None, "Gamma"),
    (4, "Delta(2001)", 2001, "Delta(2001)"),
    (5, "Eps (Alt Name) (1999)", 1999, "Eps (Alt Name)"),
    (6, "2001: Zeta (1968)", 1968, "2001: Zeta"),
    (7, None, None, None),
    (8, "  Name (1999) ", 1999, "  Name "),
    (9, "Huge (99999999999999)", None, "Huge"),
]


def test_title_year_and_clean_title(spark):
    movies = spark.createDataFrame([(i, t, "A") for i, t, _, _ in TITLES], "movie_id bigint, title string, genres string")
    years = {r["movie_id"]: r["release_year"] for r in prepare.movie_years(movies).collect()}
    clean = {r["movie_id"]: r["clean_title"] for r in prepare.clean_titles(movies).collect()}
    for i, _, year, title in TITLES:
        assert years[i] == year, i
        assert clean[i] == title, i


def test_corrections_apply_and_reach_absent_movies(spark):
    movies = spark.createDataFrame([(1, "Beta (06) (1994)", "A"), (2, "Alpha (1995)", "B")], "movie_id bigint, title string, genres string")
    fixes = spark.createDataFrame([(1, 1994), (3, 2000)], "movie_id bigint, release_year int")
    ratings = spark.createDataFrame(
        [(10, 1, 4.0, 946684800), (10, 3, 3.0, 946684800), (11, 2, 2.5, 0), (12, 2, 6.0, 1)],
        "user_id bigint, movie_id bigint, rating double, rated_at bigint",
    )
    rows = {r["movie_id"]: r for r in prepare.clean_ratings(ratings, movies, fixes).collect()}
    assert set(rows) == {1, 2, 3}  # the off-scale rating is dropped
    assert rows[1]["release_year"] == 1994 and rows[1]["year_diff"] == 6 and rows[1]["title"] == "Beta (1994)"
    assert rows[3]["release_year"] == 2000 and rows[3]["title"] is None and rows[3]["year_diff"] == 0
    assert rows[2]["rate_year"] == 1970 and rows[2]["year_diff"] == 1970 - 1995
    fixed = {r["movie_id"]: (r["raw_year"], r["release_year"], r["corrected"]) for r in prepare.apply_year_fixes(movies, fixes).collect()}
    assert fixed == {1: (6, 1994, True), 2: (1995, 1995, False)}


def test_rating_year_ignores_session_zone(spark):
    df = spark.createDataFrame([(1, 1, 946684799), (1, 1, 946684800), (1, 1, 0)], "user_id bigint, movie_id bigint, rated_at bigint")
    got = sorted((r["rated_at"], r["rate_year"]) for r in prepare.rating_years(df).collect())
    assert got == [(0, 1970), (946684799, 1999), (946684800, 2000)]


def test_movie_lines_keep_three_fields(spark):
    lines = spark.createDataFrame(
        [(1, 1, "2::B"), (1, 2, "3::C::X::Y"), (1, 3, '1::"Quoted" Title (1995)::X'), (1, 4, ""), (1, 5, " x ::T::G")],
        "archive_id bigint, line_no bigint, line string",
    )
    got = {r["line_no"]: (r["movie_id"], r["title"], r["genres"]) for r in L.scan_movies(lines).collect()}
    assert got == {
        1: (2, "B", ""),
        2: (3, "C", "X::Y"),
        3: (1, '"Quoted" Title (1995)', "X"),
        5: (None, "T", "G"),
    }


def test_rating_lines_lenient_and_strict(spark):
    lines = spark.createDataFrame(
        [
            (1, 1, " 7 :: 8 ::4:: 100 "),
            (1, 2, "7::8::4,5::100"),
            (1, 3, "u7::8::4::100"),
            (1, 4, "7\t8\t4\t100"),
            (1, 5, "7::8::3.7::100"),
            (1, 6, "7::8::4.0::-100"),
            (1, 7, "7::8::4::100::extra"),
            (1, 8, "7::8::NA::100"),
        ],
        "archive_id bigint, line_no bigint, line string",
    )
    lenient = {r["line_no"]: tuple(r)[2:] for r in L.scan_ratings(lines).collect()}
    assert lenient[1] == (7, 8, 4.0, 100)
    assert lenient[2] == (7, 8, None, 100)
    assert lenient[3] == (None, 8, 4.0, 100)
    assert lenient[4] == (None, None, None, None)
    assert lenient[6] == (7, 8, 4.0, -100)
    assert lenient[7] == (7, 8, 4.0, 100)
    strict = {r["line_no"]: r["reason"] for r in L.load_ratings(lines).collect()}
    assert strict == {
        1: None,
        2: "bad_rating",
        3: "bad_user_id",
        4: "field_count",
        5: "bad_rating",
        6: "bad_rated_at",
        7: "field_count",
        8: "bad_rating",
    }


def test_distinct_counts_count_null_once(spark):
    df = spark.createDataFrame([(1, 1), (None, 1), (3, 2), (None, 2)], "user_id bigint, movie_id bigint")
    row = profile.distinct_counts(df).first()
    assert (row["n_users"], row["n_movies"]) == (3, 2)


def test_interpolated_quartiles(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (10,)], "n bigint")
    assert exact_quantiles(df, "n", (0.25, 0.5, 0.75)) == [1.75, 2.5, 4.75]


def test_dispersion_and_correlation_are_null_not_errors(spark):
    df = spark.createDataFrame(
        [(1, 10, 4.0, 1), (2, 10, 3.0, 2), (2, 10, 3.0, 3), (3, 11, 5.0, 1), (3, 12, 4.0, None), (3, 12, 2.0, 3),
         (4, 13, 2.0, 5), (4, 13, 4.0, 5)],
        "user_id bigint, movie_id bigint, rating double, year_diff int",
    )
    sd = {r["user_id"]: r["rating_sd"] for r in profile.user_dispersion(df).collect()}
    assert sd[1] is None and sd[2] == 0.0 and math.isclose(sd[3], math.sqrt(7 / 3))
    corr = {r["movie_id"]: r["correlation"] for r in profile.movie_age_correlation(df).collect()}
    assert math.isclose(corr[10], -math.sqrt(3) / 2)  # year_diff 1, 2, 3 against 4, 3, 3
    constant_rating = profile.movie_age_correlation(df.where("movie_id <> 10 OR user_id = 2"))
    assert {r["movie_id"]: r["correlation"] for r in constant_rating.collect()}[10] is None
    # one row; a null year_diff; a constant year_diff
    assert corr[11] is None and corr[12] is None and corr[13] is None


def test_anti_join_on_all_columns_matches_nulls(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, "x")], "a bigint, b string")
    assert joins.anti_join_all_columns(df, df).count() == 0
    other = spark.createDataFrame([(2, "x")], "a bigint, b string")
    assert sorted(tuple(r) for r in joins.anti_join_all_columns(df, other).collect()) == [(1, None), (1, None)]


def test_best_lambda_prefers_smaller_on_tie(spark):
    sweep = spark.createDataFrame([(0.0, 2.0), (5.0, 1.0), (1.0, 1.0)], "lam double, rmse double")
    assert tuple(evaluate.best_lambda(sweep).first()) == (1.0, 1.0)
    marked = {r["lam"]: r["is_best"] for r in evaluate.mark_best(sweep).collect()}
    assert marked == {0.0: False, 5.0: False, 1.0: True}


def test_histogram_ends_on_edges(spark):
    df = spark.createDataFrame([(-1.0,), (1.0,), (0.0,), (0.5,)], "c double")
    hist = profile.equal_width_histogram(df, "c", 250).orderBy("bin_center").collect()
    assert sum(r["n"] for r in hist) == 4
    # -1 and 1 both sit on bin edges: 1 closes bin 124 on the right, and the least value
    # goes to the nearer centre, the higher one on a tie, so bins run from -124 to 124.
    assert len(hist) == 249
    w = 2.0 / 249
    assert math.isclose(hist[0]["bin_center"], -124 * w) and hist[0]["n"] == 1
    assert math.isclose(hist[-1]["bin_center"], 124 * w) and hist[-1]["n"] == 1


def test_histogram_of_one_value(spark):
    df = spark.createDataFrame([(0.3,), (0.3,)], "c double")
    hist = profile.equal_width_histogram(df, "c", 250).collect()
    assert [(round(r["bin_center"], 9), r["n"]) for r in hist] == [(0.3, 2)]


def test_constant_columns_in_many_partitions(spark):
    from ratecast.operators import profile

    rows = [(1, 7, 1.1, n % 5) for n in range(147)] + [(2, 8, float(1 + n % 3), 3) for n in range(147)]
    df = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double, year_diff int").repartition(3)
    assert {r["movie_id"]: r["correlation"] for r in profile.movie_age_correlation(df).collect()} == {7: None, 8: None}
    assert {r["user_id"]: r["rating_sd"] for r in profile.user_dispersion(df, 1000).collect()}[1] == 0.0


def test_cast_columns_only_reads_numbers(spark):
    from ratecast.operators import prepare

    texts = ["7", " 7.5 ", "7d", "7f", "-1e2", ".5", "5.", "NaN", "Infinity", "", None, "0x1"]
    df = spark.createDataFrame([(x,) for x in texts], "v string")
    got = [r["v"] for r in prepare.cast_columns(df, {"v": "double"}).collect()]
    assert got == [7.0, 7.5, None, None, -100.0, 0.5, 5.0, None, None, None, None, None]
