"""Physical plans: filters reach the scan, Python runs only where it must, no cross joins."""

from __future__ import annotations

import contextlib
import io

import pytest

from ratecast.operators import joins, prepare
from ratecast.plans import archives, modelling, preparation, profiling
from ratecast.sources.tables import Tables


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_validity_filter_is_pushed_to_the_scan(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.001")
    text = plan_text(prepare.clean_ratings(t.ratings, t.movies, t.year_fixes))
    assert "PushedFilters: [In(rating" in text
    assert "ReadSchema: struct<user_id:bigint,movie_id:bigint,rating:double,rated_at:bigint>" in text


def test_counting_query_reads_only_its_columns(spark, data_root):
    text = plan_text(profiling.ratings_per_user(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<user_id:bigint,rating:double>" in text


@pytest.mark.parametrize(
    "query",
    [
        preparation.clean_ratings,
        profiling.movie_age_correlation,
        profiling.rerated_pairs,
        modelling.compare_models,
        modelling.lambda_sweep,
    ],
)
def test_no_python_and_no_cross_join(spark, data_root, query):
    text = plan_text(query(spark, f"{data_root}/sf0.001"))
    for op in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert op not in text, op


def test_only_the_zip_reader_runs_python(spark, data_root):
    text = plan_text(archives.scan_ratings(spark, f"{data_root}/sf0.001"))
    assert "MapInPandas" in text
    assert "BatchEvalPython" not in text


def test_large_lookup_tables_are_salted_not_broadcast(spark):
    rows = spark.createDataFrame([(1, i) for i in range(100)] + [(2, 1)], "k bigint, v bigint")
    table = spark.createDataFrame([(1, "a", 100), (2, "b", 1)], "k bigint, name string, n bigint")
    text = plan_text(joins.lookup(rows, table, "k", budget=0, weight="n"))
    assert "__salt" in text
    small = plan_text(joins.lookup(rows, table, "k"))
    assert "BroadcastHashJoin" in small


def test_year_split_pushes_time_ranges_into_the_scan(spark, data_root):
    from ratecast.plans.modelling import _split

    text = plan_text(_split(spark, f"{data_root}/sf0.001").test)
    assert "PushedFilters: [IsNotNull(rated_at), GreaterThanOrEqual(rated_at,1325376000), LessThan(rated_at,1388534400)" in text
