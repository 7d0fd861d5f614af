"""Two versions of a model are compared effect by effect."""

from __future__ import annotations

from pyspark.sql import functions as F

from ratecast.operators import model as M
from ratecast.plans import production


def test_changes_cover_both_versions_and_null_keys(spark):
    schema = "effect string, key string, value double, n bigint"
    before = [("mu", None, 3.5, 10), ("genre", None, 0.2, 4), ("genre", "War", 0.1, 6), ("movie", "7", 0.3, 1)]
    after = [("mu", None, 3.0, 12), ("genre", None, -0.3, 4), ("genre", "War", 0.1, 8), ("movie", "8", 0.4, 2)]
    found = M.effect_changes(spark.createDataFrame(before, schema), spark.createDataFrame(after, schema)).collect()
    assert {(r["effect"], r["key"]): (r["n_before"], r["n_after"], r["shift"], r["moved"]) for r in found} == {
        ("mu", None): (10, 12, -0.5, 6.0),
        ("genre", None): (4, 4, -0.5, 2.0),
        ("genre", "War"): (6, 8, 0.0, 0.0),
        ("movie", "7"): (1, None, None, None),
        ("movie", "8"): (None, 2, None, None),
    }


def test_a_refit_only_adds_ratings(spark, data_root):
    changes = production.model_version_diff(spark, f"{data_root}/sf0.001").cache()
    # exports also change years and genres of movies, so an age or a genre can lose ratings
    fewer = changes.where("n_after < n_before or n_after is null").select("effect").distinct().collect()
    assert {row["effect"] for row in fewer} <= {"age", "genre"}
    mean = changes.where("effect = 'mu'").first()
    assert mean["n_after"] > mean["n_before"]
    users = changes.where("effect = 'user'").agg(F.sum("n_before"), F.sum("n_after")).first()
    assert tuple(users) == (mean["n_before"], mean["n_after"])
