"""Queries with other parameters than the published ones."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from ratecast.plans import modelling


def test_penalties_shrink_effects(spark, data_root):
    folder = f"{data_root}/sf0.001"
    for query, name in ((modelling.movie_effect_reg, "b_i"), (modelling.user_effect_reg, "b_u"), (modelling.age_effect_reg, "b_v"), (modelling.genre_effect_reg, "b_w")):
        sizes = [query(spark, folder, lam).agg(F.sum(F.abs(name))).first()[0] for lam in (1.0, 500.0)]
        assert sizes[1] < sizes[0] / 2, name
    scored = [modelling.predict_ratings(spark, folder, lam).agg(F.sum(F.abs("prediction"))).first()[0] for lam in (5.0, 1e9)]
    assert scored[0] != scored[1]
    for query in (modelling.final_holdout_rmse, modelling.sum_form_holdout_rmse):
        assert query(spark, folder, 0.5).first()["rmse"] != query(spark, folder, 9.0).first()["rmse"]


def test_effects_of_users_and_movies_leave_the_catalogue_alone(spark, data_root, monkeypatch):
    monkeypatch.setattr(modelling.prepare, "movie_dimension", None)
    assert modelling.movie_effect(spark, f"{data_root}/sf0.001").count() > 0
    assert modelling.user_effect(spark, f"{data_root}/sf0.001").count() > 0
