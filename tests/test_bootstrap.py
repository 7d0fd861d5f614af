"""Bootstrap intervals against plain resampling of the same rows, which are made up."""

from __future__ import annotations

import numpy as np
import pytest

from ratecast.operators import bootstrap
from ratecast.operators.bootstrap import rmse_intervals


@pytest.mark.parametrize("n", [40, 3000])
def test_bounds_lie_at_the_tails_of_plain_resampling(spark, n):
    rng = np.random.default_rng(2)
    truth = rng.integers(1, 11, n) / 2
    models = [truth + rng.normal(0, 1.0, n), truth + rng.normal(0, 0.9, n)]
    models[1][: n // 20] = 0.0
    rows = [(k % (n // 2), *map(float, x)) for k, x in enumerate(zip(truth, *models))]
    rows += rows[: n // 4] * 3  # equal rows are rows of their own
    frame = spark.createDataFrame(rows, "id int, rating double, a double, b double")
    got = sorted(rmse_intervals(frame.repartition(7), "rating", ["a", "b"]).collect())
    again = sorted(rmse_intervals(frame.repartition(2), "rating", ["a", "b"]).collect())
    for x, y in zip(got, again):
        assert [v or 0 for v in x] == pytest.approx([v or 0 for v in y], abs=1e-12)
    table = np.array(rows)
    squares = (table[:, 2:] - table[:, 1:2]) ** 2
    whole = np.sqrt(squares.mean(axis=0))
    drawn = np.array([np.sqrt(squares[rng.integers(0, len(rows), len(rows))].mean(axis=0)) for _ in range(20_000)])
    measured = {"rmse_a": (drawn[:, 0], got[0], 1), "rmse_b": (drawn[:, 1], got[1], 1), "gain": (drawn[:, 0] - drawn[:, 1], got[1], 4)}
    assert (got[0]["rmse"], got[1]["rmse"], got[1]["gain"]) == pytest.approx((*whole, whole[0] - whole[1]))
    assert got[0]["gain"] is got[0]["gain_low"] is None
    for values, row, at in measured.values():
        assert 0.012 < (values <= row[at + 1]).mean() < 0.045
        assert 0.012 < (values >= row[at + 2]).mean() < 0.045


@pytest.mark.parametrize("mean", [1, 3, 500, 20_000])
def test_leading_bits_give_the_copies_that_all_bits_give(mean):
    seeds = np.random.default_rng(mean).integers(0, 2**64, 50, np.uint64)
    at = np.arange(bootstrap.RESAMPLES, dtype=np.uint64) * bootstrap.STEP
    steps = bootstrap._poisson_steps(mean)
    got = bootstrap._draws(seeds, steps, bootstrap._copies_by_leading_bits(steps), at)
    assert (got == np.searchsorted(steps, bootstrap._uniform(bootstrap._mixed(seeds, at)))).all()
    assert got.mean() == pytest.approx(mean, rel=0.02)
