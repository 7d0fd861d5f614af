"""Laws of the seeded splits: exact quotas, partition independence, coverage, no loss."""

from __future__ import annotations

import math

import pytest

from ratecast.operators import prepare
from ratecast.plans import jobs
from ratecast.sources.tables import Tables


def _clean(spark, data_dir):
    t = Tables(spark, data_dir)
    return prepare.clean_ratings(t.ratings, t.movies, t.year_fixes)


def test_build_dev_holdout_writes_clean_rows(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.001"
    out = jobs.build_dev_holdout(spark, data_dir, f"{scratch}/job")
    clean = _clean(spark, data_dir)
    assert out.drop("split").exceptAll(clean).count() == 0 and clean.exceptAll(out.drop("split")).count() == 0
    again = jobs.build_dev_holdout(spark, data_dir, f"{scratch}/again")
    assert out.exceptAll(again).count() == 0
    quarantine = spark.read.parquet(f"{scratch}/job/quarantine")
    assert quarantine.where("reason = 'bad_time'").count() == 0
    assert quarantine.count() > 0
