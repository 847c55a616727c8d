"""Approximate aggregates stay within their stated error of the exact values."""

from __future__ import annotations

import bisect
import math
import os

import pytest
from conftest import data_root
from pyspark.sql import functions as F

from tarmac.plans import inputs, series_jobs


@pytest.fixture()
def tables():
    path = f"{data_root()}/sf0.01"
    if not os.path.isdir(path):
        pytest.skip(f"{path} is missing")
    return path


def test_quantiles_within_one_percent_of_rank(spark, tables):
    got = {r.airport: r for r in series_jobs.approx_hourly_delay_quantiles(spark, tables).collect()}
    series = inputs.hourly_series(spark, tables).where(F.col("mean_delay") != 0).toPandas()
    exact = series.groupby("airport")["mean_delay"].apply(sorted).to_dict()
    assert got.keys() == exact.keys()
    for airport, values in exact.items():
        n = len(values)
        assert got[airport].n == n
        for q, value in ((0.5, got[airport].p50), (0.9, got[airport].p90)):
            target = math.ceil(q * n)
            lo = bisect.bisect_left(values, value) + 1
            hi = bisect.bisect_right(values, value)
            # some rank held by the returned value lies within 1% of n of the exact rank
            assert lo <= hi and min(abs(r - target) for r in (lo, hi, min(max(target, lo), hi))) <= 0.01 * n


def test_distinct_estimate_is_exact_for_few_codes(spark, tables):
    estimate = series_jobs.approx_distinct_airports(spark, tables).collect()[0].airports
    exact = series_jobs.airport_list(spark, tables).count()
    assert estimate == exact
