"""Forecast accuracy, bands, residuals and export, on small built tables."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import types as T

from netpulse.operators import evaluation

START = datetime(2024, 3, 4)


def test_metrics_skip_rows_without_both_values(spark):
    rows = [("a", 1.0, 2.0), ("a", 3.0, 3.0), ("a", 5.0, 2.0), ("a", None, 1.0), ("a", 9.0, None), ("b", 4.0, 4.0), ("c", 4.0, 5.0), ("d", None, 1.0)]
    df = spark.createDataFrame(rows, "k string, actual double, predicted double")
    got = {r.k: tuple(r)[1:] for r in evaluation.regression_metrics(df, ["k"]).collect()}
    assert got["a"] == (3, *[pytest.approx(x) for x in (10 / 3, (10 / 3) ** 0.5, 4 / 3, 1 - (10 / 3) / np.var([1, 3, 5]))])
    assert (got["b"], got["c"], got["d"]) == ((1, 0.0, 0.0, 0.0, 1.0), (1, 1.0, 1.0, 1.0, 0.0), (0, None, None, None, None))
    assert [r.residual for r in evaluation.residuals(df).collect()] == [-1.0, 0.0, 3.0, None, None, 0.0, -1.0, None]


def test_bands_and_summary_equal_numpy(spark):
    paths = np.random.default_rng(3).normal(100, 9, (40, 3))
    df = spark.createDataFrame([("a", t, float(v)) for path in paths for t, v in enumerate(path)], "k string, t int, value double")
    for r in evaluation.forecast_bands(df, ["k"]).collect():
        v = paths[:, r.t]
        assert tuple(r)[2:] == pytest.approx((v.mean(), v.std(), np.quantile(v, 0.05), np.quantile(v, 0.95)))
    assert tuple(evaluation.forecast_summary(df, ["k"]).first()) == ("a", 120, *[pytest.approx(x) for x in (paths.min(), paths.mean(), paths.max())])


def test_scaled_values_are_mapped_back(spark):
    scaler = spark.createDataFrame([("a", 10.0, 30.0), ("b", 7.0, 7.0)], "k string, min double, max double")
    df = spark.createDataFrame([("a", 0.5), ("a", None), ("b", 0.0), ("c", 1.0)], "k string, scaled double")
    got = evaluation.minmax_inverse(df, scaler, ["k"]).collect()
    assert sorted((r.k, r.restored) for r in got if r.restored is not None) == [("a", 20.0), ("b", 7.0)] and len(got) == 4


def test_history_and_forecast_share_an_axis(spark):
    history = spark.createDataFrame([("a", 0, START, 1.0)], "k string, seq int, timestamp timestamp_ntz, value double")
    forecast = spark.createDataFrame([("a", t, START + timedelta(minutes=t + 1), 2.0) for t in range(2)], "k string, t int, timestamp timestamp_ntz, value double")
    bands = spark.createDataFrame([("a", 1, 1.5, 2.5)], "k string, t int, lower_bound double, upper_bound double")
    got = evaluation.history_with_forecast(history, forecast, ["k"], bands).orderBy("timestamp").collect()
    assert [(r.kind, r.seq, r.lower, r.upper) for r in got] == [("history", 0, None, None), ("forecast", 0, None, None), ("forecast", 1, 1.5, 2.5)]
