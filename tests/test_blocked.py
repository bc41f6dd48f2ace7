"""The blocked plan for long series gives exactly the plain window results."""

from __future__ import annotations

import pytest

from helpers import assert_same
from netpulse.operators import blocked, features, series
from netpulse.plans.preprocess import preprocess_default
from netpulse.sources.tables import read_rate_samples
from netpulse.spec import RATE_SPEC

SMALL = blocked.BlockPlan(block_seconds=60, group_rows=1500)


def _sorted(df, *keys):
    return df.orderBy(*keys).toPandas()


def test_positions_match_the_series_window(spark, odd):
    df = read_rate_samples(spark, odd)
    plain = series.with_series_count(series.with_position(df, RATE_SPEC), RATE_SPEC).select("dataset", "line_no", "i", "n")
    tiny = blocked.BlockPlan(block_seconds=7, group_rows=10)
    got = blocked.positions(df, RATE_SPEC, tiny).select("dataset", "line_no", "i", "n")
    assert_same(_sorted(got, "dataset", "line_no"), _sorted(plain, "dataset", "line_no"))


def test_fill_matches_the_series_window(spark, odd):
    df = series.with_position(read_rate_samples(spark, odd), RATE_SPEC)
    cols = ["timestamp", "total_bytes_per_sec", "errors", "drops"]
    plain = features.fill_missing(df, RATE_SPEC, cols).select("dataset", "line_no", *cols)
    got = blocked.fill_missing(df, RATE_SPEC, blocked.BlockPlan(group_rows=7), cols).select("dataset", "line_no", *cols)
    assert_same(_sorted(got, "dataset", "line_no"), _sorted(plain, "dataset", "line_no"))


def test_blocked_default_preset_equals_the_plain_one(spark, odd):
    df = read_rate_samples(spark, odd)
    plain = preprocess_default(df, RATE_SPEC)
    got = preprocess_default(df, RATE_SPEC, blocks=SMALL)
    assert got.columns == plain.columns
    assert_same(_sorted(got, "dataset", "line_no"), _sorted(plain, "dataset", "line_no"), tol=1e-9)


BLOCKED_JOBS = [
    "summary_stats", "quantile_clip", "boxplot_stats", "describe_traffic", "sort_by_time", "chrono_split", "stride_downsample", "rolling_mean", "rolling_std", "first_diff",
    "lag_features", "drop_lag_warmup", "trend_index", "fill_missing", "median_interval", "future_timestamps",
    "last_value_baseline", "test_sequences", "validation_split", "minmax_scale", "preprocess_default",
    "align_features", "counter_rates", "counter_rates_reset_safe", "interface_hourly_profile",
    "interface_anomaly_summary", "interface_utilisation", "polling_outages",
]


@pytest.mark.parametrize("name", BLOCKED_JOBS)
def test_jobs_in_blocked_mode_match_sql(spark, odd, monkeypatch, name):
    from helpers import duck
    from netpulse.jobs import counters, rates

    monkeypatch.setattr(blocked, "SERIES_ROWS_LIMIT", 0)
    monkeypatch.setattr(blocked, "DEFAULT_PLAN", blocked.BlockPlan(block_seconds=60, group_rows=1500))
    module = rates if hasattr(rates, name) else counters
    job, sql = getattr(module, name), getattr(module, name.upper() + "_SQL")
    assert_same(job(spark, odd).toPandas(), duck(odd, sql), tol=1e-9)


def test_blocked_backbone_preset_equals_the_plain_one(spark, sf001):
    from netpulse.jobs import matrices
    from netpulse.plans.preprocess import preprocess_backbone
    from netpulse.spec import MATRIX_SPEC

    series_rows = matrices.matrix_to_series(spark, sf001)
    plain = preprocess_backbone(series_rows, MATRIX_SPEC)
    got = preprocess_backbone(series_rows, MATRIX_SPEC, blocks=blocked.BlockPlan(block_seconds=3600, group_rows=100))
    assert got.columns == plain.columns
    assert_same(_sorted(got, "network", "file_name"), _sorted(plain, "network", "file_name"), tol=1e-9)


def test_exact_quantiles_match_percentile(spark, odd):
    from pyspark.sql import functions as F

    df = read_rate_samples(spark, odd)
    qs = [0.0, 0.25, 0.5, 0.95, 0.99, 1.0]
    got = blocked.exact_quantiles(df, RATE_SPEC, "total_bytes_per_sec", qs).orderBy("dataset").collect()
    want = df.groupBy("dataset").agg(F.percentile("total_bytes_per_sec", qs).alias("p")).orderBy("dataset").collect()
    for g, w in zip(got, want):
        for j in range(len(qs)):
            a, b = g[f"q{j}"], w.p[j]
            assert abs(a - b) <= 1e-9 * max(1.0, abs(b)), (j, a, b)


def test_exact_quantiles_of_long_series_with_outliers_and_repeats(spark):
    from pyspark.sql import functions as F

    value = F.when(F.col("id") == 5, 1e15).when(F.col("id") % 3 == 0, 7.0).otherwise(F.pmod(F.xxhash64("id"), F.lit(100_000)) / 1000.0)
    df = spark.range(0, 60_000, 1, 7).select(F.when(F.col("id") < 20_000, "a").otherwise("b").alias("dataset"), value.alias("v"))
    qs = [0.0, 0.25, 0.5, 0.95, 0.99, 1.0]
    got = blocked.exact_quantiles(df, RATE_SPEC, "v", qs, ranked_whole=5_000).orderBy("dataset").collect()
    want = df.groupBy("dataset").agg(F.percentile("v", qs).alias("p")).orderBy("dataset").collect()
    assert [list(r[1:]) for r in got] == [pytest.approx(r.p, rel=1e-12) for r in want]
