"""Every section of the reports against plain pandas, on two small built series."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from netpulse.operators.anomalies import zscore_anomalies
from netpulse.operators.blocked import BlockPlan
from netpulse.plans.report import analysis_report, traffic_report
from netpulse.spec import RATE_SPEC

PLANS = [None, BlockPlan(block_seconds=7200, group_rows=100)]
COLUMNS = "dataset string, line_no long, timestamp timestamp_ntz, total_bytes_per_sec double, errors long"


@pytest.fixture(scope="module")
def tables(spark):
    """Values with ties, gaps and bursts, some rows without a time, and a series of one row."""
    rng = np.random.default_rng(5)
    n = 1200
    values = np.round(rng.normal(100, 5, n))
    values[rng.choice(n, 15, replace=False)] = 400.0
    values[rng.choice(n, 20, replace=False)] = np.nan
    times = pd.Series(pd.date_range("2024-03-04 22:00", periods=n, freq="7min"))
    times[[3, 500]] = pd.NaT
    rows = pd.DataFrame({"dataset": "a", "line_no": np.arange(n), "timestamp": times, "total_bytes_per_sec": values, "errors": 1})
    rows.loc[n] = ["b", 0, pd.Timestamp("2024-03-04"), 5.0, 2]
    cells = [tuple(None if pd.isna(x) else x for x in r) for r in rows.astype(object).itertuples(index=False)]
    df = spark.createDataFrame([(d, i, None if t is None else t.to_pydatetime(), v, e) for d, i, t, v, e in cells], COLUMNS)
    return zscore_anomalies(df, RATE_SPEC), rows


def profile(rows, part):
    groups = rows.dropna(subset=["timestamp"]).groupby(part)["total_bytes_per_sec"]
    return [(k, pytest.approx(g.mean()), pytest.approx(g.std()), g.max()) for k, g in groups]


def listed(rows):
    return [(None if pd.isna(t) else t.to_pydatetime(), None if np.isnan(v) else v) for t, v in zip(rows["timestamp"], rows["total_bytes_per_sec"])]


@pytest.mark.parametrize("blocks", PLANS)
def test_dashboard_report_equals_pandas(tables, blocks):
    df, rows = tables
    found = {r.dataset: r for r in analysis_report(df, RATE_SPEC.with_blocks(blocks)).collect()}
    a = rows[rows["dataset"] == "a"].sort_values(["timestamp", "line_no"])
    v, got = a["total_bytes_per_sec"], found["a"]
    assert (got.rows, got.columns) == (1200, df.columns)
    assert tuple(got.period) == (a["timestamp"].min(), a["timestamp"].max())
    assert tuple(got.stats) == pytest.approx((v.min(), v.max(), v.mean(), v.median(), v.std(), v.quantile(0.95), v.quantile(0.99)))
    assert [tuple(p) for p in got.peaks] == listed(a.sort_values("total_bytes_per_sec", ascending=False, kind="stable").head(10))
    assert [tuple(p) for p in got.hourly] == profile(a, a["timestamp"].dt.hour)
    assert [tuple(p) for p in got.daily] == profile(a, a["timestamp"].dt.weekday)
    assert [tuple(p) for p in got.timeline] == listed(a.iloc[::2])
    z = (v - v.mean()) / v.std()
    odd = a[z.abs() > 3]
    assert (got.anomalies["count"], got.anomalies.ratio) == (len(odd), pytest.approx(len(odd) / 1200))
    assert [(s.timestamp, s.value) for s in got.anomalies.samples] == listed(odd.head(10))
    assert [s.z_score for s in got.anomalies.samples] == pytest.approx(list(z[odd.index].head(10)))
    counts, edges = np.histogram(v.dropna(), bins=50)
    assert got.distribution.counts == list(counts) and got.distribution.bin_edges == pytest.approx(list(edges))
    b = found["b"]
    assert (b.rows, tuple(b.stats), b.anomalies.samples) == (1, (5.0, 5.0, 5.0, 5.0, 0.0, 5.0, 5.0), [])


@pytest.mark.parametrize("blocks", PLANS)
def test_text_report_equals_pandas(tables, blocks):
    df, rows = tables
    a = rows[rows["dataset"] == "a"]
    got = {r.dataset: r for r in traffic_report(df, RATE_SPEC.with_blocks(blocks), ["total_bytes_per_sec"]).collect()}["a"]
    v = a["total_bytes_per_sec"]
    assert tuple(got.statistics[0]) == ("total_bytes_per_sec", *[pytest.approx(x) for x in v.describe()])
    assert (got.total_errors, got.peak_value, got.peak_time) == (1200, 400.0, a.loc[v == 400.0, "timestamp"].min())
    means = v.groupby(a["timestamp"].dt.hour).mean()
    assert (got.peak_hour, got.peak_mean) == (means.idxmax(), pytest.approx(means.max()))
    assert [d.day_name for d in got.daily] == ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]
    odd = v[((v - v.mean()) / v.std()).abs() > 3]
    assert (got.anomaly_count, got.anomaly_mean, got.anomaly_max) == (len(odd), pytest.approx(odd.mean()), 400.0)


def test_sections_without_their_columns_are_null(tables):
    df, _ = tables
    got = {r.dataset: r for r in analysis_report(df.drop("total_bytes_per_sec", "z_score", "is_anomaly"), RATE_SPEC).collect()}["a"]
    assert got.rows == 1200 and got.period is not None
    assert [got[c] for c in ("stats", "peaks", "hourly", "daily", "anomalies", "distribution", "timeline")] == [None] * 7
