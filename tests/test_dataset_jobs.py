"""Model jobs and reports of chosen datasets, by value, on small built tables."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

import numpy as np
import pytest

from netpulse.jobs import forecasting, rates
from netpulse.operators.blocked import BlockPlan
from netpulse.sources.tables import RATE_SAMPLE_SCHEMA

START = datetime(2024, 3, 4)
SETTINGS = {"L": 16, "epochs": 1, "batch_size": 64, "datasets": ["a", "tiny"]}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Two long datasets and one that is too short; the rates are made up for the test."""
    rows = []
    for name, n in (("a", 1800), ("b", 1800), ("tiny", 10)):
        for j in range(n):
            sent, received = 100.0 + 50 * math.sin(j / 9), float(j % 37)
            values = {"dataset": name, "line_no": j + 1, "timestamp": START + timedelta(minutes=j), "errors": j % 2, "drops": 0}
            values |= {"bytes_sent_per_sec": sent, "bytes_recv_per_sec": received, "total_bytes_per_sec": sent + received}
            values |= {"packets_sent_per_sec": sent / 10, "packets_recv_per_sec": received / 10}
            rows.append(tuple(values[f.name] for f in RATE_SAMPLE_SCHEMA))
    path = str(tmp_path_factory.mktemp("rates"))
    spark.createDataFrame(rows, RATE_SAMPLE_SCHEMA).write.parquet(f"{path}/rate_samples.parquet")
    return path


def test_training_takes_settings_and_datasets(spark, folder):
    got = {r.dataset: r for r in forecasting.lstm_train(spark, folder, **SETTINGS).collect()}
    assert got.keys() == {"a", "tiny"}
    assert (got["a"].status, got["a"].epochs_run, got["tiny"].status) == ("ok", 1, "too_short")
    assert got["a"].n_train + got["a"].n_val == 288 - 16  # 360 rows are left after the longest lag


def test_samples_of_long_datasets_are_cut_in_groups(spark, folder, monkeypatch):
    plain = {(r.dataset, r.r): r for r in forecasting.training_samples(spark, folder, L=16).collect()}
    monkeypatch.setattr(forecasting, "choose_blocks", lambda *_: BlockPlan(group_rows=50))
    cut = forecasting.training_samples(spark, folder, L=16).collect()
    assert len(cut) == len(plain) > 0 and all(plain[r.dataset, r.r] == r for r in cut)


def test_stored_metrics_are_those_of_the_scores(spark, folder):
    scored = forecasting.lstm_score(spark, folder, **SETTINGS).toPandas()
    assert set(scored["dataset"]) == {"a"} and len(scored) == 72
    store = {r.dataset: r for r in forecasting.model_store(spark, folder, **SETTINGS).collect()}
    assert store["a"].mse == pytest.approx(((scored["actual"] - scored["predicted"]) ** 2).mean())
    assert store["tiny"].mse is None


def test_forecasts_continue_each_series(spark, folder):
    one = forecasting.recursive_forecast(spark, folder, steps=3, **SETTINGS).orderBy("t").collect()
    assert [r.timestamp for r in one] == [START + timedelta(minutes=1800 + k) for k in range(3)]
    written = forecasting.forecast_from_models(spark, folder, steps=3, **SETTINGS).toPandas().sort_values("timestamp")
    assert np.allclose(written["predicted_traffic"], [r.predicted_traffic for r in one])


def test_reports_cover_the_named_datasets(spark, folder):
    report = rates.traffic_report_cli(spark, folder, ["tiny"]).collect()
    assert [r.dataset for r in report] == ["tiny"]
    lines = report[0].report.splitlines()
    totals = [100.0 + 50 * math.sin(j / 9) + j for j in range(10)]
    assert "rows: 10" in lines and "total errors: 5" in lines
    assert "period: 2024-03-04 00:00:00 to 2024-03-04 00:09:00 (0.15 h)" in lines
    assert lines[lines.index("largest values:") + 1] == f"  2024-03-04 00:09:00  {max(totals):.2f}"
    assert f"  00  mean {np.mean(totals):.2f}  std {np.std(totals, ddof=1):.2f}  max {max(totals):.2f}" in lines
    dashboard = rates.analysis_report(spark, folder, ["b"]).collect()
    assert [(r.dataset, r.rows) for r in dashboard] == [("b", 360)]
    assert sum(dashboard[0].distribution.counts) == 360
