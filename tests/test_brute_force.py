"""Jobs without a SQL statement, checked against plain NumPy and pandas versions."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

from netpulse.jobs import forecasting, matrices, rates


def test_model_features_are_the_thirteen_inputs(spark, sf001):
    got = [r.feature for r in rates.select_features(spark, sf001).orderBy("position").collect()]
    assert got == rates.MODEL_FEATURES


def _within_rank(values: np.ndarray, v: float, q: float) -> bool:
    s = np.sort(values)
    m = len(s)
    lo, hi = np.searchsorted(s, v, "left") + 1, np.searchsorted(s, v, "right")
    return hi >= lo and hi >= q * m - 0.01 * m and lo <= q * m + 0.01 * m


def test_approximate_quantiles_keep_their_rank_bound(spark, odd):
    raw = rates.rates(spark, odd).select("dataset", "line_no", "total_bytes_per_sec").toPandas()
    stats = rates.approx_summary_stats(spark, odd).toPandas()
    clip = rates.approx_quantile_clip(spark, odd).toPandas().merge(raw, on=["dataset", "line_no"])
    assert len(clip) == len(raw)
    for _, row in stats.iterrows():
        vals = raw.loc[raw.dataset == row.dataset, "total_bytes_per_sec"].dropna().to_numpy()
        assert row.n == len(vals)
        assert math.isclose(row["mean"], vals.mean(), rel_tol=1e-9)
        for q, name in ((0.5, "median"), (0.95, "p95"), (0.99, "p99")):
            assert _within_rank(vals, row[name], q)
        mine = clip[clip.dataset == row.dataset]
        caps = mine["cap"].unique()
        assert len(caps) == 1 and _within_rank(vals, caps[0], 0.99)
        both = mine.dropna(subset=["total_bytes_per_sec"])
        assert (both.clipped <= caps[0]).all()
        assert (both.clipped != both.total_bytes_per_sec).sum() <= 0.02 * len(vals) + 1
        assert mine.loc[mine.total_bytes_per_sec.isna(), "clipped"].isna().all()


def test_training_samples_are_scaled_windows(spark, sf001):
    L = 120
    samples = forecasting.training_samples(spark, sf001).toPandas()
    prepared = pd.read_parquet(forecasting.prepared_run(spark, sf001).prepared)
    for name, rows in prepared.groupby("dataset"):
        rows = rows.sort_values("i")
        X = np.stack(rows["x"].to_numpy())
        y = rows["y"].to_numpy()
        n, n_train = len(rows), int(rows["n_train"].iloc[0])
        got = samples[samples.dataset == name].sort_values("r")
        assert list(got["r"]) == list(range(L, n))
        m = max(0, n_train - L)
        k = math.floor(m * 0.9)
        want_split = ["train" if r - L < k else "val" if r < n_train else "test" for r in range(L, n)]
        assert list(got["split"]) == want_split
        for _, s in got.iloc[[0, len(got) // 2, len(got) - 1]].iterrows():
            r = int(s["r"])
            assert np.allclose(np.stack(s["x"]), X[r - L : r]) and math.isclose(s["y"], y[r])


def _backbone_pandas(series: pd.DataFrame) -> pd.DataFrame:
    out = []
    v = "total_bytes_per_sec"
    for net, g in series.groupby("network"):
        g = g.sort_values(["timestamp", "file_name"]).reset_index(drop=True)
        n = len(g)
        cap = np.percentile(g[v].dropna(), 99)
        g[v] = np.log1p(np.where(g[v] > cap, cap, g[v]))
        ts = g["timestamp"]
        g["hour"], g["day_of_week"], g["minute"] = ts.dt.hour, ts.dt.dayofweek, ts.dt.minute
        g["hour_sin"], g["hour_cos"] = np.sin(2 * np.pi * g.hour / 24), np.cos(2 * np.pi * g.hour / 24)
        g["day_sin"], g["day_cos"] = np.sin(2 * np.pi * g.day_of_week / 7), np.cos(2 * np.pi * g.day_of_week / 7)
        g["trend_index"] = np.arange(n) / n
        g["trend_index_sq"] = g.trend_index**2
        g[f"{v}_ma10"] = g[v].rolling(10, min_periods=1).mean()
        g[f"{v}_std10"] = g[v].rolling(10, min_periods=1).std().fillna(0.0)
        g[f"{v}_diff"] = g[v].diff().fillna(0.0)
        for k in (1, 4, 96):
            g[f"{v}_lag{k}"] = g[v].shift(k)
        g = g.dropna(subset=[f"{v}_lag{k}" for k in (1, 4, 96)]).reset_index(drop=True)
        x = g[v].dropna()
        z = (g[v] - x.mean()) / x.std() if len(x) >= 2 and x.min() < x.max() else pd.Series(np.nan, index=g.index)
        g["z_score"], g["is_anomaly"] = z, (z.abs() > 3).fillna(False)
        g = g.ffill().bfill()
        out.append(g)
    return pd.concat(out) if out else series.iloc[:0]


def test_backbone_preset_matches_pandas(spark, sf001):
    series = matrices.matrix_to_series(spark, sf001).toPandas()
    want = _backbone_pandas(series).sort_values(["network", "file_name"]).reset_index(drop=True)
    got = matrices.preprocess_backbone(spark, sf001).toPandas().sort_values(["network", "file_name"]).reset_index(drop=True)
    assert len(got) == len(want) > 0
    for c in got.columns:
        if c in ("network", "file_name", "timestamp", "is_anomaly"):
            assert list(got[c]) == list(want[c]), c
        else:
            assert np.allclose(got[c].astype(float), want[c].astype(float), rtol=1e-9, atol=1e-12), c


def test_sliding_sequences_are_the_rows_before_each_label(spark, odd, monkeypatch):
    from netpulse.operators import blocked

    L = 24
    raw = rates.rates(spark, odd).toPandas()
    raw["_null_ts"] = raw["timestamp"].isna()
    raw = raw.sort_values(["dataset", "_null_ts", "timestamp", "line_no"])
    feats = rates.SEQUENCE_FEATURES
    for forced in (False, True):
        if forced:
            monkeypatch.setattr(blocked, "SERIES_ROWS_LIMIT", 0)
            monkeypatch.setattr(blocked, "DEFAULT_PLAN", blocked.BlockPlan(block_seconds=60, group_rows=500))
        got = rates.sliding_sequences(spark, odd, L).toPandas()
        for name, rows in raw.groupby("dataset", sort=False):
            X = rows[feats].astype(float).to_numpy()
            y = rows["total_bytes_per_sec"].to_numpy(dtype=float)
            mine = got[got.dataset == name].sort_values("j")
            assert list(mine["j"]) == list(range(len(rows) - L))
            for _, s in mine.iloc[[0, len(mine) // 3, len(mine) - 1]].iterrows():
                j = int(s["j"])
                want = X[j : j + L]
                have = np.array([[np.nan if v is None else v for v in r] for r in s["x"]], dtype=float)
                assert np.allclose(have, want, equal_nan=True)
                assert (np.isnan(y[j + L]) and (s["y"] is None or np.isnan(s["y"]))) or math.isclose(s["y"], y[j + L])
                assert s["label_line_no"] == rows["line_no"].iloc[j + L]
