"""The two preprocessing presets as one lazy plan each.

The order of steps is part of the result: rolling features see the warm-up
rows, the z-score statistics do not, and filling comes last, so an undefined
z-score ends up filled. Every order-dependent step uses the same series
window, so the whole preset costs one shuffle by the series keys and one
sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netpulse.operators import blocked
from netpulse.operators.anomalies import zscore_anomalies, zscore_in_series
from netpulse.operators.features import (
    BACKBONE_LAGS,
    DEFAULT_LAGS,
    calendar_features,
    cyclical_features,
    drop_lag_warmup,
    fill_missing,
    lag_features,
    log1p_transform,
    statistical_features,
    trend_index,
)
from netpulse.operators.scaling import clip_upper
from netpulse.spec import SeriesSpec


class MissingColumnError(ValueError):
    """A step needs a column the input does not have."""


# The size check lives with the blocked plan; presets use it through here too.
choose_blocks = blocked.choose_blocks


def preprocess_default(
    df: DataFrame,
    spec: SeriesSpec,
    add_features: bool = True,
    detect_anomaly: bool = True,
    lags: Sequence[int] = DEFAULT_LAGS,
    window_size: int = 10,
    threshold: float = 3.0,
    blocks: blocked.BlockPlan | None = None,
) -> DataFrame:
    """Calendar, cyclical, rolling, lag and anomaly features, then filling.

    With the default lags a series needs more than 1,440 rows to keep any.
    Steps whose column is missing are skipped. With ``blocks`` a long series
    is processed in blocks over many tasks (same result).
    """
    blocks = blocks if blocks is not None else spec.blocks
    if blocks is not None:
        return _preprocess_default_blocked(df, spec, blocks, add_features, detect_anomaly, lags, window_size, threshold)
    out = df
    if add_features:
        out = calendar_features(out, spec)
        out = cyclical_features(out, spec)
        out = statistical_features(out, spec, window_size)
        out = lag_features(out, spec, lags)
        out = drop_lag_warmup(out)
    if detect_anomaly:
        out = zscore_in_series(out, spec, threshold)
    return fill_missing(out, spec)


def preprocess_backbone(
    df: DataFrame,
    spec: SeriesSpec,
    q: float = 0.99,
    lags: Sequence[int] = BACKBONE_LAGS,
    window_size: int = 10,
    threshold: float = 3.0,
    blocks: blocked.BlockPlan | None = None,
) -> DataFrame:
    """The 15-minute preset: clip at the series' p99, log1p, features, anomalies, fill.

    The target ends up in log space; :func:`netpulse.operators.features.expm1_restore`
    undoes it. Raises when the target column is missing.
    """
    v = spec.value_col
    if v not in df.columns:
        raise MissingColumnError(f"column '{v}' is required by the 15-minute preset")
    blocks = blocks if blocks is not None else spec.blocks
    if blocks is not None:
        return _preprocess_backbone_blocked(df, spec, blocks, q, lags, window_size, threshold)
    cap = F.percentile(F.col(v), q).over(Window.partitionBy(*spec.keys))
    out = df.withColumn(v, clip_upper(F.col(v), cap))
    out = log1p_transform(out, v)
    out = calendar_features(out, spec)
    out = cyclical_features(out, spec)
    out = trend_index(out, spec)
    out = statistical_features(out, spec, window_size)
    out = lag_features(out, spec, lags)
    out = drop_lag_warmup(out)
    out = zscore_in_series(out, spec, threshold)
    return fill_missing(out, spec)


def _preprocess_default_blocked(
    df: DataFrame,
    spec: SeriesSpec,
    plan: blocked.BlockPlan,
    add_features: bool,
    detect_anomaly: bool,
    lags: Sequence[int],
    window_size: int,
    threshold: float,
) -> DataFrame:
    """The default preset with positions, look-backs and fills computed in blocks."""
    v = spec.value_col
    out = blocked.positions(df, spec, plan, "_i", None)
    if add_features:
        out = calendar_features(out, spec)
        out = cyclical_features(out, spec)
        if v in out.columns:
            out = blocked.lookback_features(out, spec, plan, lags, window_size, "_i")
        out = drop_lag_warmup(out)
    if detect_anomaly:
        out = zscore_anomalies(out, spec, threshold)
    keep = set(spec.keys) | set(spec.tie_cols) | {"_i", "_g"}
    out = blocked.fill_missing(out, spec, plan, [c for c in out.columns if c not in keep], "_i")
    return out.select(*[c for c in out.columns if c not in ("_i", "_g")])


def _preprocess_backbone_blocked(
    df: DataFrame,
    spec: SeriesSpec,
    plan: blocked.BlockPlan,
    q: float,
    lags: Sequence[int],
    window_size: int,
    threshold: float,
) -> DataFrame:
    """The 15-minute preset with the cap as a grouped percentile and every
    order-dependent step computed in blocks."""
    from netpulse.operators.scaling import quantile_cap
    from netpulse.operators.series import attach

    v = spec.value_col
    capped = attach(df, quantile_cap(df, spec.with_blocks(plan), q).withColumnRenamed("cap", "_cap"), spec.keys)
    out = capped.withColumn(v, clip_upper(F.col(v), F.col("_cap"))).drop("_cap")
    out = log1p_transform(out, v)
    out = blocked.positions(out, spec, plan, "_i", "_n")
    out = calendar_features(out, spec)
    out = cyclical_features(out, spec)
    t = F.col("_i").cast("double") / F.col("_n").cast("double")
    out = out.withColumn("trend_index", t).withColumn("trend_index_sq", t * t).drop("_n")
    out = blocked.lookback_features(out, spec, plan, lags, window_size, "_i")
    out = drop_lag_warmup(out)
    out = zscore_anomalies(out, spec, threshold)
    keep = set(spec.keys) | set(spec.tie_cols) | {"_i", "_g"}
    out = blocked.fill_missing(out, spec, plan, [c for c in out.columns if c not in keep], "_i")
    return out.select(*[c for c in out.columns if c not in ("_i", "_g")])
