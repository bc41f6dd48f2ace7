"""Feature columns for rate series: calendar, cyclical, rolling, lag, trend, fill.

Windows count rows, not time: a lag of 60 is the value 60 rows earlier,
whatever the sampling step. All steps take a :class:`SeriesSpec` and keep the
input columns, so they chain with ``DataFrame.transform``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netpulse.functions import (
    BYTES_PER_MB,
    BYTES_PER_SEC_PER_KBPS,
    cyclical,
    weekday_monday0,
    zero_of,
)
from netpulse.operators.series import with_position, with_series_count
from netpulse.spec import SeriesSpec

DEFAULT_LAGS = (1, 5, 60, 1440)
BACKBONE_LAGS = (1, 4, 96)


def calendar_features(df: DataFrame, spec: SeriesSpec) -> DataFrame:
    """``hour``, ``day_of_week`` (Monday = 0) and ``minute`` of the zone-less time."""
    ts = F.col(spec.time_col)
    return df.select(
        "*",
        F.hour(ts).cast("int").alias("hour"),
        weekday_monday0(ts).cast("int").alias("day_of_week"),
        F.minute(ts).cast("int").alias("minute"),
    )


def cyclical_features(df: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Sine and cosine of the whole hour (period 24) and weekday (period 7)."""
    ts = F.col(spec.time_col)
    hour = F.col("hour") if "hour" in df.columns else F.hour(ts)
    day = F.col("day_of_week") if "day_of_week" in df.columns else weekday_monday0(ts)
    hs, hc = cyclical(hour, 24)
    ds, dc = cyclical(day, 7)
    return df.select(
        "*", hs.alias("hour_sin"), hc.alias("hour_cos"), ds.alias("day_sin"), dc.alias("day_cos")
    )


def _blocked_lookback(df: DataFrame, spec: SeriesSpec, h: int, build) -> DataFrame:
    from netpulse.operators import blocked

    return blocked.lookback(df, spec, spec.blocks, h, build)


def rolling_mean(df: DataFrame, spec: SeriesSpec, size: int = 10) -> DataFrame:
    """``<v>_ma<size>``: mean of the non-null values of this and ``size - 1`` earlier rows."""
    v = spec.value_col
    if v not in df.columns:
        return df
    name = f"{v}_ma{size}"
    if spec.blocks is not None:
        return _blocked_lookback(df, spec, size - 1, lambda w: [F.avg(v).over(w.rowsBetween(1 - size, 0)).alias(name)])
    return df.withColumn(name, F.avg(v).over(spec.rows(1 - size, 0)))


def rolling_std(df: DataFrame, spec: SeriesSpec, size: int = 10) -> DataFrame:
    """``<v>_std<size>``: sample std over the same frame, 0 when undefined."""
    v = spec.value_col
    if v not in df.columns:
        return df
    name = f"{v}_std{size}"
    if spec.blocks is not None:
        return _blocked_lookback(
            df, spec, size - 1,
            lambda w: [F.coalesce(F.stddev_samp(v).over(w.rowsBetween(1 - size, 0)), F.lit(0.0)).alias(name)],
        )
    std = F.stddev_samp(v).over(spec.rows(1 - size, 0))
    return df.withColumn(name, F.coalesce(std, F.lit(0.0)))


def first_diff(df: DataFrame, spec: SeriesSpec) -> DataFrame:
    """``<v>_diff``: v minus the previous row's v, 0 when either is missing."""
    v = spec.value_col
    if v not in df.columns:
        return df
    if spec.blocks is not None:
        return _blocked_lookback(
            df, spec, 1, lambda w: [F.coalesce(F.col(v) - F.lag(v, 1).over(w), F.lit(0.0)).alias(f"{v}_diff")]
        )
    diff = F.col(v) - F.lag(v, 1).over(spec.window())
    return df.withColumn(f"{v}_diff", F.coalesce(diff, F.lit(0.0)))


def statistical_features(df: DataFrame, spec: SeriesSpec, size: int = 10) -> DataFrame:
    return first_diff(rolling_std(rolling_mean(df, spec, size), spec, size), spec)


def lag_features(df: DataFrame, spec: SeriesSpec, lags: Sequence[int] = DEFAULT_LAGS) -> DataFrame:
    """``<v>_lag<k>``: v of the row k positions earlier in the series."""
    v = spec.value_col
    if v not in df.columns:
        return df
    if spec.blocks is not None:
        return _blocked_lookback(
            df, spec, max(lags), lambda w: [F.lag(v, int(k)).over(w).alias(f"{v}_lag{k}") for k in lags]
        )
    w = spec.window()
    return df.select("*", *[F.lag(v, int(k)).over(w).alias(f"{v}_lag{k}") for k in lags])


def lag_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if "_lag" in c]


def drop_lag_warmup(df: DataFrame) -> DataFrame:
    """Drop rows with a NULL in any lag column: the warm-up and rows that look back at a gap."""
    cols = lag_columns(df)
    return df.dropna(subset=cols) if cols else df


def trend_index(df: DataFrame, spec: SeriesSpec) -> DataFrame:
    """``trend_index = i / n`` in [0, 1) and its square; n counts every row."""
    out = with_series_count(with_position(df, spec, "_i"), spec, "_n")
    t = F.col("_i").cast("double") / F.col("_n").cast("double")
    return out.withColumn("trend_index", t).withColumn(
        "trend_index_sq", F.col("trend_index") * F.col("trend_index")
    ).drop("_i", "_n")


def fill_missing(
    df: DataFrame, spec: SeriesSpec, columns: Sequence[str] | None = None
) -> DataFrame:
    """Forward fill, then backward fill, then 0 (false for booleans).

    After a forward fill only the leading gap of a series can still be NULL,
    and the nearest later value for all of it is the series' first non-null
    value, so the backward fill is an unbounded frame computed once per
    series instead of a reversed running frame per row. Columns of other
    types (timestamps, strings) are forward and backward filled only.
    """
    skip = set(spec.keys) | set(spec.tie_cols)
    cols = [c for c in (columns if columns is not None else df.columns) if c not in skip]
    if spec.blocks is not None:
        from netpulse.operators import blocked

        rows = blocked.positions(df, spec, spec.blocks, "_i", None)
        return blocked.fill_missing(rows, spec, spec.blocks, cols, "_i").drop("_i", "_g")
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    running, whole = spec.running(), spec.whole()
    exprs = []
    for c in df.columns:
        if c not in cols:
            exprs.append(F.col(c))
            continue
        parts = [F.col(c), F.last(c, True).over(running), F.first(c, True).over(whole)]
        zero = zero_of(types[c])
        if zero is not None:
            parts.append(zero)
        exprs.append(F.coalesce(*parts).alias(c))
    return df.select(*exprs)


def log1p_transform(df: DataFrame, column: str) -> DataFrame:
    """Replace ``column`` by ln(1 + value); NULL at or below -1 and for NULL."""
    v = F.col(column)
    return df.withColumn(column, F.when(v > -1.0, F.log1p(v)))


def expm1_restore(df: DataFrame, column: str, name: str | None = None) -> DataFrame:
    """Undo :func:`log1p_transform`: exp(v) - 1."""
    return df.withColumn(name or column, F.expm1(F.col(column)))


def unit_convert(df: DataFrame, column: str = "total_bytes_per_sec") -> DataFrame:
    """Adds the value in kbps (bytes/s / 125) and in MB/s (bytes/s / 1,048,576)."""
    v = F.col(column)
    return df.select(
        "*",
        (v / F.lit(float(BYTES_PER_SEC_PER_KBPS))).alias("total_kbps"),
        (v / F.lit(float(BYTES_PER_MB))).alias("total_mb_per_sec"),
    )


# Metrics the timeline chart draws, in the order it draws them.
TIMELINE_METRICS = [
    "bytes_sent_per_sec",
    "bytes_recv_per_sec",
    "total_bytes_per_sec",
    "packets_sent_per_sec",
    "packets_recv_per_sec",
]


def timeline_series(df: DataFrame, ids: Sequence[str], time_col: str = "timestamp") -> DataFrame:
    """Long table of the plotted metrics that exist: one row per sample and metric."""
    metrics = [m for m in TIMELINE_METRICS if m in df.columns]
    return df.unpivot(list(ids) + [time_col], metrics, "metric", "value").select(
        *ids, "metric", time_col, "value"
    )

