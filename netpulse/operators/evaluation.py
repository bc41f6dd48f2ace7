"""Forecast accuracy, forecast ensembles and forecast timing.

These operators accept any prediction table, whether it comes from a model,
a naive rule or a simulation, so they can be checked on predictions written
in SQL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netpulse.functions import add_micros
from netpulse.operators.stats import median_interval
from netpulse.spec import SeriesSpec


def regression_metrics(
    df: DataFrame, keys: Sequence[str], actual: str = "actual", predicted: str = "predicted", count_name: str = "n"
) -> DataFrame:
    """MSE, RMSE, MAE and R^2 per series over rows where both values exist.

    R^2 = 1 - MSE / population variance of the actuals; with constant actuals
    it is 1 for a perfect fit and 0 otherwise. A series with no such row keeps
    a row with NULL metrics.
    """
    a, p = F.col(actual), F.col(predicted)
    both = a.isNotNull() & p.isNotNull()
    e = F.when(both, a - p)
    aa = F.when(both, a)
    out = df.groupBy(*keys).agg(
        F.count(e).alias(count_name),
        F.avg(e * e).alias("mse"),
        F.avg(F.abs(e)).alias("mae"),
        F.var_pop(aa).alias("_var"),
        F.min(aa).alias("_lo"),
        F.max(aa).alias("_hi"),
    )
    const = F.col("_lo") == F.col("_hi")
    r2 = F.when(F.col(count_name) == 0, F.lit(None).cast("double")).when(
        const, F.when(F.col("mse") == 0, F.lit(1.0)).otherwise(F.lit(0.0))
    ).otherwise(F.lit(1.0) - F.try_divide(F.col("mse"), F.col("_var")))
    return out.select(
        *keys,
        F.col(count_name).cast("long").alias(count_name),
        "mse",
        F.sqrt("mse").alias("rmse"),
        "mae",
        r2.alias("r2"),
    )


def forecast_bands(paths: DataFrame, keys: Sequence[str], value: str = "value") -> DataFrame:
    """Per series and step over simulated paths: mean, population std, 5th and 95th percentile."""
    v = F.col(value)
    out = paths.groupBy(*keys, "t").agg(
        F.avg(v).alias("mean"),
        F.stddev_pop(v).alias("std"),
        F.percentile(v, [0.05, 0.95]).alias("_q"),
    )
    return out.select(
        *keys,
        F.col("t").cast("int").alias("t"),
        "mean",
        "std",
        F.col("_q")[0].cast("double").alias("lower_bound"),
        F.col("_q")[1].cast("double").alias("upper_bound"),
    )


def forecast_summary(forecast: DataFrame, keys: Sequence[str], value: str = "value") -> DataFrame:
    """Per series: number of steps, and min, mean and max of the forecast."""
    v = F.col(value)
    return forecast.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("steps"), F.min(v).alias("min"), F.avg(v).alias("mean"), F.max(v).alias("max")
    )


def residuals(joined: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """``residual = actual - predicted``; NULL when either is missing."""
    return joined.withColumn("residual", F.col(actual) - F.col(predicted))


def step_grid(steps: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(int(steps) - 1))).alias("t")


def future_timestamps(df: DataFrame, spec: SeriesSpec, steps: int = 24) -> DataFrame:
    """``last + floor((t + 1) * median step)`` for t = 0..steps-1.

    The step is the median gap between consecutive non-null times; series with
    fewer than two non-null times get no rows.
    """
    ts = F.col(spec.time_col)
    last = df.groupBy(*spec.keys).agg(F.max(ts).alias("_last"))
    med = median_interval(df, spec).filter(F.col("median_interval_us").isNotNull())
    base = last.join(med, on=list(spec.keys), how="inner")
    out = base.select(*spec.keys, "_last", "median_interval_us", step_grid(steps))
    offset = F.floor((F.col("t") + 1).cast("double") * F.col("median_interval_us")).cast("long")
    return out.select(*spec.keys, F.col("t").cast("int").alias("t"), add_micros("_last", offset).alias(spec.time_col))


def minute_steps(start: Column, t: Column) -> Column:
    """Fallback forecast times: one-minute steps from ``start``."""
    return add_micros(start, t.cast("long") * F.lit(60_000_000))


def history_with_forecast(
    history: DataFrame, forecast: DataFrame, keys: Sequence[str], bands: DataFrame | None = None
) -> DataFrame:
    """History and forecast on one time axis, labelled by ``kind``.

    ``history`` has keys, ``seq``, ``timestamp`` and ``value``; ``forecast``
    has keys, ``t``, ``timestamp`` and ``value``; optional ``bands`` (keys,
    ``t``, ``lower_bound``, ``upper_bound``) fill ``lower`` and ``upper`` of the
    forecast rows. History rows never carry a band.
    """
    keys = list(keys)
    h = history.select(*keys, F.lit("history").alias("kind"), F.col("seq").cast("long").alias("seq"), "timestamp", "value")
    f = forecast.select(*keys, F.lit("forecast").alias("kind"), F.col("t").cast("long").alias("seq"), "timestamp", "value")
    if bands is not None:
        b = bands.select(*keys, F.col("t").cast("long").alias("seq"), F.col("lower_bound").alias("lower"), F.col("upper_bound").alias("upper"))
        f = f.join(b, keys + ["seq"], "left")
    else:
        f = f.select("*", F.lit(None).cast("double").alias("lower"), F.lit(None).cast("double").alias("upper"))
    h = h.select("*", F.lit(None).cast("double").alias("lower"), F.lit(None).cast("double").alias("upper"))
    return h.unionByName(f)


def minmax_inverse(scaled_values: DataFrame, scaler: DataFrame, keys: Sequence[str], value: str = "scaled") -> DataFrame:
    """Scaled values mapped back with a stored scaler (``keys``, ``min``, ``max``); range 1 when equal."""
    from netpulse.operators.scaling import unscaled
    from netpulse.operators.series import attach

    out = attach(scaled_values, scaler.select(*keys, F.col("min").alias("_lo"), F.col("max").alias("_hi")), keys)
    return out.withColumn("restored", unscaled(F.col(value), F.col("_lo"), F.col("_hi"))).drop("_lo", "_hi")
