"""Clipping and scaling fitted per series.

Scalers are small tables, one row per series and column, so they can be
stored with a model and joined back for inference or inversion.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netpulse.operators.series import attach
from netpulse.spec import SeriesSpec

# Relative rank error of the approximate quantile sketch: 1 / accuracy.
APPROX_ACCURACY = 10_000


def quantile_cap(df: DataFrame, spec: SeriesSpec, q: float = 0.99, exact: bool = True) -> DataFrame:
    """Per series: ``cap`` = the q-quantile of its non-null values.

    ``exact`` uses linear interpolation between order statistics; it holds a
    series' distinct values in one buffer, or, with a block plan in the spec,
    ranks them in value blocks over many tasks. The approximate sketch returns
    one of the values within 1 / APPROX_ACCURACY of the rank and has bounded
    memory.
    """
    if exact and spec.blocks is not None:
        from netpulse.operators import blocked

        return blocked.exact_quantiles(df, spec, spec.value_col, [q]).withColumnRenamed("q0", "cap")
    v = F.col(spec.value_col)
    cap = F.percentile(v, q) if exact else F.percentile_approx(v, q, APPROX_ACCURACY)
    return df.groupBy(*spec.keys).agg(cap.cast("double").alias("cap"))


def clip_upper(v, cap):
    """``cap`` where ``v > cap``, else ``v``; NULL stays NULL (unlike ``least``)."""
    return F.when(v > cap, cap).otherwise(v)


def quantile_clip(df: DataFrame, spec: SeriesSpec, q: float = 0.99, exact: bool = True) -> DataFrame:
    """Adds ``cap`` and ``clipped``: values above the series' q-quantile are capped."""
    out = attach(df, quantile_cap(df, spec, q, exact), spec.keys)
    return out.withColumn("clipped", clip_upper(F.col(spec.value_col), F.col("cap")))


def minmax_fit(df: DataFrame, keys: Sequence[str], columns: Sequence[str], train=None) -> DataFrame:
    """Scaler table ``(keys, position, column, min, max)`` over the training rows."""
    rows = df.filter(train) if train is not None else df
    aggs = []
    for c in columns:
        aggs += [F.min(c).cast("double").alias(f"{c}__min"), F.max(c).cast("double").alias(f"{c}__max")]
    wide = rows.groupBy(*keys).agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(j).alias("position"),
                F.lit(c).alias("column"),
                F.col(f"{c}__min").alias("min"),
                F.col(f"{c}__max").alias("max"),
            )
            for j, c in enumerate(columns)
        ]
    )
    return wide.select(*keys, F.inline(entries))


def scaled(x, lo, hi):
    """(x - min) / (max - min), range taken as 1 when max = min; no clipping."""
    rng = F.when(hi == lo, F.lit(1.0)).otherwise(hi - lo)
    return (x - lo) / rng


def unscaled(y, lo, hi):
    rng = F.when(hi == lo, F.lit(1.0)).otherwise(hi - lo)
    return y * rng + lo


def long_values(df: DataFrame, ids: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """``(ids, column, x)``: one row per input row and column."""
    return df.select(
        *ids,
        F.inline(
            F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("x")) for c in columns])
        ),
    )


def minmax_scale_long(
    df: DataFrame, spec: SeriesSpec, columns: Sequence[str], scaler: DataFrame
) -> DataFrame:
    """Long form ``(keys, ties, column, scaled)`` against a fitted scaler table."""
    ids = list(spec.keys) + list(spec.tie_cols)
    longv = long_values(df, ids, columns)
    sc = scaler.select(*spec.keys, "column", F.col("min").alias("_lo"), F.col("max").alias("_hi"))
    out = attach(longv, sc, list(spec.keys) + ["column"])
    return out.select(*ids, "column", scaled(F.col("x"), F.col("_lo"), F.col("_hi")).alias("scaled"))


def standard_scale_long(df: DataFrame, spec: SeriesSpec, columns: Sequence[str]) -> DataFrame:
    """Long form ``(keys, ties, column, standardized)``.

    (x - mean) / population std over all non-null values; the deviation counts
    as 1 when all values are equal.
    """
    ids = list(spec.keys) + list(spec.tie_cols)
    longv = long_values(df, ids, columns)
    stats = longv.groupBy(*spec.keys, "column").agg(
        F.avg("x").alias("_mu"),
        F.stddev_pop("x").alias("_sd"),
        F.min("x").alias("_lo"),
        F.max("x").alias("_hi"),
    )
    out = attach(longv, stats, list(spec.keys) + ["column"])
    sd = F.when(F.col("_lo") == F.col("_hi"), F.lit(1.0)).otherwise(F.col("_sd"))
    return out.select(*ids, "column", ((F.col("x") - F.col("_mu")) / sd).alias("standardized"))
