"""Z-score anomaly detection per series.

``z = (v - mean) / sample std`` over the series' non-null values;
``is_anomaly = |z| > threshold`` strictly, false where z is undefined. z is
undefined for a missing value, a series with fewer than two values, and a
series whose values are all equal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netpulse.functions import micros_between, micros_since_epoch, zscore
from netpulse.operators.series import attach, value_stats
from netpulse.spec import SeriesSpec


def _flag(threshold: float):
    return F.coalesce(F.abs(F.col("z_score")) > F.lit(float(threshold)), F.lit(False))


def zscore_anomalies(df: DataFrame, spec: SeriesSpec, threshold: float = 3.0) -> DataFrame:
    """Adds ``z_score`` and ``is_anomaly`` from a grouped pass joined back.

    The statistics are a partial aggregate per series; the rows themselves are
    not shuffled when the per-series table is small enough to broadcast.
    """
    v = spec.value_col
    if v not in df.columns:
        return df
    stats = value_stats(df, spec.keys, v, prefix="_z")
    out = attach(df, stats, spec.keys)
    z = zscore(F.col(v), F.col("_zmean"), F.col("_zstd"), F.col("_zlo"), F.col("_zhi"), F.col("_zcnt"))
    out = out.withColumn("z_score", z).withColumn("is_anomaly", _flag(threshold))
    return out.drop("_zcnt", "_zmean", "_zstd", "_zlo", "_zhi")


def zscore_in_series(df: DataFrame, spec: SeriesSpec, threshold: float = 3.0) -> DataFrame:
    """The same columns from whole-series window aggregates.

    Used inside preprocessing plans whose rows are already partitioned by the
    series keys, so no second pass over the input is needed. With a block
    plan the grouped form is used, which never gathers a series in one task.
    """
    v = spec.value_col
    if v not in df.columns:
        return df
    if spec.blocks is not None:
        return zscore_anomalies(df, spec, threshold)
    w = spec.group()
    col = F.col(v)
    z = zscore(
        col,
        F.avg(col).over(w),
        F.stddev_samp(col).over(w),
        F.min(col).over(w),
        F.max(col).over(w),
        F.count(col).over(w),
    )
    return df.withColumn("z_score", z).withColumn("is_anomaly", _flag(threshold))


def anomaly_split(df: DataFrame) -> DataFrame:
    """``kind`` = 'anomaly' for flagged rows, 'normal' otherwise."""
    return df.withColumn("kind", F.when(F.col("is_anomaly"), "anomaly").otherwise("normal"))


def anomaly_summary(df: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Per series: anomaly count, share of all rows, mean and max of anomalous values."""
    v, flag = F.col(spec.value_col), F.col("is_anomaly")
    return df.groupBy(*spec.keys).agg(
        F.count_if(flag).cast("long").alias("anomaly_count"),
        F.try_divide(F.count_if(flag).cast("double"), F.count(F.lit(1)).cast("double")).alias(
            "anomaly_ratio"
        ),
        F.avg(F.when(flag, v)).alias("anomaly_mean"),
        F.max(F.when(flag, v)).alias("anomaly_max"),
    )


def incidents(df: DataFrame, spec: SeriesSpec, by: str = "host", member: str = "interface", quiet_seconds: float = 600) -> DataFrame:
    """Group anomalous rows that follow one another closely into incidents.

    ``df`` has ``z_score`` and ``is_anomaly``. Within each ``by``, whatever its
    ``member``, an anomalous row at most ``quiet_seconds`` after the one before
    it belongs to the same incident. Rows without a time are left out.

    Rows in one slot of ``quiet_seconds`` always belong together, so they are
    aggregated first: one task then orders a host's slots, whose number depends
    on the time covered and not on the rows.
    """
    ts, quiet = F.col(spec.time_col), max(0, round(quiet_seconds * 1e6))
    slot = F.floor(micros_since_epoch(ts) / F.lit(max(1, quiet)))
    slots = df.where(F.col("is_anomaly") & ts.isNotNull()).groupBy(by, slot.alias("_slot")).agg(
        F.min(ts).alias("started_at"),
        F.max(ts).alias("ended_at"),
        F.count(F.lit(1)).alias("n_samples"),
        F.collect_set(member).alias("_members"),
        F.max(F.abs("z_score")).alias("max_abs_z"),
        F.max(spec.value_col).alias("_peak"),
    )
    order = Window.partitionBy(by).orderBy("_slot")
    apart = F.coalesce(micros_between(F.lag("ended_at").over(order), "started_at") > quiet, F.lit(True))
    numbered = slots.withColumn("_new", apart.cast("int")).withColumn("_incident", F.sum("_new").over(order))
    return numbered.groupBy(by, "_incident").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("n_samples").alias("n_samples"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("_members")))).alias(f"{member}s"),
        F.max("max_abs_z").alias("max_abs_z"),
        F.max("_peak").alias("peak_bytes_per_sec"),
    ).drop("_incident")
