"""Descriptive statistics, profiles, distributions and rankings per series.

All of these are grouped aggregates: Spark computes partial results on the
map side and shuffles only one buffer per series and task. Exact quantiles
(``percentile``) hold a series' distinct values in one buffer; the ``approx``
variants use a bounded sketch instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netpulse.functions import BYTES_PER_MB, WEEKDAY_LABELS, micros_between, pearson, weekday_monday0
from netpulse.operators.scaling import APPROX_ACCURACY
from netpulse.operators.series import attach, clamp
from netpulse.spec import SeriesSpec


def sample_std_or_zero(v: Column) -> Column:
    """Sample std; 0 when fewer than two values (a lone value has no spread)."""
    return F.coalesce(F.stddev_samp(v), F.lit(0.0))


def dataset_profile(df: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Row count, first and last non-null time and the time covered."""
    ts = F.col(spec.time_col)
    return df.groupBy(*spec.keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(ts).alias("start_time"),
        F.max(ts).alias("end_time"),
    ).withColumn("duration_us", micros_between("start_time", "end_time"))


def summary_stats(df: DataFrame, spec: SeriesSpec, exact: bool = True) -> DataFrame:
    """min, max, mean, median, sample std (0 for one value), p95 and p99."""
    v = F.col(spec.value_col)
    qs = [0.5, 0.95, 0.99]
    blocked_exact = exact and spec.blocks is not None
    pct = F.percentile(v, qs) if exact else F.percentile_approx(v, qs, APPROX_ACCURACY)
    out = df.groupBy(*spec.keys).agg(
        F.count(v).alias("n"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
        F.avg(v).alias("mean"),
        *([] if blocked_exact else [pct.alias("_q")]),
        F.stddev_samp(v).alias("_std"),
    )
    if blocked_exact:
        from netpulse.operators import blocked

        q = blocked.exact_quantiles(df, spec, spec.value_col, qs)
        out = out.join(q.select(*spec.keys, F.array("q0", "q1", "q2").alias("_q")), list(spec.keys), "left")
    std = F.when(F.col("n") == 1, F.lit(0.0)).otherwise(F.col("_std"))
    return out.select(
        *spec.keys,
        "n",
        "min",
        "max",
        "mean",
        F.col("_q")[0].cast("double").alias("median"),
        std.alias("std"),
        F.col("_q")[1].cast("double").alias("p95"),
        F.col("_q")[2].cast("double").alias("p99"),
    )


def describe_columns(df: DataFrame, spec: SeriesSpec, columns: Sequence[str]) -> DataFrame:
    """Per series and column: count, mean, sample std, min, quartiles and max.

    One aggregate over all columns, then one row per column, so the input is
    not multiplied before the shuffle.
    """
    blocked_q = spec.blocks is not None
    aggs = []
    for c in columns:
        v = F.col(c)
        aggs += [
            F.count(v).alias(f"{c}__count"),
            F.avg(v).alias(f"{c}__mean"),
            F.stddev_samp(v).alias(f"{c}__std"),
            F.min(v).alias(f"{c}__min"),
            *([] if blocked_q else [F.percentile(v, [0.25, 0.5, 0.75]).alias(f"{c}__q")]),
            F.max(v).alias(f"{c}__max"),
        ]
    wide = df.groupBy(*spec.keys).agg(*aggs)
    if blocked_q:
        from netpulse.operators import blocked

        for c in columns:
            q = blocked.exact_quantiles(df, spec, c, [0.25, 0.5, 0.75])
            wide = wide.join(q.select(*spec.keys, F.array("q0", "q1", "q2").alias(f"{c}__q")), list(spec.keys), "left")
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("metric"),
                F.col(f"{c}__count").alias("count"),
                F.col(f"{c}__mean").alias("mean"),
                F.col(f"{c}__std").alias("std"),
                F.col(f"{c}__min").cast("double").alias("min"),
                F.col(f"{c}__q")[0].cast("double").alias("p25"),
                F.col(f"{c}__q")[1].cast("double").alias("p50"),
                F.col(f"{c}__q")[2].cast("double").alias("p75"),
                F.col(f"{c}__max").cast("double").alias("max"),
            )
            for c in columns
        ]
    )
    return wide.select(*spec.keys, F.inline(rows))


def column_totals(df: DataFrame, spec: SeriesSpec, columns=("errors", "drops")) -> DataFrame:
    """Sums of the given columns, NULLs skipped, 0 when there is nothing to add."""
    return df.groupBy(*spec.keys).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(f"total_{c}") for c in columns]
    )


def hourly_profile(df: DataFrame, spec: SeriesSpec, anomalies: bool = False) -> DataFrame:
    """Per series and hour of day that occurs: rows, mean, sample std (0 below two values), max."""
    v = F.col(spec.value_col)
    aggs = [
        F.count(F.lit(1)).alias("rows"),
        F.avg(v).alias("mean"),
        sample_std_or_zero(v).alias("std"),
        F.max(v).alias("max"),
    ]
    if anomalies:
        aggs.append(F.count_if(F.col("is_anomaly")).cast("long").alias("anomalies"))
    return (
        df.filter(F.col(spec.time_col).isNotNull())
        .groupBy(*spec.keys, F.hour(spec.time_col).cast("int").alias("hour"))
        .agg(*aggs)
    )


def weekday_profile(df: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Per series and weekday (Monday = 0) that occurs: label, mean, sample std, max."""
    v = F.col(spec.value_col)
    labels = F.array(*[F.lit(s) for s in WEEKDAY_LABELS])
    out = (
        df.filter(F.col(spec.time_col).isNotNull())
        .groupBy(*spec.keys, weekday_monday0(spec.time_col).cast("int").alias("day_of_week"))
        .agg(F.avg(v).alias("mean"), sample_std_or_zero(v).alias("std"), F.max(v).alias("max"))
    )
    return out.select(
        *spec.keys,
        "day_of_week",
        F.element_at(labels, F.col("day_of_week") + 1).alias("day_name"),
        "mean",
        "std",
        "max",
    )


def histogram(df: DataFrame, spec: SeriesSpec, bins: int = 50, ranges: DataFrame | None = None) -> DataFrame:
    """Equal-width bins over [min, max] per series, empty bins kept.

    ``bins`` is clamped to 2..200; a constant series spans v +- 0.5. Edges are
    ``b * ((hi - lo) / bins) + lo`` and the last edge is ``hi``; a bin holds
    edge_b <= v < edge_{b+1}, the last bin also v = hi. The bin index from the
    division is corrected against those exact edges, which is where
    ``width_bucket`` and a plain floor disagree with NumPy. ``ranges`` has each
    series' ``min`` and ``max`` where they are known already, which saves a pass.
    """
    nb = clamp(bins, 2, 200)
    v = F.col(spec.value_col)
    if ranges is None:
        ranges = df.groupBy(*spec.keys).agg(F.min(v).alias("min"), F.max(v).alias("max"))
    bounds = ranges.select(*spec.keys, F.col("min").alias("_lo0"), F.col("max").alias("_hi0")).filter(F.col("_lo0").isNotNull())
    same = F.col("_lo0") == F.col("_hi0")
    bounds = bounds.select(
        *spec.keys,
        F.when(same, F.col("_lo0") - 0.5).otherwise(F.col("_lo0")).alias("_lo"),
        F.when(same, F.col("_hi0") + 0.5).otherwise(F.col("_hi0")).alias("_hi"),
    ).withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(float(nb)))

    def edge(b: Column) -> Column:
        return F.when(b >= nb, F.col("_hi")).otherwise(b.cast("double") * F.col("_w") + F.col("_lo"))

    vals = attach(df.filter(v.isNotNull()).select(*spec.keys, v.alias("_v")), bounds, spec.keys, "inner")
    b0 = F.floor((F.col("_v") - F.col("_lo")) / F.col("_w")).cast("int")
    b0 = F.least(F.greatest(b0, F.lit(0)), F.lit(nb - 1))
    vals = vals.withColumn("_b", b0)
    b = F.col("_b")
    b = F.when(F.col("_v") < edge(b), b - 1).when(
        (F.col("_v") >= edge(b + 1)) & (b < nb - 1), b + 1
    ).otherwise(b)
    counts = vals.withColumn("bin", F.least(F.greatest(b, F.lit(0)), F.lit(nb - 1))).groupBy(
        *spec.keys, "bin"
    ).agg(F.count(F.lit(1)).alias("count"))
    grid = bounds.select(*spec.keys, "_lo", "_hi", "_w", F.explode(F.sequence(F.lit(0), F.lit(nb - 1))).alias("bin"))
    grid = grid.select(
        *spec.keys,
        F.col("bin").cast("int").alias("bin"),
        edge(F.col("bin")).alias("lower"),
        edge(F.col("bin") + 1).alias("upper"),
    ).withColumn("mid", (F.col("lower") + F.col("upper")) / 2.0)
    out = attach(grid, counts, list(spec.keys) + ["bin"], "left")
    return out.select(*spec.keys, "bin", "lower", "upper", "mid", F.coalesce("count", F.lit(0)).cast("long").alias("count"))


def boxplot_stats(df: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Quartiles, whiskers at the furthest values within 1.5 IQR, and outlier counts."""
    v = F.col(spec.value_col)
    vals = df.filter(v.isNotNull())
    if spec.blocks is not None:
        from netpulse.operators import blocked

        quart = blocked.exact_quantiles(vals, spec, spec.value_col, [0.25, 0.5, 0.75]).filter(F.col("q0").isNotNull())
        quart = quart.select(*spec.keys, F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3"))
    else:
        quart = vals.groupBy(*spec.keys).agg(F.percentile(v, [0.25, 0.5, 0.75]).alias("_q")).select(
            *spec.keys,
            F.col("_q")[0].cast("double").alias("q1"),
            F.col("_q")[1].cast("double").alias("median"),
            F.col("_q")[2].cast("double").alias("q3"),
        )
    quart = quart.withColumn("iqr", F.col("q3") - F.col("q1"))
    j = attach(vals.select(*spec.keys, v.alias("_v")), quart, spec.keys, "inner")
    lo_fence = F.col("q1") - 1.5 * F.col("iqr")
    hi_fence = F.col("q3") + 1.5 * F.col("iqr")
    whisk = j.groupBy(*spec.keys, "q1", "median", "q3", "iqr").agg(
        F.min(F.when(F.col("_v") >= lo_fence, F.col("_v"))).alias("whisker_low"),
        F.max(F.when(F.col("_v") <= hi_fence, F.col("_v"))).alias("whisker_high"),
    )
    j2 = attach(j.select(*spec.keys, "_v"), whisk, spec.keys, "inner")
    return j2.groupBy(*spec.keys, "q1", "median", "q3", "iqr", "whisker_low", "whisker_high").agg(
        F.count_if(F.col("_v") < F.col("whisker_low")).cast("long").alias("outliers_low"),
        F.count_if(F.col("_v") > F.col("whisker_high")).cast("long").alias("outliers_high"),
    )


def correlation_matrix(df: DataFrame, spec: SeriesSpec, columns: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair, diagonal included, in one aggregate pass.

    r is NULL when fewer than two rows have both values or either column is
    constant over them. Each row gives one entry for each unordered pair, so a
    pair's count, means and co-moments are one state, merged before the
    shuffle, and the plan stays small however many columns there are.
    """
    cols = list(columns)
    values = [F.col(c).cast("double") for c in cols]
    entries = [
        F.struct(F.lit(i).alias("_a"), F.lit(j).alias("_b"), values[i].alias("_x"), values[j].alias("_y"))
        for i in range(len(cols)) for j in range(i, len(cols))
    ]
    pairs = df.select(*spec.keys, F.inline(F.array(*entries))).groupBy(*spec.keys, "_a", "_b").agg(pearson("_x", "_y").alias("r"))
    a, b = F.col("_a"), F.col("_b")
    both = F.when(a == b, F.array(F.struct(a, b))).otherwise(F.array(F.struct(a, b), F.struct(b.alias("_a"), a.alias("_b"))))
    r = F.when((a == b) & F.col("r").isNotNull(), 1.0).otherwise(F.col("r"))
    names = F.lit(cols)
    mirrored = pairs.select(*spec.keys, r.alias("r"), F.explode(both).alias("_p"))
    return mirrored.select(*spec.keys, F.get(names, "_p._a").alias("col_a"), F.get(names, "_p._b").alias("col_b"), "r")


def time_gaps(df: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Gaps in microseconds between consecutive non-null times, repeats kept."""
    ts = F.col(spec.time_col)
    present = df.filter(ts.isNotNull())
    if spec.blocks is not None:
        from netpulse.operators import blocked

        gaps = blocked.lookback(
            present.select(*spec.keys, *spec.tie_cols, spec.time_col), spec, spec.blocks, 1,
            lambda w: [micros_between(F.lag(ts).over(w), ts).alias("gap")],
        )
        return gaps.select(*spec.keys, "gap").filter(F.col("gap").isNotNull())
    w = Window.partitionBy(*spec.keys).orderBy(ts)
    return present.select(*spec.keys, micros_between(F.lag(ts).over(w), ts).alias("gap")).filter(
        F.col("gap").isNotNull()
    )


def median_interval(df: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Per series: number of gaps and the median gap (mean of the middle two when even)."""
    names = df.select(*spec.keys).distinct()
    gaps, size = time_gaps(df, spec), F.count(F.lit(1)).alias("gaps")
    if spec.blocks is not None:
        from netpulse.operators import blocked

        middle = blocked.exact_quantiles(gaps, spec, "gap", [0.5]).withColumnRenamed("q0", "median_interval_us")
        med = gaps.groupBy(*spec.keys).agg(size).join(middle, list(spec.keys))
    else:
        med = gaps.groupBy(*spec.keys).agg(size, F.median("gap").cast("double").alias("median_interval_us"))
    out = names.join(med, on=list(spec.keys), how="left")
    return out.select(*spec.keys, F.coalesce("gaps", F.lit(0)).cast("long").alias("gaps"), "median_interval_us")


def order_key(spec: SeriesSpec) -> list[Column]:
    return [F.col(spec.time_col).asc_nulls_last()] + [F.col(c).asc() for c in spec.tie_cols]


def top_peaks(df: DataFrame, spec: SeriesSpec, k: int = 10) -> DataFrame:
    """The k largest values per series; the earlier row wins a tie.

    A row-number filter over a window lets Spark keep only the top k of each
    series per task before the shuffle.
    """
    v = F.col(spec.value_col)
    w = Window.partitionBy(*spec.keys).orderBy(v.desc(), *order_key(spec))
    return df.filter(v.isNotNull()).withColumn("rank", F.row_number().over(w).cast("int")).filter(
        F.col("rank") <= k
    )


def peak_time(df: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Largest value, the time of its first occurrence, and the value in MB/s."""
    v, ts = F.col(spec.value_col), F.col(spec.time_col)
    # Smallest (-v, missing time, time, tie) is the first row holding the maximum.
    order = F.struct(
        (-v).alias("_nv"),
        ts.isNull().alias("_tn"),
        ts.alias("_t"),
        *[F.col(c).alias(f"_k{j}") for j, c in enumerate(spec.tie_cols)],
    )
    out = df.filter(v.isNotNull()).groupBy(*spec.keys).agg(
        F.max(v).alias("peak_value"), F.min_by(ts, order).alias("peak_time")
    )
    return out.withColumn("peak_mb_per_sec", F.col("peak_value") / F.lit(float(BYTES_PER_MB)))


def peak_hour(hourly: DataFrame, keys: Sequence[str]) -> DataFrame:
    """From an hourly profile: the hour with the largest mean, the lowest hour on ties."""
    ok = hourly.filter(F.col("mean").isNotNull())
    return ok.groupBy(*keys).agg(
        F.min_by(F.col("hour"), F.struct(-F.col("mean"), F.col("hour"))).alias("peak_hour"),
        F.max("mean").alias("peak_mean"),
    )


def first_k_flagged(df: DataFrame, spec: SeriesSpec, flag: str = "is_anomaly", k: int = 10) -> DataFrame:
    """The first k flagged rows of each series in time order, ranked from 1."""
    w = Window.partitionBy(*spec.keys).orderBy(*order_key(spec))
    return df.filter(F.col(flag)).withColumn("rank", F.row_number().over(w).cast("int")).filter(
        F.col("rank") <= k
    )
