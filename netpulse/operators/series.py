"""Ordering, positions and per-series statistics.

Order-dependent steps use one window specification per series
(``SeriesSpec.window``); every such step in a plan shares the same shuffle by
the series keys and the same sort. Order-free statistics are computed with a
grouped aggregate (Spark adds the map-side partial step) and joined back with
``attach``, which broadcasts the per-series table only after counting it.

A series is bounded by the data model, not by the data volume: an uploaded
rate dataset is one file, a counter series is one interface over the covered
time window at its poll interval. More data means more series, which the key
shuffle spreads over more tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netpulse.spec import SeriesSpec

# Per-series tables with at most this many rows are broadcast to the join.
# At about 100 bytes a row this stays below 20 MB; above it the join is a
# regular shuffle join on the series keys.
BROADCAST_MAX_ROWS = 200_000


def attach(df: DataFrame, small: DataFrame, keys, how: str = "left") -> DataFrame:
    """Join a per-series table onto the rows of its series.

    The small side is materialised once in the checkpoint folder and counted;
    it is broadcast only when the count proves it small, so the large side is
    then streamed without a shuffle. Otherwise both sides are shuffled on the
    keys.
    """
    from netpulse.session import cut_lineage

    keys = list(keys)
    if not keys:
        # A single series: join the one statistics row on a constant key.
        one = df.withColumn("_series", F.lit(0))
        return attach(one, small.withColumn("_series", F.lit(0)), ["_series"], how).drop("_series")
    small = cut_lineage(small)
    if small.count() <= BROADCAST_MAX_ROWS:
        small = F.broadcast(small)
    return df.join(small, on=keys, how=how)


def with_position(df: DataFrame, spec: SeriesSpec, name: str = "i") -> DataFrame:
    """0-based position of each row in its series' time order (blocked when the spec says so)."""
    if spec.blocks is not None:
        from netpulse.operators import blocked

        return blocked.positions(df, spec, spec.blocks, name, None)
    return df.withColumn(name, (F.row_number().over(spec.window()) - 1).cast("long"))


def with_series_count(df: DataFrame, spec: SeriesSpec, name: str = "n") -> DataFrame:
    """Number of rows of the row's series, all rows counted.

    With a block plan the count is a grouped aggregate joined back, so a long
    series is never gathered into one window partition.
    """
    if spec.blocks is not None:
        counts = df.groupBy(*spec.keys).agg(F.count(F.lit(1)).alias(name))
        return attach(df, counts, spec.keys, "inner")
    return df.withColumn(name, F.count(F.lit(1)).over(spec.group()))


def sort_by_time(df: DataFrame, spec: SeriesSpec, name: str = "i") -> DataFrame:
    """Rows with their position ``i``; positions run 0..rows-1 per series."""
    return with_position(df, spec, name)


def train_rows(test_size: float, n: Column) -> Column:
    """Number of leading rows that train: floor(n * (1 - test_size)) in doubles."""
    return F.floor(n.cast("double") * F.lit(float(1.0 - test_size))).cast("long")


def chrono_split(df: DataFrame, spec: SeriesSpec, test_size: float = 0.2) -> DataFrame:
    """Adds ``i``, ``n`` and ``split``: the first floor(n(1 - test_size)) rows train."""
    out = with_series_count(with_position(df, spec), spec)
    return out.withColumn(
        "split", F.when(F.col("i") < train_rows(test_size, F.col("n")), "train").otherwise("test")
    )


def clamp(value: int, lo: int, hi: int) -> int:
    return max(lo, min(hi, int(value)))


def stride_downsample(df: DataFrame, spec: SeriesSpec, max_points: int = 500) -> DataFrame:
    """Every step-th row from the first, step = max(1, n // max_points).

    ``max_points`` is clamped to 10..5000. The count can exceed it: 999 rows
    at 500 keep all 999.
    """
    mp = clamp(max_points, 10, 5000)
    out = with_series_count(with_position(df, spec), spec)
    step = F.greatest(F.lit(1).cast("long"), F.floor(F.col("n") / F.lit(mp)).cast("long"))
    return out.filter(F.col("i") % step == 0).drop("n")


def value_stats(df: DataFrame, keys, v: str | Column, prefix: str = "") -> DataFrame:
    """Per series: count, mean, sample std, min and max of the non-null values."""
    v = F.col(v) if isinstance(v, str) else v
    return df.groupBy(*keys).agg(
        F.count(v).alias(f"{prefix}cnt"),
        F.avg(v).alias(f"{prefix}mean"),
        F.stddev_samp(v).alias(f"{prefix}std"),
        F.min(v).alias(f"{prefix}lo"),
        F.max(v).alias(f"{prefix}hi"),
    )


def last_value(spec: SeriesSpec, v: str) -> Column:
    """Aggregate: the series' last non-null ``v`` in time order (missing times last)."""
    order = F.struct(
        F.col(spec.time_col).isNull().alias("_tn"),
        F.col(spec.time_col).alias("_t"),
        *[F.col(c).alias(f"_k{j}") for j, c in enumerate(spec.tie_cols)],
    )
    return F.max_by(F.col(v), F.when(F.col(v).isNotNull(), order))

