"""Jobs over the uploaded rate datasets (``rate_samples``).

One series per dataset, ordered by sample time with missing times last and
then by line number. NaN in a rate column is read as NULL.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netpulse.operators import anomalies, blocked, evaluation, features, modeling, scaling, series, stats
from netpulse.operators.sequences import sample_splits, sliding_windows
from netpulse.plans.preprocess import preprocess_default as preset
from netpulse.plans.report import analysis_report as report
from netpulse.plans.report import traffic_report
from netpulse.session import run_dir, stored_copy
from netpulse.sources.rate_files import write_csv, write_datasets, write_processed
from netpulse.sources.tables import RATE_COLUMNS, RATE_SAMPLE_SCHEMA, read_rate_samples
from netpulse.sources.uploads import read_uploads
from netpulse.spec import RATE_SPEC

SPEC = RATE_SPEC
KEYS = ["dataset", "line_no"]

# Shared DuckDB prefix: the rate table with NaN read as NULL, each row's
# position i in its dataset's time order and the dataset's row count n.
RATES_CTE = """
WITH r AS (
  SELECT dataset, line_no, "timestamp",
    CASE WHEN isnan(bytes_sent_per_sec) THEN NULL ELSE bytes_sent_per_sec END AS bytes_sent_per_sec,
    CASE WHEN isnan(bytes_recv_per_sec) THEN NULL ELSE bytes_recv_per_sec END AS bytes_recv_per_sec,
    CASE WHEN isnan(packets_sent_per_sec) THEN NULL ELSE packets_sent_per_sec END AS packets_sent_per_sec,
    CASE WHEN isnan(packets_recv_per_sec) THEN NULL ELSE packets_recv_per_sec END AS packets_recv_per_sec,
    CASE WHEN isnan(total_bytes_per_sec) THEN NULL ELSE total_bytes_per_sec END AS total_bytes_per_sec,
    errors, drops,
    row_number() OVER (PARTITION BY dataset ORDER BY "timestamp" ASC NULLS LAST, line_no) - 1 AS i,
    count(*) OVER (PARTITION BY dataset) AS n
  FROM rate_samples
)"""

# Adds z: per-dataset z-score of total_bytes_per_sec (NULL when undefined).
ZSCORE_CTE = RATES_CTE + """,
s AS (
  SELECT dataset, avg(total_bytes_per_sec) AS m, stddev_samp(total_bytes_per_sec) AS sd,
    min(total_bytes_per_sec) AS lo, max(total_bytes_per_sec) AS hi, count(total_bytes_per_sec) AS c
  FROM r GROUP BY dataset
),
z AS (
  SELECT r.*, CASE WHEN s.c >= 2 AND s.lo < s.hi THEN (r.total_bytes_per_sec - s.m) / s.sd END AS z_score
  FROM r JOIN s USING (dataset)
)"""


def rates(spark: SparkSession, data_dir: str, datasets: Sequence[str] | None = None) -> DataFrame:
    return read_rate_samples(spark, data_dir, datasets)


def sized(df: DataFrame):
    """The rate spec with a block plan when a dataset is too long for one task."""
    return blocked.sized(df, SPEC)


# ---------------------------------------------------------------- ordering


def sort_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row with its 0-based position ``i`` in its dataset's time order."""
    df = rates(spark, data_dir)
    return series.sort_by_time(df, sized(df)).select(*KEYS, "timestamp", "i")


SORT_BY_TIME_SQL = RATES_CTE + """
SELECT dataset, line_no, "timestamp", i::BIGINT AS i FROM r"""


def chrono_split(spark: SparkSession, data_dir: str, test_size: float = 0.2) -> DataFrame:
    """The first floor(n(1 - test_size)) rows of each dataset train, the rest test."""
    df = rates(spark, data_dir)
    out = series.chrono_split(df, sized(df), test_size)
    return out.select(*KEYS, "i", "split")


CHRONO_SPLIT_SQL = RATES_CTE + """
SELECT dataset, line_no, i::BIGINT AS i,
  CASE WHEN i < floor(n * (1 - 0.2::DOUBLE)) THEN 'train' ELSE 'test' END AS split
FROM r"""


def stride_downsample(spark: SparkSession, data_dir: str, max_points: int = 500) -> DataFrame:
    """A timeline of about ``max_points`` points: every step-th row of each dataset."""
    df = rates(spark, data_dir)
    out = series.stride_downsample(df, sized(df), max_points)
    return out.select("dataset", "i", "line_no", "timestamp", F.col("total_bytes_per_sec").alias("value"))


STRIDE_DOWNSAMPLE_SQL = RATES_CTE + """
SELECT dataset, i::BIGINT AS i, line_no, "timestamp", total_bytes_per_sec AS value
FROM r WHERE i % greatest(1, floor(n / 500)::BIGINT) = 0"""


# ---------------------------------------------------------------- scalar features


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour, minute and day of week (Monday = 0) of every sample."""
    out = features.calendar_features(rates(spark, data_dir), SPEC)
    return out.select(*KEYS, "timestamp", "hour", "minute", "day_of_week")


CALENDAR_FEATURES_SQL = """
SELECT dataset, line_no, "timestamp", hour("timestamp")::INT AS hour, minute("timestamp")::INT AS minute,
  (isodow("timestamp") - 1)::INT AS day_of_week
FROM rate_samples"""


def cyclical_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour of day and day of week as sine/cosine pairs."""
    out = features.cyclical_features(rates(spark, data_dir), SPEC)
    return out.select(*KEYS, "hour_sin", "hour_cos", "day_sin", "day_cos")


CYCLICAL_FEATURES_SQL = """
SELECT dataset, line_no,
  sin(2 * pi() * hour("timestamp") / 24.0) AS hour_sin, cos(2 * pi() * hour("timestamp") / 24.0) AS hour_cos,
  sin(2 * pi() * (isodow("timestamp") - 1) / 7.0) AS day_sin, cos(2 * pi() * (isodow("timestamp") - 1) / 7.0) AS day_cos
FROM rate_samples"""


def log1p_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """The traffic target replaced by ln(1 + value)."""
    out = features.log1p_transform(rates(spark, data_dir), "total_bytes_per_sec")
    return out.select(*KEYS, "total_bytes_per_sec")


LOG1P_TRANSFORM_SQL = RATES_CTE + """
SELECT dataset, line_no, CASE WHEN total_bytes_per_sec > -1 THEN ln(1 + total_bytes_per_sec) END AS total_bytes_per_sec
FROM r"""


def unit_convert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total traffic in bytes/s, kbps and MB/s."""
    out = features.unit_convert(rates(spark, data_dir))
    return out.select(*KEYS, "total_bytes_per_sec", "total_kbps", "total_mb_per_sec")


UNIT_CONVERT_SQL = RATES_CTE + """
SELECT dataset, line_no, total_bytes_per_sec, total_bytes_per_sec / 125.0 AS total_kbps,
  total_bytes_per_sec / 1024.0 / 1024.0 AS total_mb_per_sec
FROM r"""


def timeline_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The plotted metrics as a long table, one row per sample and metric."""
    return features.timeline_series(rates(spark, data_dir), KEYS)


TIMELINE_SERIES_SQL = RATES_CTE + """
SELECT dataset, line_no, metric, "timestamp", value FROM (
  SELECT dataset, line_no, "timestamp", 'bytes_sent_per_sec' AS metric, bytes_sent_per_sec AS value FROM r
  UNION ALL SELECT dataset, line_no, "timestamp", 'bytes_recv_per_sec', bytes_recv_per_sec FROM r
  UNION ALL SELECT dataset, line_no, "timestamp", 'total_bytes_per_sec', total_bytes_per_sec FROM r
  UNION ALL SELECT dataset, line_no, "timestamp", 'packets_sent_per_sec', packets_sent_per_sec FROM r
  UNION ALL SELECT dataset, line_no, "timestamp", 'packets_recv_per_sec', packets_recv_per_sec FROM r
)"""


# ---------------------------------------------------------------- window features


def rolling_mean(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    """Moving mean of traffic over this and the ``size - 1`` previous rows."""
    df = rates(spark, data_dir)
    out = features.rolling_mean(df, sized(df), size)
    return out.select(*KEYS, f"total_bytes_per_sec_ma{size}")


ROLLING_MEAN_SQL = RATES_CTE + """
SELECT dataset, line_no, avg(total_bytes_per_sec) OVER (PARTITION BY dataset ORDER BY i
  ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS total_bytes_per_sec_ma10
FROM r"""


def rolling_std(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    """Moving sample standard deviation over the same frame, 0 when undefined."""
    df = rates(spark, data_dir)
    out = features.rolling_std(df, sized(df), size)
    return out.select(*KEYS, f"total_bytes_per_sec_std{size}")


ROLLING_STD_SQL = RATES_CTE + """
SELECT dataset, line_no, coalesce(stddev_samp(total_bytes_per_sec) OVER (PARTITION BY dataset ORDER BY i
  ROWS BETWEEN 9 PRECEDING AND CURRENT ROW), 0.0) AS total_bytes_per_sec_std10
FROM r"""


def first_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change from the previous sample, 0 for the first and around gaps."""
    df = rates(spark, data_dir)
    out = features.first_diff(df, sized(df))
    return out.select(*KEYS, "total_bytes_per_sec_diff")


FIRST_DIFF_SQL = RATES_CTE + """
SELECT dataset, line_no, coalesce(total_bytes_per_sec - lag(total_bytes_per_sec) OVER (PARTITION BY dataset ORDER BY i), 0.0)
  AS total_bytes_per_sec_diff
FROM r"""


def lag_features(spark: SparkSession, data_dir: str, lags: Sequence[int] = features.DEFAULT_LAGS) -> DataFrame:
    """Traffic 1, 5, 60 and 1,440 rows earlier."""
    df = rates(spark, data_dir)
    out = features.lag_features(df, sized(df), lags)
    return out.select(*KEYS, *[f"total_bytes_per_sec_lag{k}" for k in lags])


LAG_FEATURES_SQL = RATES_CTE + """
SELECT dataset, line_no,
  lag(total_bytes_per_sec, 1) OVER w AS total_bytes_per_sec_lag1,
  lag(total_bytes_per_sec, 5) OVER w AS total_bytes_per_sec_lag5,
  lag(total_bytes_per_sec, 60) OVER w AS total_bytes_per_sec_lag60,
  lag(total_bytes_per_sec, 1440) OVER w AS total_bytes_per_sec_lag1440
FROM r WINDOW w AS (PARTITION BY dataset ORDER BY i)"""


def drop_lag_warmup(spark: SparkSession, data_dir: str, lags: Sequence[int] = features.DEFAULT_LAGS) -> DataFrame:
    """Rows whose lag features are all present."""
    df = rates(spark, data_dir)
    out = features.drop_lag_warmup(features.lag_features(df, sized(df), lags))
    return out.select(*KEYS, "timestamp")


DROP_LAG_WARMUP_SQL = RATES_CTE + """
SELECT dataset, line_no, "timestamp" FROM (
  SELECT *, lag(total_bytes_per_sec, 1) OVER w AS l1, lag(total_bytes_per_sec, 5) OVER w AS l5,
    lag(total_bytes_per_sec, 60) OVER w AS l60, lag(total_bytes_per_sec, 1440) OVER w AS l1440
  FROM r WINDOW w AS (PARTITION BY dataset ORDER BY i)
) WHERE l1 IS NOT NULL AND l5 IS NOT NULL AND l60 IS NOT NULL AND l1440 IS NOT NULL"""


def trend_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relative position i / n of each sample and its square."""
    df = rates(spark, data_dir)
    out = features.trend_index(df, sized(df))
    return out.select(*KEYS, "trend_index", "trend_index_sq")


TREND_INDEX_SQL = RATES_CTE + """
SELECT dataset, line_no, i / n::DOUBLE AS trend_index, (i / n::DOUBLE) * (i / n::DOUBLE) AS trend_index_sq FROM r"""


FILL_COLUMNS = ["timestamp", *RATE_COLUMNS, "errors", "drops"]


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps filled forward, then backward, then with 0 (times are never zeroed)."""
    df = rates(spark, data_dir)
    out = features.fill_missing(df, sized(df), FILL_COLUMNS)
    return out.select(*KEYS, *FILL_COLUMNS)


def _fill_sql(c: str, zero: str | None) -> str:
    w = "(PARTITION BY dataset ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    wb = "(PARTITION BY dataset ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    parts = [f'"{c}"', f'last("{c}" IGNORE NULLS) OVER {w}', f'first("{c}" IGNORE NULLS) OVER {wb}']
    if zero is not None:
        parts.append(zero)
    return f'coalesce({", ".join(parts)}) AS "{c}"'


FILL_MISSING_SQL = RATES_CTE + "\nSELECT dataset, line_no, " + ", ".join(
    [_fill_sql("timestamp", None)]
    + [_fill_sql(c, "0.0") for c in RATE_COLUMNS]
    + [_fill_sql(c, "0::BIGINT") for c in ("errors", "drops")]
) + " FROM r"


# ---------------------------------------------------------------- anomalies


def zscore_anomalies(spark: SparkSession, data_dir: str, threshold: float = 3.0) -> DataFrame:
    """Every sample scored against its dataset's mean and sample std."""
    out = anomalies.zscore_anomalies(rates(spark, data_dir), SPEC, threshold)
    return out.select(*KEYS, "total_bytes_per_sec", "z_score", "is_anomaly")


ZSCORE_ANOMALIES_SQL = ZSCORE_CTE + """
SELECT dataset, line_no, total_bytes_per_sec, z_score, coalesce(abs(z_score) > 3, false) AS is_anomaly FROM z"""


def anomaly_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sample labelled 'anomaly' or 'normal'."""
    out = anomalies.anomaly_split(anomalies.zscore_anomalies(rates(spark, data_dir), SPEC))
    return out.select(*KEYS, "timestamp", "total_bytes_per_sec", "kind")


ANOMALY_SPLIT_SQL = ZSCORE_CTE + """
SELECT dataset, line_no, "timestamp", total_bytes_per_sec,
  CASE WHEN abs(z_score) > 3 THEN 'anomaly' ELSE 'normal' END AS kind FROM z"""


def anomaly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dataset: anomaly count, share of all rows, mean and max of anomalous traffic."""
    scored = anomalies.zscore_anomalies(rates(spark, data_dir), SPEC)
    return anomalies.anomaly_summary(scored, SPEC)


ANOMALY_SUMMARY_SQL = ZSCORE_CTE + """
SELECT dataset, count(*) FILTER (WHERE abs(z_score) > 3)::BIGINT AS anomaly_count,
  (count(*) FILTER (WHERE abs(z_score) > 3)) / count(*)::DOUBLE AS anomaly_ratio,
  avg(total_bytes_per_sec) FILTER (WHERE abs(z_score) > 3) AS anomaly_mean,
  max(total_bytes_per_sec) FILTER (WHERE abs(z_score) > 3) AS anomaly_max
FROM z GROUP BY dataset"""


def anomaly_samples(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The first k anomalies of each dataset in time order."""
    scored = anomalies.zscore_anomalies(rates(spark, data_dir), SPEC)
    out = stats.first_k_flagged(scored, SPEC, "is_anomaly", k)
    return out.select(
        "dataset", "rank", "line_no", "timestamp", F.col("total_bytes_per_sec").alias("value"), "z_score"
    )


ANOMALY_SAMPLES_SQL = ZSCORE_CTE + """
SELECT dataset, rank::INT AS rank, line_no, "timestamp", value, z_score FROM (
  SELECT dataset, line_no, "timestamp", total_bytes_per_sec AS value, z_score,
    row_number() OVER (PARTITION BY dataset ORDER BY i) AS rank
  FROM z WHERE abs(z_score) > 3
) WHERE rank <= 10"""


def hourly_anomaly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dataset and hour of day: traffic mean, spread, peak and anomaly count.

    Anomalies are decided against the whole dataset, then counted per hour.
    """
    scored = anomalies.zscore_anomalies(rates(spark, data_dir), SPEC)
    out = stats.hourly_profile(scored, SPEC, anomalies=True)
    return out.select("dataset", "hour", "rows", "mean", "std", "max", "anomalies")


HOURLY_ANOMALY_PROFILE_SQL = ZSCORE_CTE + """
SELECT dataset, hour("timestamp")::INT AS hour, count(*)::BIGINT AS rows, avg(total_bytes_per_sec) AS mean,
  coalesce(stddev_samp(total_bytes_per_sec), 0.0) AS std, max(total_bytes_per_sec) AS max,
  (count(*) FILTER (WHERE abs(z_score) > 3))::BIGINT AS anomalies
FROM z WHERE "timestamp" IS NOT NULL GROUP BY dataset, hour("timestamp")"""


# ---------------------------------------------------------------- clipping and scaling


def quantile_clip(spark: SparkSession, data_dir: str, q: float = 0.99) -> DataFrame:
    """Traffic capped at its dataset's exact q-quantile (upper side only)."""
    df = rates(spark, data_dir)
    out = scaling.quantile_clip(df, sized(df), q, exact=True)
    return out.select(*KEYS, "total_bytes_per_sec", "cap", "clipped")


QUANTILE_CLIP_SQL = RATES_CTE + """,
c AS (SELECT dataset, quantile_cont(total_bytes_per_sec, 0.99) AS cap FROM r GROUP BY dataset)
SELECT dataset, line_no, total_bytes_per_sec, cap,
  CASE WHEN total_bytes_per_sec > cap THEN cap ELSE total_bytes_per_sec END AS clipped
FROM r JOIN c USING (dataset)"""


def approx_quantile_clip(spark: SparkSession, data_dir: str, q: float = 0.99) -> DataFrame:
    """Traffic capped at an approximate q-quantile from a bounded-memory sketch."""
    out = scaling.quantile_clip(rates(spark, data_dir), SPEC, q, exact=False)
    return out.select(*KEYS, "cap", "clipped")


MINMAX_COLUMNS = list(RATE_COLUMNS)


def minmax_scale(spark: SparkSession, data_dir: str, test_size: float = 0.2, scaler_path: str | None = None) -> DataFrame:
    """Each rate column scaled to its training rows' range, per dataset.

    The fitted scaler table ``(dataset, position, column, min, max)`` is
    stored at ``scaler_path`` (default: a new run folder) and the scaling
    reads it back, as inference on new rows would.
    """
    raw = rates(spark, data_dir)
    df = series.chrono_split(raw, sized(raw), test_size)
    scaler = scaling.minmax_fit(df, SPEC.keys, MINMAX_COLUMNS, F.col("split") == "train")
    path = scaler_path or run_dir(spark, "minmax_scaler")
    scaler.write.mode("overwrite").parquet(path)
    return scaling.minmax_scale_long(df, SPEC, MINMAX_COLUMNS, spark.read.parquet(path))


def _long_rates_sql(value_expr: str, stats_cte: str) -> str:
    unions = "\n  UNION ALL ".join(
        f"SELECT dataset, line_no, i, n, '{c}' AS \"column\", {c} AS x FROM r" for c in RATE_COLUMNS
    )
    return RATES_CTE + f""",
l AS (
  {unions}
),
{stats_cte}
SELECT l.dataset, l.line_no, l."column", {value_expr} FROM l JOIN st USING (dataset, "column")"""


MINMAX_SCALE_SQL = _long_rates_sql(
    "(x - lo) / CASE WHEN hi = lo THEN 1.0 ELSE hi - lo END AS scaled",
    "st AS (SELECT dataset, \"column\", min(x) FILTER (WHERE i < floor(n * (1 - 0.2::DOUBLE))) AS lo, "
    "max(x) FILTER (WHERE i < floor(n * (1 - 0.2::DOUBLE))) AS hi FROM l GROUP BY dataset, \"column\")",
)


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rate column standardised with its dataset's mean and population std."""
    return scaling.standard_scale_long(rates(spark, data_dir), SPEC, MINMAX_COLUMNS)


STANDARD_SCALE_SQL = _long_rates_sql(
    "(x - mu) / CASE WHEN hi = lo THEN 1.0 ELSE sd END AS standardized",
    "st AS (SELECT dataset, \"column\", avg(x) AS mu, stddev_pop(x) AS sd, min(x) AS lo, max(x) AS hi "
    "FROM l GROUP BY dataset, \"column\")",
)


# ---------------------------------------------------------------- statistics


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, first and last sample time and the time covered per dataset."""
    return stats.dataset_profile(rates(spark, data_dir), SPEC)


DATASET_PROFILE_SQL = """
SELECT dataset, count(*)::BIGINT AS rows, min("timestamp") AS start_time, max("timestamp") AS end_time,
  (epoch_us(max("timestamp")) - epoch_us(min("timestamp")))::BIGINT AS duration_us
FROM rate_samples GROUP BY dataset"""


def describe_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, std, min, quartiles and max of each rate column per dataset."""
    df = rates(spark, data_dir)
    return stats.describe_columns(df, sized(df), RATE_COLUMNS)


DESCRIBE_TRAFFIC_SQL = RATES_CTE + "\n" + "\nUNION ALL\n".join(
    f"""SELECT dataset, '{c}' AS metric, count({c})::BIGINT AS count, avg({c}) AS mean, stddev_samp({c}) AS std,
  min({c}) AS min, quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50,
  quantile_cont({c}, 0.75) AS p75, max({c}) AS max FROM r GROUP BY dataset"""
    for c in RATE_COLUMNS
)


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """min, max, mean, median, std, p95 and p99 of total traffic per dataset."""
    df = rates(spark, data_dir)
    return stats.summary_stats(df, sized(df), exact=True).drop("n")


SUMMARY_STATS_SQL = RATES_CTE + """
SELECT dataset, min(total_bytes_per_sec) AS min, max(total_bytes_per_sec) AS max, avg(total_bytes_per_sec) AS mean,
  quantile_cont(total_bytes_per_sec, 0.5) AS median,
  CASE WHEN count(total_bytes_per_sec) = 1 THEN 0.0 ELSE stddev_samp(total_bytes_per_sec) END AS std,
  quantile_cont(total_bytes_per_sec, 0.95) AS p95, quantile_cont(total_bytes_per_sec, 0.99) AS p99
FROM r GROUP BY dataset"""


def approx_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics with sketch-based median, p95 and p99 for very long series."""
    out = stats.summary_stats(rates(spark, data_dir), SPEC, exact=False)
    nulls = F.col("n") == 0
    return out.select(
        "dataset",
        F.col("n").cast("long").alias("n"),
        *[F.when(~nulls, F.col(c)).alias(c) for c in ("min", "max", "mean", "std", "median", "p95", "p99")],
    )


def error_drop_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sums of the errors and drops columns per dataset."""
    return stats.column_totals(rates(spark, data_dir), SPEC)


ERROR_DROP_TOTALS_SQL = """
SELECT dataset, coalesce(sum(errors), 0)::BIGINT AS total_errors, coalesce(sum(drops), 0)::BIGINT AS total_drops
FROM rate_samples GROUP BY dataset"""


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, sample std and max of total traffic per dataset and hour of day."""
    return stats.hourly_profile(rates(spark, data_dir), SPEC).drop("rows")


HOURLY_PROFILE_SQL = RATES_CTE + """
SELECT dataset, hour("timestamp")::INT AS hour, avg(total_bytes_per_sec) AS mean,
  coalesce(stddev_samp(total_bytes_per_sec), 0.0) AS std, max(total_bytes_per_sec) AS max
FROM r WHERE "timestamp" IS NOT NULL GROUP BY dataset, hour("timestamp")"""


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, sample std and max of total traffic per dataset and weekday."""
    return stats.weekday_profile(rates(spark, data_dir), SPEC)


WEEKDAY_PROFILE_SQL = RATES_CTE + """
SELECT dataset, (isodow("timestamp") - 1)::INT AS day_of_week,
  (['Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat', 'Sun'])[isodow("timestamp")] AS day_name,
  avg(total_bytes_per_sec) AS mean, coalesce(stddev_samp(total_bytes_per_sec), 0.0) AS std,
  max(total_bytes_per_sec) AS max
FROM r WHERE "timestamp" IS NOT NULL GROUP BY dataset, isodow("timestamp")"""


def peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hour of day with the highest mean traffic per dataset."""
    hourly = stats.hourly_profile(rates(spark, data_dir), SPEC)
    return stats.peak_hour(hourly, SPEC.keys)


PEAK_HOUR_SQL = RATES_CTE + """,
h AS (SELECT dataset, hour("timestamp")::INT AS hour, avg(total_bytes_per_sec) AS mean
      FROM r WHERE "timestamp" IS NOT NULL GROUP BY dataset, hour("timestamp"))
SELECT dataset, arg_min(hour, (-mean, hour)) AS peak_hour, max(mean) AS peak_mean
FROM h WHERE mean IS NOT NULL GROUP BY dataset"""


def peak_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest traffic per dataset and the first time it occurred."""
    return stats.peak_time(rates(spark, data_dir), SPEC)


PEAK_TIME_SQL = RATES_CTE + """
SELECT dataset, max(total_bytes_per_sec) AS peak_value, arg_min("timestamp", (-total_bytes_per_sec, i)) AS peak_time,
  max(total_bytes_per_sec) / 1048576.0 AS peak_mb_per_sec
FROM r WHERE total_bytes_per_sec IS NOT NULL GROUP BY dataset"""


def top_peaks(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k highest traffic samples per dataset, earlier rows first on ties."""
    out = stats.top_peaks(rates(spark, data_dir), SPEC, k)
    return out.select("dataset", "rank", "line_no", "timestamp", F.col("total_bytes_per_sec").alias("value"))


TOP_PEAKS_SQL = RATES_CTE + """
SELECT dataset, rank::INT AS rank, line_no, "timestamp", value FROM (
  SELECT dataset, line_no, "timestamp", total_bytes_per_sec AS value,
    row_number() OVER (PARTITION BY dataset ORDER BY total_bytes_per_sec DESC, i) AS rank
  FROM r WHERE total_bytes_per_sec IS NOT NULL
) WHERE rank <= 10"""


def histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Equal-width histogram of total traffic per dataset, empty bins kept."""
    return stats.histogram(rates(spark, data_dir), SPEC, bins)


HISTOGRAM_SQL = RATES_CTE + """,
b0 AS (SELECT dataset, min(total_bytes_per_sec) AS lo0, max(total_bytes_per_sec) AS hi0 FROM r
       WHERE total_bytes_per_sec IS NOT NULL GROUP BY dataset),
b AS (SELECT dataset, CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
        CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM b0),
g AS (SELECT dataset, lo, hi, (hi - lo) / 50.0 AS w, unnest(range(0, 50)) AS bin FROM b),
e AS (SELECT dataset, bin, lo, hi, w, bin * w + lo AS lower, CASE WHEN bin + 1 >= 50 THEN hi ELSE (bin + 1) * w + lo END AS upper FROM g),
v AS (SELECT r.dataset, r.total_bytes_per_sec AS x, e.bin FROM r JOIN e ON r.dataset = e.dataset
      AND r.total_bytes_per_sec IS NOT NULL
      AND r.total_bytes_per_sec >= e.lower AND (r.total_bytes_per_sec < e.upper OR (e.bin = 49 AND r.total_bytes_per_sec <= e.hi))),
c AS (SELECT dataset, bin, count(*) AS cnt FROM v GROUP BY dataset, bin)
SELECT e.dataset, e.bin::INT AS bin, e.lower, e.upper, (e.lower + e.upper) / 2 AS mid, coalesce(c.cnt, 0)::BIGINT AS count
FROM e LEFT JOIN c USING (dataset, bin)"""


def boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, whiskers at 1.5 IQR and outlier counts of total traffic per dataset."""
    df = rates(spark, data_dir)
    return stats.boxplot_stats(df, sized(df))


BOXPLOT_STATS_SQL = RATES_CTE + """,
q AS (SELECT dataset, quantile_cont(total_bytes_per_sec, 0.25) AS q1, quantile_cont(total_bytes_per_sec, 0.5) AS median,
        quantile_cont(total_bytes_per_sec, 0.75) AS q3 FROM r WHERE total_bytes_per_sec IS NOT NULL GROUP BY dataset),
w AS (SELECT q.dataset, q1, median, q3, q3 - q1 AS iqr,
        min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
        max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS whisker_high
      FROM q JOIN (SELECT dataset, total_bytes_per_sec AS x FROM r WHERE total_bytes_per_sec IS NOT NULL) v USING (dataset)
      GROUP BY q.dataset, q1, median, q3)
SELECT w.dataset, q1, median, q3, iqr, whisker_low, whisker_high,
  (count(*) FILTER (WHERE x < whisker_low))::BIGINT AS outliers_low,
  (count(*) FILTER (WHERE x > whisker_high))::BIGINT AS outliers_high
FROM w JOIN (SELECT dataset, total_bytes_per_sec AS x FROM r WHERE total_bytes_per_sec IS NOT NULL) v USING (dataset)
GROUP BY w.dataset, q1, median, q3, iqr, whisker_low, whisker_high"""


CORRELATION_COLUMNS = [*RATE_COLUMNS, "errors", "drops"]


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r for every ordered pair of numeric traffic columns per dataset."""
    return stats.correlation_matrix(rates(spark, data_dir), SPEC, CORRELATION_COLUMNS)


def _corr_sql(a: str, b: str) -> str:
    both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
    if a == b:
        return f"CASE WHEN count({a}) >= 2 AND min({a}) < max({a}) THEN 1.0 END"
    return (
        f"CASE WHEN count(*) FILTER (WHERE {both}) >= 2 AND min({a}) FILTER (WHERE {both}) < max({a}) FILTER (WHERE {both}) "
        f"AND min({b}) FILTER (WHERE {both}) < max({b}) FILTER (WHERE {both}) THEN corr({a}::DOUBLE, {b}::DOUBLE) END"
    )


CORRELATION_MATRIX_SQL = RATES_CTE + "\n" + "\nUNION ALL\n".join(
    f"SELECT dataset, '{a}' AS col_a, '{b}' AS col_b, {_corr_sql(a, b)} AS r FROM r GROUP BY dataset"
    for a in CORRELATION_COLUMNS
    for b in CORRELATION_COLUMNS
)


def median_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of gaps and the median gap between consecutive sample times per dataset."""
    df = rates(spark, data_dir)
    return stats.median_interval(df, sized(df))


MEDIAN_INTERVAL_SQL = """
WITH g AS (
  SELECT dataset, epoch_us("timestamp") - epoch_us(lag("timestamp") OVER (PARTITION BY dataset ORDER BY "timestamp")) AS gap
  FROM rate_samples WHERE "timestamp" IS NOT NULL
),
d AS (SELECT DISTINCT dataset FROM rate_samples)
SELECT d.dataset, coalesce(count(g.gap), 0)::BIGINT AS gaps, quantile_cont(g.gap, 0.5)::DOUBLE AS median_interval_us
FROM d LEFT JOIN g ON d.dataset = g.dataset AND g.gap IS NOT NULL GROUP BY d.dataset"""


def future_timestamps(spark: SparkSession, data_dir: str, steps: int = 24) -> DataFrame:
    """The next ``steps`` sample times of each dataset at its median step."""
    df = rates(spark, data_dir)
    return evaluation.future_timestamps(df, sized(df), steps)


FUTURE_TIMESTAMPS_SQL = """
WITH g AS (
  SELECT dataset, epoch_us("timestamp") - epoch_us(lag("timestamp") OVER (PARTITION BY dataset ORDER BY "timestamp")) AS gap
  FROM rate_samples WHERE "timestamp" IS NOT NULL
),
m AS (SELECT dataset, quantile_cont(gap, 0.5)::DOUBLE AS med FROM g WHERE gap IS NOT NULL GROUP BY dataset),
l AS (SELECT dataset, max("timestamp") AS last FROM rate_samples GROUP BY dataset)
SELECT l.dataset, t::INT AS t, l.last + to_microseconds(floor((t + 1) * m.med)::BIGINT) AS "timestamp"
FROM l JOIN m USING (dataset), range(0, 24) AS s(t)"""


def last_value_baseline(spark: SparkSession, data_dir: str, test_size: float = 0.2) -> DataFrame:
    """Accuracy of repeating the previous sample on each dataset's test split.

    This is the yardstick a trained model has to beat.
    """
    v = SPEC.value_col
    raw = rates(spark, data_dir)
    spec = sized(raw)
    df = series.chrono_split(features.lag_features(raw, spec, [1]), spec, test_size)
    test = df.filter(F.col("split") == "test").select(
        "dataset", F.col(v).alias("actual"), F.col(f"{v}_lag1").alias("predicted")
    )
    names = raw.select("dataset").distinct()
    metrics = evaluation.regression_metrics(test, SPEC.keys, count_name="n_test")
    out = names.join(metrics, "dataset", "left")
    return out.select("dataset", F.coalesce("n_test", F.lit(0)).cast("long").alias("n_test"), "mse", "rmse", "mae", "r2")


def _metrics_sql(actual: str, predicted: str, rows: str, count_name: str) -> str:
    return f"""
m AS (
  SELECT dataset, count(*) FILTER (WHERE {actual} IS NOT NULL AND {predicted} IS NOT NULL) AS c,
    avg(({actual} - {predicted}) ** 2) FILTER (WHERE {actual} IS NOT NULL AND {predicted} IS NOT NULL) AS mse,
    avg(abs({actual} - {predicted})) FILTER (WHERE {actual} IS NOT NULL AND {predicted} IS NOT NULL) AS mae,
    var_pop({actual}) FILTER (WHERE {actual} IS NOT NULL AND {predicted} IS NOT NULL) AS va,
    min({actual}) FILTER (WHERE {actual} IS NOT NULL AND {predicted} IS NOT NULL) AS lo,
    max({actual}) FILTER (WHERE {actual} IS NOT NULL AND {predicted} IS NOT NULL) AS hi
  FROM {rows} GROUP BY dataset
)
SELECT d.dataset, coalesce(m.c, 0)::BIGINT AS {count_name}, m.mse, sqrt(m.mse) AS rmse, m.mae,
  CASE WHEN coalesce(m.c, 0) = 0 THEN NULL WHEN m.lo = m.hi THEN CASE WHEN m.mse = 0 THEN 1.0 ELSE 0.0 END
       ELSE 1 - m.mse / m.va END AS r2
FROM (SELECT DISTINCT dataset FROM rate_samples) d LEFT JOIN m USING (dataset)"""


LAST_VALUE_BASELINE_SQL = RATES_CTE + """,
p AS (SELECT *, lag(total_bytes_per_sec) OVER (PARTITION BY dataset ORDER BY i) AS pred FROM r),
t AS (SELECT * FROM p WHERE i >= floor(n * 0.8::DOUBLE)),""" + _metrics_sql("total_bytes_per_sec", "pred", "t", "n_test")


# ---------------------------------------------------------------- sequences


SEQUENCE_FEATURES = [
    "bytes_sent_per_sec",
    "bytes_recv_per_sec",
    "packets_sent_per_sec",
    "packets_recv_per_sec",
    "errors",
    "drops",
]


def sliding_sequences(spark: SparkSession, data_dir: str, L: int = 24) -> DataFrame:
    """Windows of L rows of six features, each paired with the next row's traffic."""
    df = rates(spark, data_dir)
    return sliding_windows(df, sized(df), SEQUENCE_FEATURES, L).select(
        "dataset", "j", "label_line_no", "x", "y"
    )


def test_sequences(spark: SparkSession, data_dir: str, L: int = 24, test_size: float = 0.2) -> DataFrame:
    """Window samples labelled train or test by their label row."""
    df = rates(spark, data_dir)
    out = sample_splits(df, sized(df), L, test_size, validation=None)
    return out.select("dataset", "r", "label_line_no", "split")


TEST_SEQUENCES_SQL = RATES_CTE + """
SELECT dataset, i::BIGINT AS r, line_no AS label_line_no,
  CASE WHEN i >= floor(n * (1 - 0.2::DOUBLE)) THEN 'test' ELSE 'train' END AS split
FROM r WHERE i >= 24"""


def validation_split(spark: SparkSession, data_dir: str, L: int = 24, test_size: float = 0.2) -> DataFrame:
    """Window samples as train, val (last tenth of training samples) or test."""
    df = rates(spark, data_dir)
    out = sample_splits(df, sized(df), L, test_size, validation=0.1)
    return out.select("dataset", "r", "split")


VALIDATION_SPLIT_SQL = RATES_CTE + """,
s AS (SELECT *, CASE WHEN i >= floor(n * (1 - 0.2::DOUBLE)) THEN 'test' ELSE 'train' END AS sp FROM r WHERE i >= 24),
k AS (SELECT *, row_number() OVER (PARTITION BY dataset, sp ORDER BY i) - 1 AS k,
        count(*) OVER (PARTITION BY dataset, sp) AS m FROM s)
SELECT dataset, i::BIGINT AS r,
  CASE WHEN sp = 'test' THEN 'test' WHEN k < floor(0.9::DOUBLE * m) THEN 'train' ELSE 'val' END AS split
FROM k"""


# ---------------------------------------------------------------- preprocessing


def preprocess_default(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every rate dataset through the default preset, written per dataset.

    The processed table is written partitioned by dataset below ``out_dir``
    (default: a new run folder), overwriting, with a ``report`` table of rows
    in and rows out per dataset beside it; the processed rows are read back.
    """
    raw = rates(spark, data_dir)
    processed = preset(raw, sized(raw))
    return write_processed(spark, raw, processed, SPEC, out_dir or run_dir(spark, "preprocess_default"))


def preprocess_sql(source: str, keys: Sequence[str], tie: str, lags: Sequence[int] = features.DEFAULT_LAGS) -> str:
    """DuckDB form of the default preset over a CTE ``src`` that already has
    NaN as NULL, with ``keys``, ``tie`` and the F1 columns."""
    part = ", ".join(keys)
    order = f'"timestamp" ASC NULLS LAST, {tie}'
    v = "total_bytes_per_sec"
    lag_cols = ", ".join(f"lag({v}, {k}) OVER w AS {v}_lag{k}" for k in lags)
    lag_ok = " AND ".join(f"{v}_lag{k} IS NOT NULL" for k in lags)
    base_cols = ["timestamp", *RATE_COLUMNS, "errors", "drops"]
    feat_cols = [
        ("hour", "0::INT"), ("day_of_week", "0::INT"), ("minute", "0::INT"), ("hour_sin", "0.0"), ("hour_cos", "0.0"),
        ("day_sin", "0.0"), ("day_cos", "0.0"), (f"{v}_ma10", "0.0"), (f"{v}_std10", "0.0"), (f"{v}_diff", "0.0"),
        *[(f"{v}_lag{k}", "0.0") for k in lags], ("z_score", "0.0"), ("is_anomaly", "false"),
    ]
    zeros = {"timestamp": None, "errors": "0::BIGINT", "drops": "0::BIGINT", **{c: "0.0" for c in RATE_COLUMNS}}
    zeros.update(dict(feat_cols))
    run = f"(PARTITION BY {part} ORDER BY {order} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    whole = f"(PARTITION BY {part} ORDER BY {order} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"

    def fill(c: str) -> str:
        parts = [f'"{c}"', f'last("{c}" IGNORE NULLS) OVER {run}', f'first("{c}" IGNORE NULLS) OVER {whole}']
        if zeros[c] is not None:
            parts.append(zeros[c])
        return f'coalesce({", ".join(parts)}) AS "{c}"'

    all_cols = base_cols + [c for c, _ in feat_cols]
    return f"""{source},
f AS (
  SELECT *, hour("timestamp")::INT AS hour, (isodow("timestamp") - 1)::INT AS day_of_week, minute("timestamp")::INT AS minute,
    sin(2 * pi() * hour("timestamp") / 24.0) AS hour_sin, cos(2 * pi() * hour("timestamp") / 24.0) AS hour_cos,
    sin(2 * pi() * (isodow("timestamp") - 1) / 7.0) AS day_sin, cos(2 * pi() * (isodow("timestamp") - 1) / 7.0) AS day_cos,
    avg({v}) OVER (w ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS {v}_ma10,
    coalesce(stddev_samp({v}) OVER (w ROWS BETWEEN 9 PRECEDING AND CURRENT ROW), 0.0) AS {v}_std10,
    coalesce({v} - lag({v}) OVER w, 0.0) AS {v}_diff,
    {lag_cols}
  FROM src WINDOW w AS (PARTITION BY {part} ORDER BY {order})
),
k AS (SELECT * FROM f WHERE {lag_ok}),
ks AS (SELECT {part}, avg({v}) AS m, stddev_samp({v}) AS sd, min({v}) AS lo, max({v}) AS hi, count({v}) AS c
       FROM k GROUP BY {part}),
kz AS (
  SELECT k.*, CASE WHEN ks.c >= 2 AND ks.lo < ks.hi THEN ({v} - ks.m) / ks.sd END AS z_score
  FROM k JOIN ks USING ({part})
),
kza AS (SELECT *, coalesce(abs(z_score) > 3, false) AS is_anomaly FROM kz)
SELECT {part}, {tie}, {", ".join(fill(c) for c in all_cols)} FROM kza"""


PREPROCESS_DEFAULT_SQL = preprocess_sql(RATES_CTE + ",\nsrc AS (SELECT * FROM r)", ["dataset"], "line_no")


# ---------------------------------------------------------------- ingest, features, reports


def rate_dataset_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Uploaded rate datasets read with a fixed schema, NaN as NULL, stored as the raw table.

    Writes ``<out_dir>/table`` (Parquet, partitioned by dataset, overwriting)
    and ``<out_dir>/csv`` (one CSV folder per dataset, header, microsecond
    times); returns the table read back.
    """
    raw = rates(spark, data_dir)
    root = out_dir or run_dir(spark, "rate_dataset_ingest")
    raw.write.mode("overwrite").partitionBy("dataset").parquet(os.path.join(root, "table"))
    write_csv(raw.select(*[c for c in raw.columns if c != "dataset"], "dataset"), os.path.join(root, "csv"), ["dataset"])
    back = spark.read.schema(RATE_SAMPLE_SCHEMA).parquet(os.path.join(root, "table"))
    return back.select(*RATE_SAMPLE_SCHEMA.fieldNames())


def load_uploads(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Load a folder of uploaded CSV files, whatever columns each brings, into the raw rate table.

    The table is ``<out_dir>/table``, partitioned by dataset; loading into one
    that exists replaces the uploaded datasets only. Returns the table read back.
    """
    return write_datasets(read_uploads(spark, folder), os.path.join(out_dir or run_dir(spark, "uploads"), "table"))


RATE_DATASET_INGEST_SQL = RATES_CTE + """
SELECT dataset, line_no, "timestamp", bytes_sent_per_sec, bytes_recv_per_sec, packets_sent_per_sec,
  packets_recv_per_sec, total_bytes_per_sec, errors, drops FROM r"""


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model's input columns chosen from the processed table's schema, in table order."""
    processed = preset(rates(spark, data_dir), SPEC)
    names = modeling.select_features(processed.schema, SPEC)
    return spark.createDataFrame(list(enumerate(names)), "position int, feature string")


MODEL_FEATURES = [
    "packets_sent_per_sec",
    "packets_recv_per_sec",
    "hour",
    "day_of_week",
    "minute",
    "hour_sin",
    "hour_cos",
    "day_sin",
    "day_cos",
    "total_bytes_per_sec_lag1",
    "total_bytes_per_sec_lag5",
    "total_bytes_per_sec_lag60",
    "total_bytes_per_sec_lag1440",
]


def align_features(spark: SparkSession, data_dir: str, feature_cols: Sequence[str] = tuple(MODEL_FEATURES)) -> DataFrame:
    """The processed table's columns in a model's feature order; missing ones raise."""
    raw = rates(spark, data_dir)
    return modeling.align_features(preset(raw, sized(raw)), list(feature_cols), KEYS)


ALIGN_FEATURES_SQL = "SELECT dataset, line_no, " + ", ".join(MODEL_FEATURES) + " FROM (" + PREPROCESS_DEFAULT_SQL + ")"


def analysis_report(spark: SparkSession, data_dir: str, datasets: Sequence[str] | None = None) -> DataFrame:
    """The dashboard report of every processed dataset, or of those named."""
    raw = rates(spark, data_dir, datasets)
    spec = sized(raw)
    return report(stored_copy(preset(raw, spec), "report-rows"), spec)


def traffic_report_cli(spark: SparkSession, data_dir: str, datasets: Sequence[str] | None = None) -> DataFrame:
    """The text report of every dataset or of those named, with z-score anomalies over the raw rates."""
    raw = rates(spark, data_dir, datasets)
    spec = sized(raw)
    scored = stored_copy(anomalies.zscore_anomalies(raw, spec), "report-rows")
    return traffic_report(scored, spec)
