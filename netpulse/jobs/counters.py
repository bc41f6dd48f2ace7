"""Jobs over cumulative interface counters (``counter_snapshots``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netpulse.operators import anomalies, binned, counters, stats
from netpulse.plans.preprocess import choose_blocks, preprocess_default
from netpulse.session import run_dir
from netpulse.sources.tables import read_counter_snapshots, read_table
from netpulse.spec import COUNTER_SPEC

SPEC = COUNTER_SPEC


def _rates(spark: SparkSession, data_dir: str, reset_safe: bool = False) -> DataFrame:
    """Rates of every interface; a series above the size limit is processed in blocks."""
    snaps = read_counter_snapshots(spark, data_dir)
    return counters.counter_rates(snaps, SPEC, reset_safe=reset_safe, blocks=choose_blocks(snaps, SPEC))


def counter_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-second byte and packet rates of every host interface, with error and drop totals."""
    return _rates(spark, data_dir)


def counter_rates_reset_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counter rates with a falling counter (reboot or wrap) reported as unknown."""
    return _rates(spark, data_dir, reset_safe=True)


# DuckDB: snapshots once per poll id, each with its predecessor in the series.
_STEPS_CTE = """
WITH d AS (SELECT DISTINCT * FROM counter_snapshots),
o AS (
  SELECT *, lag("timestamp") OVER w AS p_ts,
    bytes_sent - lag(bytes_sent) OVER w AS d_bs, bytes_recv - lag(bytes_recv) OVER w AS d_br,
    packets_sent - lag(packets_sent) OVER w AS d_ps, packets_recv - lag(packets_recv) OVER w AS d_pr
  FROM d WINDOW w AS (PARTITION BY host, interface ORDER BY "timestamp", poll_id)
),
e AS (SELECT *, (epoch_us("timestamp") - epoch_us(p_ts)) / 1e6 AS el FROM o WHERE p_ts IS NOT NULL)"""


def _rate_sql(reset_safe: bool) -> str:
    def r(d: str) -> str:
        num = f"CASE WHEN {d} >= 0 THEN {d} END" if reset_safe else d
        return f"CASE WHEN el = 0 THEN NULL ELSE ({num})::DOUBLE / el END"

    tot = "d_bs + d_br" if not reset_safe else "CASE WHEN d_bs >= 0 AND d_br >= 0 THEN d_bs + d_br END"
    return _STEPS_CTE + f"""
SELECT poll_id, host, interface, "timestamp", {r('d_bs')} AS bytes_sent_per_sec, {r('d_br')} AS bytes_recv_per_sec,
  {r('d_ps')} AS packets_sent_per_sec, {r('d_pr')} AS packets_recv_per_sec,
  CASE WHEN el = 0 THEN NULL ELSE ({tot})::DOUBLE / el END AS total_bytes_per_sec,
  errin + errout AS errors, dropin + dropout AS drops
FROM e"""


COUNTER_RATES_SQL = _rate_sql(False)
COUNTER_RATES_RESET_SAFE_SQL = _rate_sql(True)


def interface_select(spark: SparkSession, data_dir: str, name: str = "eth0") -> DataFrame:
    """Snapshots of one named interface across all hosts; an unknown name raises."""
    return counters.interface_select(read_counter_snapshots(spark, data_dir), name)


INTERFACE_SELECT_SQL = """
SELECT DISTINCT * FROM counter_snapshots WHERE interface = 'eth0'"""


def host_counter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-host counters: the sum over a host's interfaces on a five-minute grid."""
    return counters.host_counter_totals(read_counter_snapshots(spark, data_dir), 300)


HOST_COUNTER_TOTALS_SQL = """
WITH g AS (
  SELECT *, make_timestamp(((epoch_us("timestamp") - 1) // 300000000 + 1) * 300000000) AS grid_time
  FROM counter_snapshots
),
l AS (
  SELECT *, row_number() OVER (PARTITION BY host, interface, grid_time ORDER BY "timestamp" DESC, poll_id DESC) AS rn
  FROM g
)
SELECT host, grid_time, count(*)::BIGINT AS n_interfaces,
  sum(bytes_sent)::BIGINT AS bytes_sent, sum(bytes_recv)::BIGINT AS bytes_recv,
  sum(packets_sent)::BIGINT AS packets_sent, sum(packets_recv)::BIGINT AS packets_recv,
  sum(errin)::BIGINT AS errin, sum(errout)::BIGINT AS errout, sum(dropin)::BIGINT AS dropin,
  sum(dropout)::BIGINT AS dropout
FROM l WHERE rn = 1 GROUP BY host, grid_time"""


def interface_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capacity report: how heavily each interface uses its line speed on average, at p95 and at its peak."""
    snaps = read_counter_snapshots(spark, data_dir)
    return counters.utilisation(snaps, read_table(spark, data_dir, "interface_speeds"), SPEC.with_blocks(choose_blocks(snaps, SPEC)))


INTERFACE_UTILISATION_SQL = "WITH rr AS (" + COUNTER_RATES_RESET_SAFE_SQL + """),
s AS (
  SELECT host, interface, valid_from, max_by(speed_bps, speed_id) FILTER (WHERE speed_bps IS NOT NULL) AS speed_bps,
    max(speed_id) AS latest, max(speed_id) FILTER (WHERE speed_bps IS NOT NULL) AS latest_known
  FROM interface_speeds GROUP BY ALL
),
u AS (
  SELECT rr.host, rr.interface, rr."timestamp",
    CASE WHEN bytes_sent_per_sec IS NOT NULL AND bytes_recv_per_sec IS NOT NULL AND speed_bps > 0 AND latest = latest_known
      THEN 8 * greatest(bytes_sent_per_sec, bytes_recv_per_sec) / speed_bps END AS u
  FROM rr ASOF LEFT JOIN s ON rr.host = s.host AND rr.interface = s.interface AND rr."timestamp" >= s.valid_from
)
SELECT host, interface, count(*)::BIGINT AS rate_rows, count(u)::BIGINT AS known_rows, avg(u) AS mean_util,
  quantile_cont(u, 0.95) AS p95_util, max(u) AS max_util,
  arg_min("timestamp", (-u, "timestamp")) FILTER (WHERE u IS NOT NULL) AS peak_at
FROM u GROUP BY host, interface"""


def polling_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """When the collector lost sight of an interface: every gap in its polling, and the polls missed."""
    snaps = read_counter_snapshots(spark, data_dir)
    return counters.polling_outages(snaps, SPEC.with_blocks(choose_blocks(snaps, SPEC)))


POLLING_OUTAGES_SQL = """
WITH t AS (SELECT DISTINCT host, interface, "timestamp" AS ts FROM counter_snapshots),
g AS (
  SELECT *, lag(ts) OVER (PARTITION BY host, interface ORDER BY ts) AS last_seen,
    epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY host, interface ORDER BY ts)) AS d
  FROM t
),
m AS (SELECT host, interface, median(d) AS m FROM g GROUP BY ALL)
SELECT host, interface, last_seen, ts AS seen_again, (floor(d / m + 0.5) - 1)::BIGINT AS missed_polls
FROM g JOIN m USING (host, interface) WHERE floor(d / m + 0.5) - 1 >= 1"""


def interface_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, spread and peak of each interface's traffic rate by hour of day."""
    return stats.hourly_profile(_rates(spark, data_dir), SPEC).select(
        "host", "interface", "hour", "rows", "mean", "std", "max"
    )


INTERFACE_HOURLY_PROFILE_SQL = "WITH rr AS (" + COUNTER_RATES_SQL.replace("WITH d AS", "SELECT * FROM (WITH d AS", 1) + """))
SELECT host, interface, hour("timestamp")::INT AS hour, count(*)::BIGINT AS rows, avg(total_bytes_per_sec) AS mean,
  coalesce(stddev_samp(total_bytes_per_sec), 0.0) AS std, max(total_bytes_per_sec) AS max
FROM rr GROUP BY host, interface, hour("timestamp")"""


def interface_anomaly_summary(spark: SparkSession, data_dir: str, threshold: float = 3.0) -> DataFrame:
    """Per interface: how many traffic rates are z-score anomalies, their share, mean, max and first time.

    The rates are already partitioned by interface, so the z-score statistics
    are window aggregates over the same partitions.
    """
    snaps = read_counter_snapshots(spark, data_dir)
    plan = choose_blocks(snaps, SPEC)
    rates = counters.counter_rates(snaps, SPEC, blocks=plan)
    scored = anomalies.zscore_in_series(rates, SPEC.with_blocks(plan), threshold)
    flag, v = F.col("is_anomaly"), F.col("total_bytes_per_sec")
    return scored.groupBy("host", "interface").agg(
        F.count(F.lit(1)).alias("rate_rows"),
        F.count_if(flag).cast("long").alias("anomaly_count"),
        (F.count_if(flag).cast("double") / F.count(F.lit(1)).cast("double")).alias("anomaly_ratio"),
        F.avg(F.when(flag, v)).alias("anomaly_mean"),
        F.max(F.when(flag, v)).alias("anomaly_max"),
        F.min(F.when(flag, F.col("timestamp"))).alias("first_anomaly"),
    )


INTERFACE_ANOMALY_SUMMARY_SQL = "WITH rr AS (" + COUNTER_RATES_SQL.replace("WITH d AS", "SELECT * FROM (WITH d AS", 1) + """)),
s AS (
  SELECT host, interface, avg(total_bytes_per_sec) AS m, stddev_samp(total_bytes_per_sec) AS sd,
    min(total_bytes_per_sec) AS lo, max(total_bytes_per_sec) AS hi, count(total_bytes_per_sec) AS c
  FROM rr GROUP BY host, interface
),
z AS (
  SELECT rr.*, coalesce(s.c >= 2 AND s.lo < s.hi AND abs((total_bytes_per_sec - s.m) / s.sd) > 3, false) AS a
  FROM rr JOIN s USING (host, interface)
)
SELECT host, interface, count(*)::BIGINT AS rate_rows, (count(*) FILTER (WHERE a))::BIGINT AS anomaly_count,
  (count(*) FILTER (WHERE a)) / count(*)::DOUBLE AS anomaly_ratio,
  avg(total_bytes_per_sec) FILTER (WHERE a) AS anomaly_mean, max(total_bytes_per_sec) FILTER (WHERE a) AS anomaly_max,
  min("timestamp") FILTER (WHERE a) AS first_anomaly
FROM z GROUP BY host, interface"""


def anomaly_incidents(spark: SparkSession, data_dir: str, threshold: float = 3.0, quiet_minutes: float = 10) -> DataFrame:
    """When each host's traffic was anomalous, on which interfaces and by how much.

    Rates that cross a counter reset are unknown, so a reboot is no incident.
    """
    snaps = read_counter_snapshots(spark, data_dir)
    plan = choose_blocks(snaps, SPEC)
    rates = counters.counter_rates(snaps, SPEC, reset_safe=True, blocks=plan)
    scored = anomalies.zscore_in_series(rates, SPEC.with_blocks(plan), threshold)
    return anomalies.incidents(scored, SPEC, quiet_seconds=60 * quiet_minutes)


ANOMALY_INCIDENTS_SQL = "WITH rr AS (" + COUNTER_RATES_RESET_SAFE_SQL + """),
s AS (
  SELECT host, interface, avg(total_bytes_per_sec) AS m, stddev_samp(total_bytes_per_sec) AS sd,
    min(total_bytes_per_sec) AS lo, max(total_bytes_per_sec) AS hi
  FROM rr GROUP BY host, interface
),
a AS (
  SELECT rr.*, abs((total_bytes_per_sec - m) / sd) AS z FROM rr JOIN s USING (host, interface)
  WHERE lo < hi AND abs((total_bytes_per_sec - m) / sd) > 3
),
g AS (SELECT *, coalesce(epoch_us("timestamp") - epoch_us(lag("timestamp") OVER w) > 600000000, true) AS new FROM a WINDOW w AS (PARTITION BY host ORDER BY "timestamp")),
n AS (SELECT *, sum(new::INT) OVER (PARTITION BY host ORDER BY "timestamp") AS incident FROM g)
SELECT host, min("timestamp") AS started_at, max("timestamp") AS ended_at, count(*)::BIGINT AS n_samples,
  list_sort(list(DISTINCT interface)) AS interfaces, max(z) AS max_abs_z, max(total_bytes_per_sec) AS peak_bytes_per_sec
FROM n GROUP BY host, incident"""


def traffic_volume_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes that every interface, every host and the whole network sent and received each day."""
    snaps = read_counter_snapshots(spark, data_dir)
    return binned.volume_report(snaps, SPEC.with_blocks(choose_blocks(snaps, SPEC)))


def _increases_cte(counters_: list[str]) -> str:
    """DuckDB: every known increase ``inc`` of a counter ``c`` from time ``a`` to ``b``, in microseconds."""
    known = " UNION ALL ".join(
        f"""SELECT host, interface, '{c}' AS c, epoch_us("timestamp") AS b, arg_max({c}, poll_id) AS v
  FROM counter_snapshots WHERE {c} IS NOT NULL GROUP BY ALL"""
        for c in counters_
    )
    return f"""
WITH known AS ({known}),
steps AS (SELECT *, lag(b) OVER w AS a, v - lag(v) OVER w AS inc FROM known WINDOW w AS (PARTITION BY host, interface, c ORDER BY b)),
up AS (SELECT * FROM steps WHERE inc >= 0)"""


def _binned_cte(step: int) -> str:
    """DuckDB: the parts of the increases in bins of ``step`` microseconds, with the time ``us`` they cover."""
    return f""",
cut AS (SELECT *, unnest(generate_series(a // {step}, (b - 1) // {step})) AS bin FROM up),
parts AS (SELECT *, least(b, (bin + 1) * {step}) - greatest(a, bin * {step}) AS us FROM cut)"""


TRAFFIC_VOLUME_REPORT_SQL = _increases_cte(["bytes_sent", "bytes_recv"]) + _binned_cte(86_400_000_000) + """,
days AS (
  SELECT make_timestamp(bin * 86400000000)::DATE AS day, host, interface,
    sum(inc::DOUBLE * us / (b - a)) FILTER (WHERE c = 'bytes_sent') AS bytes_sent,
    sum(inc::DOUBLE * us / (b - a)) FILTER (WHERE c = 'bytes_recv') AS bytes_recv,
    coalesce(sum(us) FILTER (WHERE c = 'bytes_sent'), 0) / 1e6 AS sent_seconds,
    coalesce(sum(us) FILTER (WHERE c = 'bytes_recv'), 0) / 1e6 AS recv_seconds
  FROM parts GROUP BY ALL
)
SELECT 'interface' AS level, * FROM days
UNION ALL
SELECT 'host', day, host, NULL, sum(bytes_sent), sum(bytes_recv), sum(sent_seconds), sum(recv_seconds) FROM days GROUP BY day, host
UNION ALL
SELECT 'all', day, NULL, NULL, sum(bytes_sent), sum(bytes_recv), sum(sent_seconds), sum(recv_seconds) FROM days GROUP BY day"""


def regular_rate_series(spark: SparkSession, data_dir: str, step_seconds: int = 60) -> DataFrame:
    """Each interface's rates on a regular time grid, so that lags and windows span fixed times."""
    snaps = read_counter_snapshots(spark, data_dir)
    return binned.regular_rates(snaps, SPEC.with_blocks(choose_blocks(snaps, SPEC)), step_seconds)


REGULAR_RATE_SERIES_SQL = _increases_cte(list(counters.RATE_OF)) + _binned_cte(60_000_000) + """,
rate AS (SELECT host, interface, bin, c, sum(inc::DOUBLE * us / (b - a)) / (sum(us) / 1e6) AS r FROM parts GROUP BY ALL),
wide AS (
  SELECT host, interface, bin, max(r) FILTER (WHERE c = 'bytes_sent') AS bs, max(r) FILTER (WHERE c = 'bytes_recv') AS br,
    max(r) FILTER (WHERE c = 'packets_sent') AS ps, max(r) FILTER (WHERE c = 'packets_recv') AS pr
  FROM rate GROUP BY ALL
),
snap AS (SELECT DISTINCT ON (host, interface, "timestamp") *, epoch_us("timestamp") AS seen_us FROM counter_snapshots ORDER BY host, interface, "timestamp", poll_id DESC),
grid AS (SELECT host, interface, unnest(generate_series(min(seen_us) // 60000000, max(seen_us) // 60000000)) AS bin FROM snap GROUP BY host, interface),
ends AS (SELECT *, (bin + 1) * 60000000 AS bin_end FROM grid)
SELECT e.host, e.interface, make_timestamp(e.bin * 60000000) AS "timestamp", bs AS bytes_sent_per_sec, br AS bytes_recv_per_sec,
  ps AS packets_sent_per_sec, pr AS packets_recv_per_sec, bs + br AS total_bytes_per_sec,
  errin + errout AS errors, dropin + dropout AS drops
FROM ends e ASOF JOIN snap s ON e.host = s.host AND e.interface = s.interface AND e.bin_end > s.seen_us
LEFT JOIN wide w ON e.host = w.host AND e.interface = w.interface AND e.bin = w.bin"""


INTERFACE_SERIES_COLUMNS = ["host", "interface", "poll_id"]


def interface_rate_series(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each interface's counters as a preprocessed rate series, written partitioned by host.

    Rates, then the default preset with the interface in place of the dataset
    and the poll id as tie-breaker. Series with at most 1,440 rate rows keep
    no rows. The table is written below ``out_dir`` (default: a new run
    folder) and read back.
    """
    snaps = read_counter_snapshots(spark, data_dir)
    # Series length from the raw snapshots: one cheap count instead of a pass over the rates.
    blocks = choose_blocks(snaps, SPEC)
    rates = counters.counter_rates(snaps, SPEC, blocks=blocks)
    rates = rates.select(*INTERFACE_SERIES_COLUMNS, *[c for c in rates.columns if c not in INTERFACE_SERIES_COLUMNS])
    processed = preprocess_default(rates, SPEC, blocks=blocks)
    path = out_dir or run_dir(spark, "interface_rate_series")
    processed.write.mode("overwrite").partitionBy("host").parquet(path)
    back = spark.read.schema(processed.schema).parquet(path)
    return back.select(*processed.columns)
