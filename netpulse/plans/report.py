"""Per-series reports: the dashboard report and the text report.

Each report takes three passes over the rows: grouping sets give the totals and
the profiles by hour and weekday, one sort of each series finds the rows that are
shown by themselves, and the third pass counts the histogram or describes the
columns. Sections are joined on the series keys. Arrays inside a report are bounded by
construction (10 peaks, 10 anomaly samples, 24 hours, 7 weekdays, at most
200 histogram bins, a downsampled timeline of about ``timeline_max_points``
points), so collecting them per series never gathers an unbounded group. A
section whose input columns are missing is NULL.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netpulse.functions import BYTES_PER_MB, WEEKDAY_LABELS, micros_between, weekday_monday0
from netpulse.operators import series as ser
from netpulse.operators import stats
from netpulse.session import cut_lineage
from netpulse.sources.tables import RATE_COLUMNS
from netpulse.spec import SeriesSpec

QUANTILES = {"median": 0.5, "p95": 0.95, "p99": 0.99}


def _listed(entry: Column) -> Column:
    """Aggregate: the entries that are not NULL, in order; NULL without any."""
    entries = F.array_sort(F.collect_list(entry))
    return F.when(F.size(entries) > 0, entries)


def _profiles(df: DataFrame, spec: SeriesSpec, totals: Sequence[str] = ()) -> DataFrame:
    """One row per series with its totals and its profiles by hour and weekday, from one pass.

    ``all`` holds the row count, first and last time, statistics of the value,
    those of the anomalous values, and the sums of the columns in ``totals``.
    """
    keys, ts = [F.col(k) for k in spec.keys], F.col(spec.time_col)
    value = F.col(spec.value_col) if spec.value_col in df.columns else F.lit(None).cast("double")
    flag = F.col("is_anomaly") if "is_anomaly" in df.columns else F.lit(False)
    rows = df.select(*keys, *totals, ts.alias("_at"), value.alias("_v"), flag.alias("_flag"), F.hour(ts).alias("hour"), weekday_monday0(ts).alias("day_of_week"))
    hour, day, v, flagged = F.col("hour"), F.col("day_of_week"), F.col("_v"), F.when(F.col("_flag"), F.col("_v"))
    cells = rows.groupingSets([keys, [*keys, hour], [*keys, day]], *keys, hour, day).agg(
        F.grouping("hour").alias("_no_hour"),
        F.grouping("day_of_week").alias("_no_day"),
        F.count(F.lit(1)).alias("rows"),
        F.min("_at").alias("start"),
        F.max("_at").alias("end"),
        F.count(v).alias("n"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("_std"),
        F.count_if("_flag").cast("long").alias("anomalies"),
        F.avg(flagged).alias("anomaly_mean"),
        F.max(flagged).alias("anomaly_max"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(f"total_{c}") for c in totals],
    )
    std, name = F.coalesce("_std", F.lit(0.0)).alias("std"), F.get(F.lit(WEEKDAY_LABELS), day).alias("day_name")
    overall = ["rows", "start", "end", "min", "max", "mean", F.when(F.col("n") == 1, 0.0).otherwise(F.col("_std")).alias("std")]
    overall += ["anomalies", "anomaly_mean", "anomaly_max", *[f"total_{c}" for c in totals]]
    return cells.groupBy(*keys).agg(
        F.first(F.when((F.col("_no_hour") == 1) & (F.col("_no_day") == 1), F.struct(*overall)), True).alias("all"),
        _listed(F.when((F.col("_no_hour") == 0) & hour.isNotNull(), F.struct("hour", "mean", std, "max"))).alias("hourly"),
        _listed(F.when((F.col("_no_day") == 0) & day.isNotNull(), F.struct("day_of_week", name, "mean", std, "max"))).alias("daily"),
    )


def _shown_rows(df: DataFrame, spec: SeriesSpec, peaks: int, samples: int, points: int | None = None) -> DataFrame:
    """One row per series with its largest values, first anomalies and a thinned timeline.

    Positions, ranks and, with a timeline, the quantiles in ``QUANTILES`` come
    from one sort of each series. With a block plan each list is found by itself, so
    that no task holds a long series.
    """
    keys, v = list(spec.keys), F.col(spec.value_col)
    scored = "is_anomaly" in df.columns and "z_score" in df.columns
    shown = [*keys, F.col(spec.time_col).alias("timestamp"), v.alias("value"), (F.col("z_score") if scored else F.lit(None).cast("double")).alias("z_score")]
    none = F.lit(None).cast("long")
    quantiles = F.lit(None).cast("array<double>")
    if spec.blocks is not None:
        from netpulse.operators import blocked

        def part(rows: DataFrame, number: str, name: str) -> DataFrame:
            return rows.select(*shown, *[(F.col(number).cast("long") if n == name else none).alias(n) for n in ("_peak", "_sample", "_point")])

        rows = part(stats.top_peaks(df, spec, peaks), "rank", "_peak")
        if scored:
            rows = rows.unionByName(part(stats.first_k_flagged(df, spec, "is_anomaly", samples), "rank", "_sample"))
        if points:
            rows = rows.unionByName(part(ser.stride_downsample(df, spec, points), "i", "_point"))
            exact = blocked.exact_quantiles(df, spec, spec.value_col, list(QUANTILES.values()))
            rows = ser.attach(rows, exact.select(*keys, F.array(*[f"q{i}" for i in range(len(QUANTILES))]).alias("_q")), keys)
            quantiles = F.col("_q")
    else:
        largest_first = Window.partitionBy(*keys).orderBy(v.desc_nulls_last(), *spec.order_cols)
        found = [F.when(v.isNotNull(), F.row_number().over(largest_first)).cast("long").alias("_peak")]
        found += [F.when(F.col("is_anomaly"), F.count_if("is_anomaly").over(spec.running())).cast("long").alias("_sample") if scored else none.alias("_sample")]
        if points:
            step = F.greatest(F.lit(1), F.floor(F.count(F.lit(1)).over(spec.group()) / F.lit(ser.clamp(points, 10, 5000))))
            found += [(F.row_number().over(spec.window()) - 1).cast("long").alias("_i"), step.alias("_step"), F.percentile(v, list(QUANTILES.values())).over(spec.group()).alias("_q")]
            quantiles = F.col("_q")
        rows = df.select(*shown, *found)
        kept = {"_peak": F.when(F.col("_peak") <= peaks, F.col("_peak")), "_sample": F.when(F.col("_sample") <= samples, F.col("_sample"))}
        kept["_point"] = F.when(F.col("_i") % F.col("_step") == 0, F.col("_i")) if points else none
        rows = rows.withColumns(kept).where(F.coalesce(*kept).isNotNull())

    def listed(number: str, *fields: str) -> Column:
        entries = _listed(F.when(F.col(number).isNotNull(), F.struct(number, *fields)))
        return F.transform(entries, lambda x: F.struct(*[x[f].alias(f) for f in fields]))

    return rows.groupBy(*keys).agg(
        listed("_peak", "timestamp", "value").alias("peaks"),
        listed("_sample", "timestamp", "value", "z_score").alias("samples"),
        listed("_point", "timestamp", "value").alias("timeline"),
        F.first(quantiles).alias("quantiles"),
    )


def analysis_report(
    df: DataFrame,
    spec: SeriesSpec,
    bins: int = 50,
    timeline_max_points: int = 500,
    top_n_peaks: int = 10,
    anomaly_samples: int = 10,
) -> DataFrame:
    """One row per series: profile, statistics, peaks, hourly and weekday profiles,
    anomalies, histogram and downsampled timeline."""
    keys = list(spec.keys)
    out = cut_lineage(_profiles(df, spec))
    sections = {
        "rows": F.col("all.rows"),
        "columns": F.lit(df.columns),
        "stats": None,
        "period": F.struct("all.start", "all.end"),
        **dict.fromkeys(["peaks", "hourly", "daily", "anomalies", "distribution", "timeline"]),
    }
    if spec.value_col in df.columns:
        hist = stats.histogram(df, spec, bins, out.select(*keys, "all.min", "all.max"))
        hist = hist.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("bin", "lower", "upper", "count"))).alias("_h"))
        out = _joined(_joined(out, _shown_rows(df, spec, top_n_peaks, anomaly_samples, timeline_max_points), keys), hist, keys)
        quantiles = [F.get("quantiles", F.lit(i)).alias(q) for i, q in enumerate(QUANTILES)]
        sections |= {
            "stats": F.struct("all.min", "all.max", "all.mean", quantiles[0], "all.std", *quantiles[1:]),
            "peaks": F.col("peaks"),
            "hourly": F.col("hourly"),
            "daily": F.transform("daily", lambda x: x.dropFields("day_name")),
            "distribution": F.when(
                F.col("_h").isNotNull(),
                F.struct(
                    F.concat(F.col("_h.lower"), F.array(F.element_at("_h", -1)["upper"])).alias("bin_edges"),
                    F.col("_h.count").alias("counts"),
                ),
            ),
            "timeline": F.col("timeline"),
        }
        if "is_anomaly" in df.columns and "z_score" in df.columns:
            ratio = F.col("all.anomalies").cast("double") / F.col("all.rows")
            samples = F.coalesce("samples", F.array().cast(out.schema["samples"].dataType))
            sections["anomalies"] = F.struct(F.col("all.anomalies").alias("count"), ratio.alias("ratio"), samples.alias("samples"))
    return out.select(*keys, *[(F.lit(None) if c is None else c).alias(name) for name, c in sections.items()])


def _joined(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a section; without keys both sides are the one row of the single series."""
    if keys:
        return left.join(right, list(keys), "left")
    return left.withColumn("_one", F.lit(1)).join(right.withColumn("_one", F.lit(1)), "_one", "left").drop("_one")


def _fmt(x: Column, digits: int = 2) -> Column:
    return F.coalesce(F.format_number(x, digits), F.lit("n/a"))


def _time(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit("n/a"))


def _named(row: Column, **fields: str) -> list[Column]:
    return [F.concat(F.lit(f"{label} "), _fmt(row[field])) for label, field in fields.items()]


def _lines(entries: str, parts: Callable[[Column], list[Column]]) -> Column:
    """An indented line for each entry of an array column; NULL without entries."""
    return F.array_join(F.transform(entries, lambda x: F.concat(F.lit("  "), F.concat_ws("  ", *parts(x)))), "\n")


def traffic_report(df: DataFrame, spec: SeriesSpec, columns=RATE_COLUMNS, anomaly_samples: int = 10) -> DataFrame:
    """The text report per series: basic statistics, error and drop totals, peak
    time and hour, hourly and weekday patterns and anomalies.

    Returns the sections as columns and the printable text in ``report``.
    """
    keys = list(spec.keys)
    totals = [c for c in ("errors", "drops") if c in df.columns]
    desc = stats.describe_columns(df, spec, [c for c in columns if c in df.columns])
    desc = desc.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("metric", "count", "mean", "std", "min", "p25", "p50", "p75", "max"))).alias("statistics")
    )
    out = _joined(_joined(_profiles(df, spec, totals), desc, keys), _shown_rows(df, spec, 10, anomaly_samples), keys)
    peak = F.get("peaks", F.lit(0))
    means = F.filter("hourly", lambda x: x["mean"].isNotNull())
    busiest = F.get(F.array_sort(F.transform(means, lambda x: F.struct((-x["mean"]).alias("below"), x["hour"].alias("hour")))), F.lit(0))
    sections = {
        "rows": F.col("all.rows"),
        "statistics": F.col("statistics"),
        **{f"total_{c}": F.col(f"all.total_{c}") for c in totals},
        "peak_value": peak["value"],
        "peak_time": peak["timestamp"],
        "peak_mb_per_sec": peak["value"] / F.lit(float(BYTES_PER_MB)),
        "peak_hour": busiest["hour"],
        "peak_mean": -busiest["below"],
        "hourly": F.col("hourly"),
        "daily": F.col("daily"),
    }
    if "is_anomaly" in df.columns:
        sections |= {
            "anomaly_count": F.col("all.anomalies"),
            "anomaly_percent": F.col("all.anomalies").cast("double") / F.col("all.rows") * 100.0,
            "anomaly_mean": F.col("all.anomaly_mean"),
            "anomaly_max": F.col("all.anomaly_max"),
        }
        if "z_score" in df.columns:
            sections["anomaly_samples"] = F.col("samples")
    hidden = {"_start": F.col("all.start"), "_end": F.col("all.end"), "_peaks": F.col("peaks")}
    out = out.select(*keys, *[c.alias(name) for name, c in (sections | hidden).items()])
    lines = [
        F.concat(F.lit("== "), F.concat_ws("/", *[F.col(k).cast("string") for k in keys]), F.lit(" ==")),
        F.concat(F.lit("rows: "), F.col("rows").cast("string")),
        F.concat(F.lit("period: "), _time("_start"), F.lit(" to "), _time("_end"),
                 F.lit(" ("), _fmt(micros_between("_start", "_end") / 3.6e9), F.lit(" h)")),
        F.lit("statistics:"),
        _lines("statistics", lambda x: [x["metric"], *_named(x, mean="mean", median="p50", std="std", min="min", max="max")]),
    ]
    if "total_errors" in out.columns:
        lines.append(F.concat(F.lit("total errors: "), F.col("total_errors").cast("string")))
    if "total_drops" in out.columns:
        lines.append(F.concat(F.lit("total drops: "), F.col("total_drops").cast("string")))
    lines += [
        F.concat(F.lit("peak: "), _fmt(F.col("peak_value")), F.lit(" B/s ("), _fmt(F.col("peak_mb_per_sec")), F.lit(" MB/s) at "),
                 F.coalesce(F.col("peak_time").cast("string"), F.lit("n/a"))),
        F.concat(F.lit("busiest hour: "), F.coalesce(F.col("peak_hour").cast("string"), F.lit("n/a")), F.lit(" (mean "), _fmt(F.col("peak_mean")), F.lit(")")),
        F.lit("largest values:"),
        _lines("_peaks", lambda x: [F.coalesce(x["timestamp"].cast("string"), F.lit("n/a")), _fmt(x["value"])]),
        F.lit("by hour:"),
        _lines("hourly", lambda x: [F.lpad(x["hour"].cast("string"), 2, "0"), *_named(x, mean="mean", std="std", max="max")]),
        F.lit("by weekday:"),
        _lines("daily", lambda x: [x["day_name"], *_named(x, mean="mean", std="std", max="max")]),
    ]
    if "anomaly_count" in out.columns:
        lines.append(F.concat(F.lit("anomalies: "), F.col("anomaly_count").cast("string"), F.lit(" ("), _fmt(F.col("anomaly_percent")), F.lit("%)")))
    if "anomaly_samples" in out.columns:
        def sample(x):
            return F.concat(
                F.lit("  "), x["timestamp"].cast("string"), F.lit("  "), _fmt(x["value"]), F.lit("  z="), _fmt(x["z_score"])
            )

        lines.append(F.coalesce(F.array_join(F.transform("anomaly_samples", sample), "\n"), F.lit("")))
    return out.withColumn("report", F.concat_ws("\n", *lines)).drop("_start", "_end", "_peaks")

