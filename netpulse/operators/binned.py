"""Cumulative counters shared out over bins of equal length.

A counter's increase between two snapshots is spread evenly over the time
between them, so a bin gets its part of every increase that reaches into it.
That turns irregular polls into volumes per day, or into rates on a regular
grid. Where a counter fell (a reboot, or a wrap at its largest value), that
time is unknown and counts for nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netpulse.functions import add_micros, micros_since_epoch
from netpulse.operators.counters import RATE_OF
from netpulse.operators.series import attach
from netpulse.spec import COUNTER_SPEC, SeriesSpec

DAY_SECONDS = 86_400
VOLUMES = ("bytes_sent", "bytes_recv")


def bin_start(number: str | Column, step_seconds: int) -> Column:
    """The time at which a bin, counted from 1970-01-01, begins."""
    number = F.col(number) if isinstance(number, str) else number
    return add_micros(F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), number * F.lit(step_seconds * 1_000_000))


def _with_earlier(df: DataFrame, spec: SeriesSpec, columns: Sequence[str]) -> DataFrame:
    """One row per time of a series, with each column's last known value before it.

    ``df`` has the time in microseconds as ``at``. Of rows with equal times, a
    column takes its value from the one with the largest tie-breakers among
    those where it is known. ``_<column>`` holds the earlier ``value`` and its
    ``at``. With a block plan a series is cut into time blocks, and each block
    starts from what the blocks before it knew last.
    """
    keys = list(spec.keys)
    tie = F.struct(*spec.tie_cols)
    if spec.blocks is None:
        df = df.repartition(*keys)  # serves the grouping by time as well as the window
    rows = df.groupBy(*keys, "at").agg(*[F.max_by(c, F.when(F.col(c).isNotNull(), tie)).alias(c) for c in columns])
    known = {c: F.when(F.col(c).isNotNull(), F.struct("at", F.col(c).alias("value"))) for c in columns}
    carried: dict[str, list[Column]] = {c: [] for c in columns}
    if spec.blocks is not None:
        rows = rows.withColumn("_blk", F.floor(F.col("at") / F.lit(int(spec.blocks.block_seconds) * 1_000_000)))
        ends = rows.groupBy(*keys, "_blk").agg(*[F.max_by(known[c], F.when(F.col(c).isNotNull(), F.col("at"))).alias(f"_end_{c}") for c in columns])
        blocks_before = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
        ends = ends.select(*keys, "_blk", *[F.last(f"_end_{c}", True).over(blocks_before).alias(f"_end_{c}") for c in columns])
        rows = attach(rows, ends, [*keys, "_blk"], "inner")
        carried = {c: [F.col(f"_end_{c}")] for c in columns}
        keys = [*keys, "_blk"]
    before = Window.partitionBy(*keys).orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    earlier = [F.coalesce(F.last(known[c], True).over(before), *carried[c]).alias(f"_{c}") for c in columns]
    return rows.select(*spec.keys, "at", *columns, *earlier)


def binned_increases(df: DataFrame, spec: SeriesSpec, counters: Sequence[str], step_seconds: int, states: Sequence[str] = ()) -> DataFrame:
    """Per series and ``bin``: each counter's part of its increases, and its known time.

    ``<counter>`` is the bin's part as a double, NULL without known time;
    ``<counter>_us`` is the known time in microseconds, 0 if there is none. A
    series has every bin from its first row's to its last row's. ``states`` are
    columns that hold until the next row: a bin gets those of the latest row
    before its end, NULL where that row has none. Rows without a time are left
    out.
    """
    keys, step = list(spec.keys), step_seconds * 1_000_000
    timed = df.where(F.col(spec.time_col).isNotNull()).select(
        *keys, *spec.tie_cols, micros_since_epoch(spec.time_col).alias("at"), *counters, F.struct(F.lit(True).alias("seen"), *states).alias("state")
    )
    rows = _with_earlier(timed, spec, [*counters, "state"])

    def bin_of(at: Column) -> Column:
        return F.floor(at / F.lit(step)).cast("long")

    own, start = bin_of(F.col("at")), F.col("bin") * F.lit(step)
    since = {c: F.when(F.col(c) >= F.col(f"_{c}.value"), F.col(f"_{c}.at")) for c in counters}
    first = F.least(F.col("at"), F.col("_state.at"), *since.values())
    parts = rows.withColumn("bin", F.explode(F.sequence(bin_of(first), own)))
    sums = []
    for c in counters:
        inside = F.least(F.col("at"), start + F.lit(step)) - F.greatest(since[c], start)
        inside = F.when(since[c].isNotNull() & (inside > 0), inside)
        share = (F.col(c) - F.col(f"_{c}.value")).cast("double") * inside / (F.col("at") - F.col(f"_{c}.at"))
        sums += [F.sum(share).alias(c), F.coalesce(F.sum(inside), F.lit(0)).alias(f"{c}_us")]
    # A row's own bin shows its state; the bins since the row before it show that one's.
    # Plain columns, not structs, so that the bins are gathered by hashing and the parts need no sort.
    is_own, before = F.col("bin") == own, F.col("bin") >= bin_of(F.col("_state.at"))
    shown_at = F.when(is_own, F.col("at")).when(before, F.col("_state.at"))
    latest = [F.max_by(F.when(is_own, F.col(f"state.{s}")).when(before, F.col(f"_state.value.{s}")), shown_at).alias(s) for s in states]
    return parts.groupBy(*keys, "bin").agg(*sums, *latest).select(*keys, "bin", *[n for c in counters for n in (c, f"{c}_us")], *states)


def volume_report(df: DataFrame, spec: SeriesSpec = COUNTER_SPEC) -> DataFrame:
    """Bytes sent and received per day by interface, by host and in total.

    ``sent_seconds`` and ``recv_seconds`` tell how much of the day the bytes
    cover. Days of an interface without any known time give no row; a total is
    NULL only if all its parts are. ``level`` is 'interface', 'host' or 'all'.
    """
    days = binned_increases(df, spec, VOLUMES, DAY_SECONDS).where(" + ".join(f"{c}_us" for c in VOLUMES) + " > 0")
    days = days.withColumn("day", bin_start("bin", DAY_SECONDS).cast("date"))
    day, host, interface = F.col("day"), F.col("host"), F.col("interface")
    totals = days.groupingSets([[day, host, interface], [day, host], [day]], day, host, interface).agg(
        F.when(F.grouping("host") == 1, "all").when(F.grouping("interface") == 1, "host").otherwise("interface").alias("level"),
        *[F.sum(c).alias(c) for c in VOLUMES],
        *[(F.sum(f"{c}_us") / F.lit(1e6)).alias(f"{c.removeprefix('bytes_')}_seconds") for c in VOLUMES],
    )
    return totals.select("level", "day", "host", "interface", *VOLUMES, "sent_seconds", "recv_seconds")


def regular_rates(df: DataFrame, spec: SeriesSpec = COUNTER_SPEC, step_seconds: int = 60) -> DataFrame:
    """Each series' rates on a regular grid, without holes.

    ``step_seconds`` has to divide a day. The columns are those of
    ``counter_rates``, with the bin's start as the time: a rate is the bin's
    part of the increases over its known time, NULL without any. Steps that
    count rows, such as lags and rolling windows, then span fixed times.
    """
    if step_seconds < 1 or DAY_SECONDS % step_seconds:
        raise ValueError(f"step_seconds has to divide a day of {DAY_SECONDS} seconds: {step_seconds}")
    snaps = df.withColumns({"errors": F.col("errin") + F.col("errout"), "drops": F.col("dropin") + F.col("dropout")})
    bins = binned_increases(snaps, spec, list(RATE_OF), step_seconds, states=["errors", "drops"])
    rates = bins.select(
        *spec.keys,
        bin_start("bin", step_seconds).alias(spec.time_col),
        *[(F.col(c) / F.when(F.col(f"{c}_us") > 0, F.col(f"{c}_us") / F.lit(1e6))).alias(r) for c, r in RATE_OF.items()],
        "errors",
        "drops",
    )
    total = F.col("bytes_sent_per_sec") + F.col("bytes_recv_per_sec")
    return rates.select(*spec.keys, spec.time_col, *RATE_OF.values(), total.alias("total_bytes_per_sec"), "errors", "drops")
