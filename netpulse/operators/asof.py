"""As-of join: for each row of a series, the latest report at or before its time.

Rows and reports of a series are merged into one time order, and every row
takes the last report seen so far. That costs one sort of each series, however
many reports it has, where a join on a range of times would pair them up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netpulse.functions import micros_since_epoch
from netpulse.operators.series import attach
from netpulse.spec import SeriesSpec


def join_latest(rows: DataFrame, reports: DataFrame, spec: SeriesSpec, report_time: str, tie_cols: Sequence[str], values: Sequence[str]) -> DataFrame:
    """``rows`` with the ``values`` of the report in force at each row's time.

    That is the report of the same series with the latest ``report_time`` at or
    before the row's ``spec.time_col``; of equal times, the one with the
    largest ``tie_cols``. A value that is NULL there stays NULL: earlier
    reports do not stand in. Rows without an earlier report, or without a time,
    get NULL; reports of series that have no rows are dropped.

    With a block plan in ``spec``, a series is cut into time blocks, and each
    block starts from the last report of the blocks before it.
    """
    keys = list(spec.keys)
    report = F.struct(F.col(report_time).alias("at"), *[F.col(c).alias(f"t{i}") for i, c in enumerate(tie_cols)], *[F.col(c).alias(f"v{i}") for i, c in enumerate(values)])
    reports = reports.where(F.col(report_time).isNotNull()).select(*keys, F.col(report_time).alias("_at"), report.alias("_report"), F.lit(None).cast(_row_type(rows)).alias("_row"))
    whole = rows.select(*keys, F.col(spec.time_col).alias("_at"), F.lit(None).cast(reports.schema["_report"].dataType).alias("_report"), F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("_row"))
    merged = whole.unionByName(reports)
    order = [F.col("_at").asc_nulls_first(), F.col("_row").isNotNull(), F.col("_report")]
    before: list[Column] = []
    if spec.blocks is not None:
        step = int(spec.blocks.block_seconds) * 1_000_000
        merged = merged.withColumn("_blk", F.coalesce(F.floor(micros_since_epoch("_at") / F.lit(step)).cast("long"), F.lit(-(2**62))))
        ends = merged.groupBy(*keys, "_blk").agg(F.max("_report").alias("_last"))
        earlier = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
        merged = attach(merged, ends.select(*keys, "_blk", F.last("_last", True).over(earlier).alias("_carried")), [*keys, "_blk"], "inner")
        keys, before = [*keys, "_blk"], [F.col("_carried")]
    so_far = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = merged.withColumn("_found", F.coalesce(F.last("_report", True).over(so_far), *before)).where(F.col("_row").isNotNull())
    # The key columns themselves keep the partitioning by series for later steps.
    own = [F.col(c) if c in spec.keys else F.col(f"_row.`{c}`") for c in rows.columns]
    return found.select(*own, *[F.col(f"_found.v{i}").alias(c) for i, c in enumerate(values)])


def _row_type(rows: DataFrame):
    return rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("r")).schema["r"].dataType
