"""Sliding windows, their train/validation/test labels, and model-ready samples.

A sample is labelled by row r and looks at rows r - L .. r - 1. It belongs to
the split of its label row, so test windows borrow the last training rows.
Of the training samples, the last tenth (in r order) validate.

Window arrays multiply the data by L; they are built for export and
inspection. Model training ships each series' 2-D rows to one Python worker
and cuts the windows there (see ``netpulse.operators.modeling``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netpulse.operators.series import train_rows, with_position, with_series_count
from netpulse.spec import SeriesSpec


def sliding_windows(df: DataFrame, spec: SeriesSpec, features: Sequence[str], L: int) -> DataFrame:
    """One sample per row r >= L: ``x`` = feature rows r-L..r-1, ``y`` = value at r.

    ``collect_list`` of whole feature arrays keeps NULL elements, so every
    window has exactly L rows.
    """
    row = F.array(*[F.col(c).cast("double") for c in features])
    out = with_position(df, spec)
    if spec.blocks is not None:
        from netpulse.operators import blocked

        out = blocked.with_halo(out, spec, spec.blocks, L, "i")
        w = Window.partitionBy(*spec.keys, "_g").orderBy("i").rowsBetween(-L, -1)
        out = out.withColumn("x", F.collect_list(row).over(w)).filter(~F.col("_halo")).drop("_halo", "_g")
    else:
        out = out.withColumn("x", F.collect_list(row).over(spec.rows(-L, -1)))
    out = out.filter(F.col("i") >= L)
    return out.select(
        *spec.keys,
        (F.col("i") - L).alias("j"),
        F.col("i").alias("r"),
        *[F.col(c).alias("label_line_no") for c in spec.tie_cols[:1]],
        spec.time_col,
        "x",
        F.col(spec.value_col).cast("double").alias("y"),
    )


def split_label(r, n, L: int, test_size: float, validation: float | None):
    """'test' for a label row past the training rows; else 'train' or 'val'.

    With m = max(0, n_train - L) training samples numbered k = r - L, the
    first floor(validation * m) train and the rest validate.
    """
    n_train = train_rows(test_size, n)
    test = r >= n_train
    if validation is None:
        return F.when(test, "test").otherwise("train")
    m = F.greatest(n_train - F.lit(L), F.lit(0))
    keep = F.floor(m.cast("double") * F.lit(float(1.0 - validation)))
    return F.when(test, "test").when((r - F.lit(L)) < keep, "train").otherwise("val")


def sample_splits(
    df: DataFrame, spec: SeriesSpec, L: int, test_size: float = 0.2, validation: float | None = 0.1
) -> DataFrame:
    """``(keys, r, label_line_no, split)`` for every label row r >= L."""
    out = with_series_count(with_position(df, spec, "r"), spec)
    out = out.filter(F.col("r") >= L)
    return out.select(
        *spec.keys,
        "r",
        *[F.col(c).alias("label_line_no") for c in spec.tie_cols[:1]],
        split_label(F.col("r"), F.col("n"), L, test_size, validation).alias("split"),
    )
