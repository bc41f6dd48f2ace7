"""Column expressions shared by the operators.

Everything here returns a ``pyspark.sql.Column`` built from Spark's own
functions, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Microseconds since 1970-01-01 of a zone-less timestamp. ``unix_micros``
# rejects TIMESTAMP_NTZ, so the difference to a zone-less epoch is used.
EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

# Short weekday labels, Monday first, indexed by the Monday = 0 weekday.
WEEKDAY_LABELS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]

# Bytes in one megabyte (binary) and bytes per second in one kbps.
BYTES_PER_MB = 1024 * 1024
BYTES_PER_SEC_PER_KBPS = 125


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes SQL NULL; NULL stays NULL; every other value is kept."""
    return F.nanvl(col_of(c), F.lit(None).cast("double"))


def micros_since_epoch(ts: str | Column) -> Column:
    return F.timestamp_diff("MICROSECOND", F.expr(EPOCH_NTZ), col_of(ts))


def micros_between(start: str | Column, end: str | Column) -> Column:
    """Signed microseconds from ``start`` to ``end``; works on TIMESTAMP_NTZ."""
    return F.timestamp_diff("MICROSECOND", col_of(start), col_of(end))


def add_micros(ts: str | Column, micros: str | Column) -> Column:
    return F.timestamp_add("MICROSECOND", col_of(micros), col_of(ts))


def weekday_monday0(ts: str | Column) -> Column:
    """Day of week with Monday = 0 and Sunday = 6 (not Spark's ``dayofweek``)."""
    return F.weekday(col_of(ts))


def cyclical(value: Column, period: float) -> tuple[Column, Column]:
    angle = F.lit(2.0 * math.pi) * value.cast("double") / F.lit(float(period))
    return F.sin(angle), F.cos(angle)


def safe_div(num: Column, den: Column) -> Column:
    """Division that yields NULL instead of raising on a zero divisor."""
    return F.try_divide(num, den)


def zscore(v: Column, mean: Column, std: Column, lo: Column, hi: Column, n: Column) -> Column:
    """(v - mean) / std, NULL when v is NULL, fewer than two values exist or all are equal.

    Equality is tested on min and max: the floating-point std of a constant
    series is not exactly zero and would flag every row.
    """
    return F.when((n >= 2) & (lo < hi), F.try_divide(v - mean, std))


def pearson(a: str | Column, b: str | Column) -> Column:
    """Pearson r over the rows where both sides are non-null.

    ``corr`` raises on a constant column under ANSI mode. The regression sums
    give the same value. r is NULL when a side is constant over those rows,
    which its minimum and maximum tell: merged partial sums of squares of equal
    values are not always exactly zero.
    """
    a, b = col_of(a), col_of(b)
    sxx, syy, sxy = F.regr_sxx(b, a), F.regr_syy(b, a), F.regr_sxy(b, a)
    r = F.try_divide(sxy, F.sqrt(sxx * syy))
    both_a, both_b = F.when(b.isNotNull(), a), F.when(a.isNotNull(), b)
    varies = (F.min(both_a) < F.max(both_a)) & (F.min(both_b) < F.max(both_b))
    return F.when((F.regr_count(b, a) >= 2) & varies & (sxx > 0) & (syy > 0), r)


def zero_of(data_type) -> Column | None:
    """The fill value of last resort for a column type: 0 for numbers, false
    for booleans, None (no fill) for everything else."""
    from pyspark.sql.types import BooleanType, NumericType

    if isinstance(data_type, BooleanType):
        return F.lit(False)
    if isinstance(data_type, NumericType):
        return F.lit(0).cast(data_type)
    return None
