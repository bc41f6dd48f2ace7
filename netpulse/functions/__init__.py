"""Column-level helpers built from Spark's built-in functions."""

from netpulse.functions.columns import (
    BYTES_PER_MB,
    BYTES_PER_SEC_PER_KBPS,
    WEEKDAY_LABELS,
    add_micros,
    cyclical,
    micros_between,
    micros_since_epoch,
    nan_to_null,
    pearson,
    safe_div,
    weekday_monday0,
    zero_of,
    zscore,
)

__all__ = [
    "BYTES_PER_MB",
    "BYTES_PER_SEC_PER_KBPS",
    "WEEKDAY_LABELS",
    "add_micros",
    "cyclical",
    "micros_between",
    "micros_since_epoch",
    "nan_to_null",
    "pearson",
    "safe_div",
    "weekday_monday0",
    "zero_of",
    "zscore",
]
