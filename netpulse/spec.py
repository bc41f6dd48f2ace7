"""How a table is cut into time series.

Every operator works on many series at once. A :class:`SeriesSpec` names the
key columns that identify a series, the time column, a tie-breaker that makes
the order total, and the value column most operators look at. ``keys=()`` is
the single-series case.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SeriesSpec:
    keys: tuple[str, ...] = ("dataset",)
    time_col: str = "timestamp"
    tie_cols: tuple[str, ...] = ("line_no",)
    value_col: str = "total_bytes_per_sec"
    # A BlockPlan when series may be too long for one task (see operators.blocked).
    blocks: object = field(default=None, compare=False, hash=False)

    def with_value(self, value_col: str) -> "SeriesSpec":
        return replace(self, value_col=value_col)

    def with_blocks(self, blocks) -> "SeriesSpec":
        return replace(self, blocks=blocks)

    @property
    def order_cols(self) -> list[Column]:
        """Time ascending with missing times last, then the tie-breakers."""
        return [F.col(self.time_col).asc_nulls_last()] + [F.col(c).asc() for c in self.tie_cols]

    def window(self) -> WindowSpec:
        """Rows of one series in time order."""
        return Window.partitionBy(*self.keys).orderBy(*self.order_cols)

    def rows(self, start: int, end: int) -> WindowSpec:
        return self.window().rowsBetween(start, end)

    def running(self) -> WindowSpec:
        return self.window().rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def whole(self) -> WindowSpec:
        """Every row of the series, with a defined order for ``first``/``last``."""
        return self.window().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    def group(self) -> WindowSpec:
        """Every row of the series, for order-free aggregates (count, mean, ...)."""
        return Window.partitionBy(*self.keys)


# The uploaded rate datasets: one series per CSV file, in file-line order.
RATE_SPEC = SeriesSpec()

# Counter snapshots: one series per host interface, ties broken by poll id.
COUNTER_SPEC = SeriesSpec(keys=("host", "interface"), tie_cols=("poll_id",))

# Traffic-matrix series: one per backbone network, ties broken by file name.
MATRIX_SPEC = SeriesSpec(keys=("network",), tie_cols=("file_name",))
