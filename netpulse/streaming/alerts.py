"""Alerts for traffic rates that stray from what their interface has shown so far.

Each rate is compared with the mean and spread of all earlier rates of its
series. Besides the last snapshot, the state of a series holds running sums of
its rates, so it does not grow. Since snapshots that arrive after a newer one are
dropped, rates come in time order: an alert depends on earlier rows only, and
nothing that arrives later changes or withdraws it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from netpulse.streaming.counter_stream import STATE_SCHEMA, new_rates

ALERT_SCHEMA = (
    "poll_id long, host string, interface string, timestamp timestamp_ntz,"
    "total_bytes_per_sec double, baseline_mean double, z_score double"
)
#: Rates seen so far: their number, the first one, sums of the differences from it and of their squares, and the range.
NO_HISTORY = (0.0, 0.0, 0.0, 0.0, float("inf"), float("-inf"))
HISTORY = ["n", "first", "sum", "squares", "lowest", "highest"]
ALERT_STATE = T.StructType([*STATE_SCHEMA.fields, *[T.StructField(name, T.DoubleType()) for name in HISTORY]])


def strays(rates: np.ndarray, history: tuple, threshold: float, min_history: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, tuple]:
    """Which of a series' next rates stray, their baseline means and z-scores, and the history after them."""
    n, first, total, squares, lowest, highest = history
    first = first if n else rates[0]
    off = rates - first  # sums of differences lose less precision than sums of large rates
    count = n + np.arange(len(rates) + 1)
    total, squares = np.cumsum(np.r_[total, off]), np.cumsum(np.r_[squares, off * off])
    lowest, highest = np.minimum.accumulate(np.r_[lowest, rates]), np.maximum.accumulate(np.r_[highest, rates])
    after = tuple(float(x) for x in (count[-1], first, total[-1], squares[-1], lowest[-1], highest[-1]))
    with np.errstate(divide="ignore", invalid="ignore"):
        mean = total[:-1] / count[:-1]
        z = (off - mean) / np.sqrt((squares[:-1] - total[:-1] * mean) / (count[:-1] - 1))
    stray = (count[:-1] >= min_history) & (lowest[:-1] < highest[:-1]) & (np.abs(z) > threshold)
    return stray, first + mean, z, after


def stream_anomaly_alerts(snapshots: DataFrame, threshold: float = 3.0, min_history: int = 120) -> DataFrame:
    """A stream of alerts from a stream of counter snapshots.

    A rate strays if it lies more than ``threshold`` sample standard deviations
    from the mean of its series' earlier rates, of which there have to be
    ``min_history``, not all equal. Earlier alerts count as history. Rates that are
    unknown or cross a counter reset are neither judged nor remembered.
    """
    from netpulse.session import ship_package

    ship_package(snapshots.sparkSession)
    known = len(STATE_SCHEMA.fields)

    def judge(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        prior = tuple(state.get) if state.exists else None
        rows, last = new_rates(key, batches, prior and prior[:known])
        if last is None:
            return
        history = prior[known:] if prior else NO_HISTORY
        if not rows.empty:
            usable = rows["total_bytes_per_sec"].notna() & (rows["bytes_sent_per_sec"] >= 0) & (rows["bytes_recv_per_sec"] >= 0)
            rows = rows[usable.to_numpy(dtype=bool)]
        if rows.empty:
            state.update((*last, *history))
            return
        stray, mean, z, history = strays(rows["total_bytes_per_sec"].to_numpy(dtype=float), history, threshold, min_history)
        state.update((*last, *history))
        if stray.any():
            found = rows[["poll_id", "host", "interface", "timestamp", "total_bytes_per_sec"]]
            yield found.assign(baseline_mean=mean, z_score=z)[stray]

    return snapshots.groupBy("host", "interface").applyInPandasWithState(judge, ALERT_SCHEMA, ALERT_STATE, "append", GroupStateTimeout.NoTimeout)
