"""Whole-host counter totals, kept up to date as snapshots arrive.

The state of a host's day holds each interface's latest snapshot of every grid
time. New snapshots are merged into it, and the grid times they change are
written again with a higher version; readers take the last version. Which
snapshot is the latest depends on its own time alone, so neither the order of
arrival nor the cut into batches matters, and there is no watermark: a
snapshot that comes a week late still corrects its grid time.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from netpulse.functions import micros_since_epoch
from netpulse.operators.counters import grid_ceiling
from netpulse.sources.tables import COUNTER_COLUMNS

COUNTERS = ", ".join(f"{c} long" for c in COUNTER_COLUMNS)
CHANGE_SCHEMA = f"host string, grid_time timestamp_ntz, version long, n_interfaces long, {COUNTERS}"
STATE_SCHEMA = "version long, latest binary"
#: Stands for a missing counter; pandas would turn whole columns with a null into doubles.
MISSING = -(2**63)


def _stored(latest: pd.DataFrame) -> bytes:
    table = pa.Table.from_pandas(latest, preserve_index=False).replace_schema_metadata(None)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _merge_snapshots(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Merge a batch into one host's day and give the totals of the grid times in it."""
    identity, order = ["grid_time", "interface"], ["grid_time", "interface", "taken", "poll_id"]
    version, latest = 0, None
    if state.exists:
        version, stored = state.get
        latest = pa.ipc.open_stream(bytes(stored)).read_all().to_pandas()
    touched: set = set()
    for new in batches:  # one at a time, so only the latest snapshots are held
        new = new.drop(columns=["host", "day"])
        touched |= set(new["grid_time"])
        latest = (new if latest is None else pd.concat([latest, new])).sort_values(order).drop_duplicates(identity, keep="last")
    state.update((version + 1, _stored(latest)))
    changed = latest[latest["grid_time"].isin(touched)]
    counters = changed[COUNTER_COLUMNS].astype("Int64")
    by_time = counters.mask(changed[COUNTER_COLUMNS] == MISSING).groupby(changed["grid_time"])
    totals = by_time.sum(min_count=1)
    totals.insert(0, "n_interfaces", by_time.size())
    totals.insert(0, "version", version + 1)
    totals = totals.reset_index()
    totals.insert(0, "host", key[0])
    yield totals


def stream_host_totals(snapshots: DataFrame, step_seconds: int = 300) -> DataFrame:
    """The changes of every host's totals as a stream; :func:`latest_totals` reads them.

    For each host and grid time g, each interface contributes its latest
    snapshot in (g - step, g], ties to the larger poll id, as in
    ``operators.counters.host_counter_totals``.
    """
    from netpulse.session import ship_package

    ship_package(snapshots.sparkSession)
    grid = grid_ceiling("timestamp", step_seconds)
    placed = snapshots.select(
        "host",
        F.unix_date(grid.cast("date")).alias("day"),  # merging takes milliseconds a state, however few its rows
        grid.alias("grid_time"),
        "interface",
        micros_since_epoch("timestamp").alias("taken"),
        "poll_id",
        *[F.coalesce(c, F.lit(MISSING)).alias(c) for c in COUNTER_COLUMNS],
    )
    return placed.groupBy("host", "day").applyInPandasWithState(_merge_snapshots, CHANGE_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)


def latest_totals(changes: DataFrame) -> DataFrame:
    """One row per host and grid time: its totals in the last version written."""
    totals = F.struct("n_interfaces", *COUNTER_COLUMNS)
    return changes.groupBy("host", "grid_time").agg(F.max_by(totals, "version").alias("last")).select("host", "grid_time", "last.*")
