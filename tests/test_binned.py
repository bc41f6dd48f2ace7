"""Counter increases shared out over days and grid steps, and incidents, on small built series."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from netpulse.operators.anomalies import incidents
from netpulse.operators.binned import regular_rates, volume_report
from netpulse.operators.blocked import BlockPlan
from netpulse.spec import COUNTER_SPEC

MIDNIGHT = datetime(2024, 3, 5)
PLANS = [None, BlockPlan(block_seconds=50, group_rows=3)]
SCHEMA = (
    "host string, interface string, timestamp timestamp_ntz, poll_id long, bytes_sent long, bytes_recv long,"
    "packets_sent long, packets_recv long, errin long, errout long, dropin long, dropout long"
)


def snapshots(spark, rows):
    """(interface, seconds after midnight, poll id, bytes sent, bytes received, errors) of one host."""
    return spark.createDataFrame([("h", i, MIDNIGHT + timedelta(seconds=t), p, s, r, s, r, e, 0, 0, None) for i, t, p, s, r, e in rows], SCHEMA)


@pytest.mark.parametrize("blocks", PLANS)
def test_midnight_splits_an_increase_in_proportion(spark, blocks):
    rows = [("a", -60, 1, 100, 0, 0), ("a", 20, 2, 900, None, 0), ("a", 20, 2, 900, None, 0), ("a", 40, 3, 10, 100, 0), ("b", 5, 4, 7, 7, 0), ("b", 5, 5, 9, 9, 0), ("b", 15, 6, 19, None, 0)]
    report = volume_report(snapshots(spark, rows), COUNTER_SPEC.with_blocks(blocks)).collect()
    got = {(r.level, r.day, r.interface): tuple(r)[4:] for r in report}
    before, after = date(2024, 3, 4), date(2024, 3, 5)
    assert got == {
        ("interface", before, "a"): (600.0, 60.0, 60.0, 60.0),
        ("interface", after, "a"): (200.0, 40.0, 20.0, 40.0),  # the counter fell after 20 seconds
        ("interface", after, "b"): (10.0, None, 10.0, 0.0),
        ("host", before, None): (600.0, 60.0, 60.0, 60.0),
        ("host", after, None): (210.0, 40.0, 30.0, 40.0),
        ("all", before, None): (600.0, 60.0, 60.0, 60.0),
        ("all", after, None): (210.0, 40.0, 30.0, 40.0),
    }


@pytest.mark.parametrize("blocks", PLANS)
def test_the_grid_has_no_holes(spark, blocks):
    rows = [("a", 30, 1, 0, 0, 1), ("a", 210, 2, 1800, None, 2), ("a", 220, 3, 5, 190, None), ("b", 60, 4, 1, 1, 5)]
    grid = regular_rates(snapshots(spark, rows), COUNTER_SPEC.with_blocks(blocks)).orderBy("interface", "timestamp").collect()
    got = [((r.timestamp - MIDNIGHT).seconds // 60, r.bytes_sent_per_sec, r.bytes_recv_per_sec, r.total_bytes_per_sec, r.errors, r.drops) for r in grid]
    assert got == [
        (0, 10.0, 1.0, 11.0, 1, None),
        (1, 10.0, 1.0, 11.0, 1, None),
        (2, 10.0, 1.0, 11.0, 1, None),
        (3, 10.0, 1.0, 11.0, None, None),
        (1, None, None, None, 5, None),
    ]
    with pytest.raises(ValueError, match="divide a day"):
        regular_rates(snapshots(spark, rows), step_seconds=7)


def test_incidents_join_rows_that_follow_closely(spark):
    rows = [("h", "b", 0, -4.0), ("h", "a", 600, 5.0), ("h", "a", 1199, 9.0), ("h", "c", 1800, 4.0), ("h", "c", 1800, 4.5), ("g", "a", 700, 3.5), ("h", "a", 1500, None)]
    scored = spark.createDataFrame(
        [(h, i, MIDNIGHT + timedelta(seconds=t), z, z is not None, 10 * (z or 0.0)) for h, i, t, z in rows],
        "host string, interface string, timestamp timestamp_ntz, z_score double, is_anomaly boolean, total_bytes_per_sec double",
    )
    got = {(r.host, (r.started_at - MIDNIGHT).seconds): ((r.ended_at - MIDNIGHT).seconds, *tuple(r)[3:]) for r in incidents(scored, COUNTER_SPEC).collect()}
    assert got == {
        ("h", 0): (1199, 3, ["a", "b"], 9.0, 90.0),
        ("h", 1800): (1800, 2, ["c"], 4.5, 45.0),
        ("g", 700): (700, 1, ["a"], 3.5, 35.0),
    }


def test_bins_are_gathered_without_sorting_the_parts(spark):
    columns = ["bytes_sent", "bytes_recv", "packets_sent", "packets_recv", "errin", "errout", "dropin", "dropout"]
    row = "1L AS poll_id, 'a' AS host, 'e' AS interface, TIMESTAMP_NTZ'2024-01-01 00:00:00' AS timestamp, "
    snapshots = spark.sql("SELECT " + row + ", ".join(f"id AS {c}" for c in columns) + " FROM range(3)")
    plan = regular_rates(snapshots)._jdf.queryExecution().sparkPlan().toString()
    above, below = plan.split("Generate explode", 1)
    assert "HashAggregate" in above and "SortAggregate" not in above and "Window" in below
