"""Line speeds in force and gaps in polling, on small built series."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from netpulse.operators.asof import join_latest
from netpulse.operators.blocked import BlockPlan
from netpulse.spec import SeriesSpec

START = datetime(2024, 3, 4)
PLANS = [None, BlockPlan(block_seconds=20, group_rows=3)]


def at(seconds):
    return None if seconds is None else START + timedelta(seconds=seconds)


@pytest.mark.parametrize("blocks", PLANS)
def test_latest_report_of_the_series_counts(spark, blocks):
    rows = spark.createDataFrame([("a", at(t), i) for i, t in enumerate([None, 5, 10, 50, 130, 130])] + [("b", at(9), 9)], "k string, t timestamp_ntz, i int")
    reports = [("a", at(10), 1, 100), ("a", at(10), 2, 200), ("a", at(60), 3, None), ("a", at(131), 4, 400), ("c", at(0), 5, 500)]
    speeds = spark.createDataFrame(reports, "k string, from timestamp_ntz, id int, speed int")
    spec = SeriesSpec(keys=("k",), time_col="t", tie_cols=("i",), blocks=blocks)
    found = join_latest(rows, speeds, spec, "from", ["id"], ["speed"])
    assert {r["i"]: r["speed"] for r in found.collect()} == {0: None, 1: None, 2: 200, 3: 200, 4: None, 5: None, 9: None}
