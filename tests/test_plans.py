"""Plan shape: one shuffle per preset, no Python in the feature plans, pushed filters."""

from __future__ import annotations

import re

from netpulse.jobs import counters, rates
from netpulse.plans.preprocess import preprocess_default
from netpulse.sources.tables import read_rate_samples
from netpulse.spec import RATE_SPEC


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_default_preset_shuffles_once_by_dataset_and_runs_no_python(spark, sf001):
    plan = _plan(preprocess_default(read_rate_samples(spark, sf001), RATE_SPEC))
    exchanges = re.findall(r"Exchange (\w+)\(([^)]*)", plan)
    assert exchanges and all(kind == "hashpartitioning" and cols.startswith("dataset") for kind, cols in exchanges)
    assert len(exchanges) == 1
    assert "Python" not in plan and "SinglePartition" not in plan


def test_counter_rates_shuffle_once_by_series(spark, sf001):
    plan = _plan(counters.counter_rates(spark, sf001))
    exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    assert len(exchanges) == 1 and exchanges[0].startswith("host")


def test_statistics_aggregate_partially_before_the_shuffle(spark, sf001):
    plan = _plan(rates.summary_stats(spark, sf001))
    assert "partial_" in plan or "Partial" in plan
    assert "ReadSchema: struct<dataset:string,total_bytes_per_sec:double>" in plan
