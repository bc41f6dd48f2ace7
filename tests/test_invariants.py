"""Properties that hold for any input: keys only separate series, row order never matters."""

from __future__ import annotations

from pyspark.sql import functions as F

from helpers import assert_same
from netpulse.operators import anomalies, stats
from netpulse.plans.preprocess import preprocess_default
from netpulse.sources.tables import read_rate_samples
from netpulse.spec import RATE_SPEC, SeriesSpec


def test_keyed_run_equals_separate_single_series_runs(spark, sf001):
    df = read_rate_samples(spark, sf001)
    keyed = preprocess_default(df, RATE_SPEC).orderBy("dataset", "line_no").toPandas()
    names = [r.dataset for r in df.select("dataset").distinct().collect()]
    single = SeriesSpec(keys=())
    parts = []
    for name in names:
        one = preprocess_default(df.filter(F.col("dataset") == name).drop("dataset"), single)
        parts.append(one.select(F.lit(name).alias("dataset"), "*").toPandas())
    import pandas as pd

    alone = pd.concat(parts).sort_values(["dataset", "line_no"])
    assert_same(keyed, alone[keyed.columns], tol=1e-9)


def test_shuffled_input_gives_the_same_result(spark, odd):
    df = read_rate_samples(spark, odd)
    shuffled = df.orderBy(F.rand(7)).repartition(5)
    for fn in (
        lambda d: preprocess_default(d, RATE_SPEC),
        lambda d: anomalies.zscore_anomalies(d, RATE_SPEC),
        lambda d: stats.top_peaks(d, RATE_SPEC, 10),
    ):
        a = fn(df).toPandas()
        b = fn(shuffled).toPandas()
        assert_same(a, b, tol=1e-9)


def test_histogram_counts_add_up_to_non_null_values(spark, odd):
    df = read_rate_samples(spark, odd)
    hist = stats.histogram(df, RATE_SPEC, 37).groupBy("dataset").agg(F.sum("count").alias("c"))
    want = df.groupBy("dataset").agg(F.count("total_bytes_per_sec").alias("c")).filter("c > 0")
    assert sorted(map(tuple, hist.collect())) == sorted(map(tuple, want.collect()))
