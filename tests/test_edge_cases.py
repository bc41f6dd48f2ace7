"""Small hand-built series with known answers, including awkward rows."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from netpulse.operators import anomalies, features, scaling, series, stats
from netpulse.plans.preprocess import MissingColumnError, preprocess_backbone, preprocess_default
from netpulse.sources import matrix_xml
from netpulse.spec import MATRIX_SPEC, RATE_SPEC, SeriesSpec

T0 = datetime(2024, 3, 4)
SCHEMA = "dataset string, line_no bigint, timestamp timestamp_ntz, total_bytes_per_sec double"


def series_df(spark, values, dataset="d", step_s=1.0):
    rows = [(dataset, j + 1, T0 + timedelta(seconds=j * step_s), None if v is None else float(v)) for j, v in enumerate(values)]
    return spark.createDataFrame(rows, SCHEMA)


def ordered(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy("line_no").collect()]


def test_rolling_mean_std_and_diff(spark):
    df = series_df(spark, [1, 3, 8])
    out = features.statistical_features(df, RATE_SPEC, 2)
    got = ordered(out, "total_bytes_per_sec_ma2", "total_bytes_per_sec_std2", "total_bytes_per_sec_diff")
    assert got[0] == (1.0, 0.0, 0.0)
    assert got[1][0] == 2.0 and math.isclose(got[1][1], math.sqrt(2)) and got[1][2] == 2.0
    assert got[2][0] == 5.5 and math.isclose(got[2][1], math.sqrt(12.5)) and got[2][2] == 5.0


def test_fill_missing_forward_backward_zero(spark):
    df = series_df(spark, [None, 2, None, 5, None]).union(series_df(spark, [None, None], dataset="e"))
    out = features.fill_missing(df, RATE_SPEC, ["total_bytes_per_sec"])
    d = [r[0] for r in ordered(out.filter("dataset = 'd'"), "total_bytes_per_sec")]
    e = [r[0] for r in ordered(out.filter("dataset = 'e'"), "total_bytes_per_sec")]
    assert d == [2.0, 2.0, 2.0, 5.0, 5.0]
    assert e == [0.0, 0.0]


def test_constant_series_has_no_zscore_and_no_anomaly(spark):
    df = series_df(spark, [0.1] * 1001).repartition(7)
    out = anomalies.zscore_anomalies(df, RATE_SPEC)
    assert out.filter(F.col("z_score").isNotNull() | F.col("is_anomaly")).count() == 0
    filled = features.fill_missing(out, RATE_SPEC, ["z_score"])
    assert filled.agg(F.max(F.abs("z_score"))).first()[0] == 0.0


def test_constant_series_scales_to_zero(spark):
    df = series_df(spark, [0.1] * 20)
    scaler = scaling.minmax_fit(df, ["dataset"], ["total_bytes_per_sec"])
    out = scaling.minmax_scale_long(df, RATE_SPEC, ["total_bytes_per_sec"], scaler)
    assert {r.scaled for r in out.collect()} == {0.0}


def test_correlation_of_constant_column_is_null(spark):
    rows = [("d", j, T0, float(j), 0.1) for j in range(1001)]
    df = spark.createDataFrame(rows, "dataset string, line_no bigint, timestamp timestamp_ntz, a double, b double")
    out = stats.correlation_matrix(df, RATE_SPEC, ["a", "b"]).collect()
    r = {(x.col_a, x.col_b): x.r for x in out}
    assert r[("a", "a")] == 1.0 and r[("b", "b")] is None and r[("a", "b")] is None and r[("b", "a")] is None


def test_histogram_of_constant_series(spark):
    out = stats.histogram(series_df(spark, [3, 3]), RATE_SPEC, 4).orderBy("bin").collect()
    assert [r["count"] for r in out] == [0, 0, 2, 0]
    assert out[0].lower == 2.5 and out[-1].upper == 3.5


def test_histogram_matches_numpy_edges(spark):
    vals = [j / 100 for j in range(101)]
    out = stats.histogram(series_df(spark, vals), RATE_SPEC, 50).orderBy("bin").collect()
    counts, _ = np.histogram(np.array(vals), bins=50)
    assert [r["count"] for r in out] == counts.tolist()
    assert sum(r["count"] for r in out) == 101


def test_bins_are_clamped(spark):
    df = series_df(spark, [1, 2, 3])
    assert stats.histogram(df, RATE_SPEC, 1).count() == 2
    assert stats.histogram(df, RATE_SPEC, 1000).count() == 200


def test_top_peaks_prefers_earlier_rows(spark):
    out = stats.top_peaks(series_df(spark, [5, 9, 5, 5]), RATE_SPEC, 2).orderBy("rank").collect()
    assert [r.line_no for r in out] == [2, 1]


def test_quantile_clip_keeps_nulls(spark):
    out = scaling.quantile_clip(series_df(spark, [0, 100, None]), RATE_SPEC, 0.99)
    got = ordered(out, "cap", "clipped")
    assert [g[1] for g in got] == [0.0, 99.0, None]
    assert got[0][0] == 99.0


@pytest.mark.parametrize("n, kept", [(1440, 0), (1441, 1)])
def test_default_preset_needs_more_than_1440_rows(spark, n, kept):
    df = series_df(spark, list(range(n)))
    assert preprocess_default(df, RATE_SPEC).count() == kept


@pytest.mark.parametrize("n, points", [(999, 999), (1000, 500)])
def test_stride_downsample_is_not_a_cap(spark, n, points):
    assert series.stride_downsample(series_df(spark, list(range(n))), RATE_SPEC, 500).count() == points


def test_chrono_split_uses_doubles(spark):
    out = series.chrono_split(series_df(spark, list(range(90))), RATE_SPEC, 0.3)
    assert out.filter("split = 'train'").count() == 62


def test_one_row_group_has_zero_std(spark):
    df = series_df(spark, [7])
    s = stats.summary_stats(df, RATE_SPEC).first()
    assert s.std == 0.0 and s.median == 7.0
    h = stats.hourly_profile(df, RATE_SPEC).first()
    assert h.std == 0.0


def test_matrix_without_cells_sums_to_zero_and_other_names_are_skipped(spark):
    files = spark.createDataFrame(
        [
            ("/m/n/IntraTM-2024-03-04-00-15.xml", "n", "IntraTM-2024-03-04-00-15.xml", T0, 10, "<T><IntraTM/></T>"),
            ("/m/n/README.txt", "n", "README.txt", T0, 10, "not xml at all"),
            ("/m/n/IntraTM-2024-02-30-00-15.xml", "n", "IntraTM-2024-02-30-00-15.xml", T0, 10, "<T/>"),
        ],
        "file_path string, network string, file_name string, modified_at timestamp_ntz, size_bytes bigint, content string",
    )
    s = matrix_xml.matrix_series(files).collect()
    assert len(s) == 1 and s[0].total_bytes_per_sec == 0.0
    totals = {r.file_name: (r.cells, r.total_kbps) for r in matrix_xml.matrix_totals(files).collect()}
    assert totals["README.txt"] == (0, 0.0)


def test_matrix_cells_parse_every_number_form(spark):
    xml = (
        '<?xml version="1.0"?><TrafficMatrixFile><IntraTM>'
        '<src id="1"><dst id="1">1.5</dst><dst id="2"> 2.5E+01 </dst><dst id="3">n/a</dst><dst id="4"></dst></src>'
        '<src id="2"><dst id="1">4</dst><dst id="2">-</dst></src></IntraTM></TrafficMatrixFile>'
    )
    files = spark.createDataFrame(
        [("/m/n/IntraTM-2024-03-04-00-30.xml", "n", "IntraTM-2024-03-04-00-30.xml", T0, len(xml), xml)],
        "file_path string, network string, file_name string, modified_at timestamp_ntz, size_bytes bigint, content string",
    )
    cells = sorted((r.src_id, r.dst_id, r.kbps) for r in matrix_xml.matrix_cells(files).collect())
    assert cells == [("1", "1", 1.5), ("1", "2", 25.0), ("1", "3", None), ("1", "4", None), ("2", "1", 4.0), ("2", "2", None)]
    total = matrix_xml.matrix_totals(files).first()
    assert total.cells == 3 and total.total_kbps == 30.5 and total.total_bytes_per_sec == 30.5 * 125


def test_backbone_preset_needs_the_target(spark):
    df = spark.createDataFrame([("n", "f", T0, 1.0)], "network string, file_name string, timestamp timestamp_ntz, other double")
    with pytest.raises(MissingColumnError):
        preprocess_backbone(df, MATRIX_SPEC)


def test_default_preset_skips_value_features_without_a_target(spark):
    df = spark.createDataFrame([("d", j, T0 + timedelta(seconds=j), float(j)) for j in range(5)], "dataset string, line_no bigint, timestamp timestamp_ntz, other double")
    out = preprocess_default(df, RATE_SPEC)
    assert "hour" in out.columns and not any(c.startswith("total_bytes_per_sec_") for c in out.columns)
    assert out.count() == 5


def test_keys_can_be_empty_for_a_single_series(spark):
    df = series_df(spark, [1, 2, 3, 100]).drop("dataset")
    spec = SeriesSpec(keys=())
    out = anomalies.zscore_anomalies(df, spec).orderBy("line_no").collect()
    assert len(out) == 4 and out[0].z_score is not None
