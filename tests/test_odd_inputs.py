"""Inputs that are stored, written or ordered in unusual but valid ways."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from netpulse.functions.columns import pearson
from netpulse.operators import blocked
from netpulse.sources.matrix_xml import cell_value


def test_cell_text_may_have_any_white_space_around_it(spark):
    cells = spark.createDataFrame([("\n 12.5\n",), ("\t4",), (" 3 ",), ("1 2",)], "text string")
    assert [r[0] for r in cells.select(cell_value(F.col("text"))).collect()] == [12.5, 4.0, 3.0, None]


def test_no_correlation_with_a_constant_column_in_several_partitions(spark):
    rows = spark.createDataFrame([(0.1, float(i * i % 7)) for i in range(33)], "a double, b double").repartition(3)
    assert rows.agg(pearson("a", "b")).first()[0] is None


def test_look_back_longer_than_a_row_group(spark):
    rows = spark.range(50).select(F.lit("a").alias("k"), F.col("id").alias("i"))
    plan = blocked.BlockPlan(block_seconds=10, group_rows=5)
    halo = blocked.with_halo(rows, None, plan, 12)
    first = halo.where("not _halo").groupBy("_g").agg(F.min("i").alias("own")).join(halo.groupBy("_g").agg(F.min("i").alias("all")), "_g")
    assert first.where("_g > 0 and own - all != 12").count() == 0
