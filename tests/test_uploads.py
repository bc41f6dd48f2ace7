"""Uploaded CSV files with columns of their own, read by each file's header."""

from __future__ import annotations

from datetime import datetime

import pytest

from netpulse.jobs.rates import load_uploads
from netpulse.sources.uploads import read_uploads

FIRST = "traffic ä+b%41 (1).csv"


def test_files_with_different_headers_load_in_one_call(spark, tmp_path):
    (tmp_path / FIRST).write_text('\ufeff"timestamp", total_bytes_per_sec,note,errors\r\n2024-03-04 00:00:01.000001,30,"a,b",7.0\r\n\r\n"2024-03-04 00:00:01.000001",NaN,,x\r\n')
    (tmp_path / "b.csv").write_text("errors,bytes_sent_per_sec,total_bytes_per_sec,timestamp,drops\n9007199254740993,-1.5e3,2,,\n,,,2024-03-04,3")
    (tmp_path / "empty.csv").write_text("timestamp,total_bytes_per_sec\n")
    (tmp_path / "other.txt").write_text("no dataset\n")
    rows = {(r["dataset"], r["line_no"]): r for r in read_uploads(spark, str(tmp_path)).collect()}
    assert sorted(rows) == [("b.csv", 1), ("b.csv", 2), (FIRST, 1), (FIRST, 3)]
    moment = datetime(2024, 3, 4, 0, 0, 1, 1)
    assert rows[FIRST, 1][2:] == (moment, None, None, None, None, 30.0, 7, None)
    assert rows[FIRST, 3][2:] == (moment, None, None, None, None, None, None, None)
    assert rows["b.csv", 1][2:] == (None, -1500.0, None, None, None, 2.0, 9007199254740993, None)
    assert rows["b.csv", 2][2:] == (datetime(2024, 3, 4), None, None, None, None, None, None, 3)


@pytest.fixture
def small_splits(spark):
    names = {"spark.sql.files.maxPartitionBytes": "1000", "spark.sql.files.openCostInBytes": "10"}
    before = {name: spark.conf.get(name) for name in names}
    for name, value in names.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_lines_are_numbered_across_splits(spark, tmp_path, small_splits):
    for name, shift in (("a.csv", 0), ("b.csv", 5000)):
        lines = [f"{i + shift},{i % 7}" for i in range(1, 3001)]
        (tmp_path / name).write_text("\n".join(["total_bytes_per_sec,drops" if name == "a.csv" else "total_bytes_per_sec,errors", *lines]))
    found = read_uploads(spark, str(tmp_path))
    assert found.rdd.getNumPartitions() > 20
    shift = "case when dataset = 'b.csv' then 5000 else 0 end"
    assert found.count() == 6000
    assert found.where(f"total_bytes_per_sec != line_no + {shift} or coalesce(drops, errors) != line_no % 7").count() == 0


def test_loading_again_replaces_only_the_uploaded_datasets(spark, tmp_path):
    for folder, name, value in (("one", "a.csv", 1), ("one", "b.csv", 2), ("two", "b.csv", 3)):
        (tmp_path / folder).mkdir(exist_ok=True)
        (tmp_path / folder / name).write_text(f"timestamp,total_bytes_per_sec\n2024-03-04,{value}\n")
    load_uploads(spark, str(tmp_path / "one"), str(tmp_path / "out"))
    table = load_uploads(spark, str(tmp_path / "two"), str(tmp_path / "out"))
    assert sorted((r["dataset"], r["total_bytes_per_sec"]) for r in table.collect()) == [("a.csv", 1.0), ("b.csv", 3.0)]
