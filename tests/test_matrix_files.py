"""Traffic-matrix parsing against an independent DOM walk of every file."""

from __future__ import annotations

import math
import re
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import duckdb
import numpy as np
import pyarrow as pa

from netpulse.jobs import matrices
from netpulse.operators.demands import demand_statistics
from netpulse.sources import matrix_xml

NUMBER = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def _text(node) -> str:
    out = []
    for ch in node.childNodes:
        if ch.nodeType in (ch.TEXT_NODE, ch.CDATA_SECTION_NODE):
            out.append(ch.data)
        elif ch.nodeType == ch.ELEMENT_NODE:
            out.append(_text(ch))
    return "".join(out)


def _value(text: str):
    t = text.strip()
    if not NUMBER.match(t):
        return None
    v = float(t)
    return v if math.isfinite(v) else None


def _cells(content):
    try:
        doc = minidom.parseString(content)
    except (ExpatError, ValueError):
        return []
    out = []
    for d in doc.getElementsByTagName("dst"):
        p, src = d.parentNode, None
        while p is not None and p.nodeType == p.ELEMENT_NODE:
            if p.tagName == "src":
                src = p.getAttribute("id") if p.hasAttribute("id") else None
                break
            p = p.parentNode
        out.append((src, d.getAttribute("id") if d.hasAttribute("id") else None, _value(_text(d))))
    return out


def _files(data_dir):
    return duckdb.connect().execute(f"SELECT network, file_name, content FROM '{data_dir}/matrix_files.parquet'").fetchall()


def test_cells_match_a_dom_walk(spark, sf001):
    expected = sorted(
        (net, name, src or "", dst or "", v if v is not None else -1.0)
        for net, name, content in _files(sf001)
        for src, dst, v in _cells(content)
    )
    got = sorted(
        (r.network, r.file_name, r.src_id or "", r.dst_id or "", r.kbps if r.kbps is not None else -1.0)
        for r in matrices.matrix_xml_scan(spark, sf001).collect()
    )
    assert got == expected


def test_totals_match_a_dom_walk(spark, odd):
    expected = {}
    for net, name, content in _files(odd):
        vals = [v for _, _, v in _cells(content) if v is not None]
        expected[(net, name)] = (len(vals), sum(vals))
    got = {(r.network, r.file_name): (r.cells, r.total_kbps) for r in matrices.matrix_total(spark, odd).collect()}
    assert got.keys() == expected.keys()
    for k, (cells, total) in expected.items():
        assert got[k][0] == cells and math.isclose(got[k][1], total, rel_tol=1e-9, abs_tol=1e-9)


def test_series_csv_round_trip_keeps_every_named_file(spark, sf001):
    series = matrices.matrix_to_series(spark, sf001)
    names = matrices.filename_timestamp(spark, sf001).filter("matches")
    assert series.count() == names.count()
    assert series.filter("total_bytes_per_sec < 0 OR timestamp IS NULL").count() == 0


def test_log_space_restore_undoes_the_preset(spark, sf001):
    from pyspark.sql import functions as F

    restored = matrices.log_space_restore(spark, sf001)
    raw = matrices.matrix_to_series(spark, sf001)
    caps = raw.groupBy("network").agg(F.percentile("total_bytes_per_sec", 0.99).alias("cap"))
    want = raw.join(caps, "network").select(
        "network", "file_name", F.least("total_bytes_per_sec", "cap").alias("want")
    )
    joined = restored.join(want, ["network", "file_name"])
    assert joined.count() == restored.count() > 0
    bad = joined.filter(F.abs(F.col("restored") - F.col("want")) > 1e-6 * F.greatest(F.lit(1.0), F.abs("want")))
    assert bad.count() == 0


def test_demands_match_a_dom_walk(spark, odd):
    demands: dict = {}
    for net, name, content in _files(odd):
        if re.match(r"IntraTM-\d{4}-(0[1-9]|1[0-2])-\d\d-\d\d-\d\d\.xml", name):
            for src, dst, v in _cells(content):
                if v is not None:
                    one = demands.setdefault((net, src, dst), {})
                    one[name] = one.get(name, 0.0) + v
    totals: dict = {}
    for (net, _, _), one in demands.items():
        totals[net] = totals.get(net, 0.0) + sum(one.values())
    found = {(r["network"], r["src_id"], r["dst_id"]): r for r in matrices.matrix_demand_report(spark, odd).collect()}
    assert found.keys() == demands.keys() and demands
    for pair, one in demands.items():
        r, values = found[pair], list(one.values())
        expected = [np.mean(values), np.percentile(values, 95), max(values), sum(values) / totals[pair[0]]]
        assert r["n_files"] == len(values)
        assert np.allclose([r["mean_kbps"], r["p95_kbps"], r["max_kbps"], r["share"]], expected)


def test_demands_between_unnamed_nodes_and_without_traffic(spark):
    rows = [("a", "f1", None, "x", 1.0), ("a", "f1", None, "x", 2.0), ("a", "f2", None, "x", 5.0), ("a", "f1", "x", None, 2.0), ("a", "f1", "x", "x", None), ("b", "f1", "x", "y", 0.0)]
    cells = spark.createDataFrame(rows, "network string, file_name string, src_id string, dst_id string, kbps double")
    found = sorted(map(tuple, demand_statistics(cells).collect()), key=str)
    assert found == [("a", "x", None, 1, 2.0, 2.0, 2.0, 0.2), ("a", None, "x", 2, 4.0, 4.9, 5.0, 0.8), ("b", "x", "y", 1, 0.0, 0.0, 0.0, None)]


def test_many_documents_are_handed_on_a_few_at_a_time(monkeypatch):
    monkeypatch.setattr(matrix_xml, "CELLS_AT_ONCE", 5)
    documents = ["<m><src id='a'><dst id='b'>1</dst><dst>2</dst></src></m>", None, "<broken", "<m/>"] * 6
    batch = pa.RecordBatch.from_arrays([pa.array(range(24)), pa.array(documents)], ["n", "content"])
    found = list(matrix_xml._parse(iter([batch, batch.slice(0, 0)])))
    assert max(len(part["cells"].flatten()) for part in found) < 5 + 2
    rows = pa.Table.from_batches(found).to_pylist()
    cells = [{"src_id": "a", "dst_id": "b", "text": "1"}, {"src_id": "a", "dst_id": None, "text": "2"}]
    assert rows == [{"n": n, "cells": cells if n % 4 == 0 else []} for n in range(24)]
