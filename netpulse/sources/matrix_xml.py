"""Traffic-matrix XML files: names, cells and per-file totals.

A matrix file holds ``<src id=..>`` elements containing ``<dst id=..>kbps</dst>``
cells. Files arrive as rows of (path, network, name, content); each row is
parsed on its own, so one broken file yields no cells and never fails the
job. Spark's ``xpath`` functions abort the whole job on a malformed
document, which is why the cell extraction is a small Python function over
Arrow batches; number parsing, exploding and summing stay in Spark.
"""

from __future__ import annotations

import xml.etree.ElementTree as ET
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from netpulse.functions import BYTES_PER_SEC_PER_KBPS

# File names of 15-minute bins: IntraTM-YYYY-MM-DD-HH-MM.xml, matched at the
# start of the name only, so copies such as "...xml.bak" match as well.
INTRATM_NAME = r"^IntraTM-(\d{4})-(\d{2})-(\d{2})-(\d{2})-(\d{2})\.xml"

# A plain, integer or exponent decimal number, after trimming white space.
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

CELL_TYPE = T.ArrayType(
    T.StructType(
        [
            T.StructField("src_id", T.StringType()),
            T.StructField("dst_id", T.StringType()),
            T.StructField("text", T.StringType()),
        ]
    )
)


def name_timestamp(name: str | Column) -> Column:
    """The bin time in an IntraTM file name; NULL when the name does not match
    or its fields are not a valid date and time."""
    name = F.col(name) if isinstance(name, str) else name
    part = [F.regexp_extract(name, INTRATM_NAME, k).cast("int") for k in range(1, 6)]
    ts = F.try_make_timestamp_ntz(part[0], part[1], part[2], part[3], part[4], F.lit(0))
    return F.when(name.rlike(INTRATM_NAME), ts)


def filename_timestamp(files: DataFrame) -> DataFrame:
    """``matches`` and ``timestamp`` for every file; impossible dates do not match."""
    ts = name_timestamp("file_name")
    return files.select("file_path", "file_name", ts.isNotNull().alias("matches"), ts.alias("timestamp"))


#: Cells that a worker holds before it hands them on.
CELLS_AT_ONCE = 50_000


def _cells_of(text: str | None) -> list[tuple[str | None, str | None, str]]:
    if text is None:
        return []
    try:
        root = ET.fromstring(text)
    except (ET.ParseError, ValueError):
        return []
    out = []
    stack = [(root, None)]
    while stack:
        el, src = stack.pop()
        if el.tag == "dst":
            out.append((src, el.get("id"), "".join(el.itertext())))
        inner = el.get("id") if el.tag == "src" else src
        stack.extend((ch, inner) for ch in reversed(list(el)))
    return out


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The last column's documents replaced by their cells, in batches of bounded size."""
    names = ["src_id", "dst_id", "text"]
    for batch in batches:
        start, offsets, cells = 0, [0], []
        for row, text in enumerate(batch.columns[-1], 1):
            cells += _cells_of(text.as_py())
            offsets.append(len(cells))
            if len(cells) >= CELLS_AT_ONCE or row == len(batch):
                columns = list(zip(*cells, strict=True)) or [(), (), ()]
                found = pa.StructArray.from_arrays([pa.array(c, pa.string()) for c in columns], names)
                done = batch.slice(start, row - start).columns[:-1]
                yield pa.RecordBatch.from_arrays([*done, pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), found)], [*batch.schema.names[:-1], "cells"])
                start, offsets, cells = row, [0], []


def with_cells(files: DataFrame, *keep: str | Column) -> DataFrame:
    """``keep`` columns and, as ``cells``, every ``dst`` element of each document.

    The cells come in document order, from any depth, with the id of their
    nearest enclosing ``src``, their own id and their text. A worker holds the
    cells of a few documents at a time, however many there are.
    """
    files = spread_for_parsing(files).select(*keep, "content")
    return files.mapInArrow(_parse, T.StructType([*files.schema.fields[:-1], T.StructField("cells", CELL_TYPE)]))


def cell_value(text: Column) -> Column:
    """The cell's trimmed text as a finite double, NULL when it is not a number."""
    t = F.regexp_replace(text, r"(?U)^\s+|\s+$", "")
    num = F.when(t.rlike(DECIMAL_NUMBER), t.try_cast("double"))
    return F.when(~F.isnan(num) & (F.abs(num) < F.lit(float("inf"))), num)


def spread_for_parsing(files: DataFrame) -> DataFrame:
    """Spread files over all cores before parsing when the scan yields fewer tasks.

    A small files table can be a single Parquet split, which would parse every
    document in one task; a large one already has enough splits and is left
    as it is, without a shuffle.
    """
    from netpulse.session import ship_package

    ship_package(files.sparkSession)
    cores = files.sparkSession.sparkContext.defaultParallelism
    if files.rdd.getNumPartitions() < cores:
        return files.repartition(cores, "file_path" if "file_path" in files.columns else "file_name")
    return files


def matrix_cells(files: DataFrame) -> DataFrame:
    """One row per ``dst`` element of every file: src_id, dst_id, kbps, file time."""
    parsed = with_cells(files, "network", "file_name", name_timestamp("file_name").alias("timestamp"))
    cells = parsed.select("network", "file_name", "timestamp", F.explode("cells").alias("c"))
    return cells.select(
        "network",
        "file_name",
        "timestamp",
        F.col("c.src_id").alias("src_id"),
        F.col("c.dst_id").alias("dst_id"),
        cell_value(F.col("c.text")).alias("kbps"),
    )


def with_totals(files: DataFrame, *keep: str) -> DataFrame:
    """``keep`` columns plus per-file readable ``cells``, ``total_kbps`` (0 when
    none) and ``total_bytes_per_sec``.

    The per-file sum runs over the cell array inside the row, so no shuffle is
    needed.
    """
    kbps = F.transform("cells", lambda c: cell_value(c["text"]))
    good = with_cells(files, *keep).select(*keep, F.filter(kbps, lambda x: x.isNotNull()).alias("_g"))
    out = good.select(
        *keep,
        F.size("_g").cast("long").alias("cells"),
        F.aggregate("_g", F.lit(0.0), lambda acc, x: acc + x).alias("total_kbps"),
    )
    return out.withColumn("total_bytes_per_sec", F.col("total_kbps") * F.lit(float(BYTES_PER_SEC_PER_KBPS)))


def matrix_totals(files: DataFrame) -> DataFrame:
    """Per file, whatever its name: readable cells, kbps sum and bytes/s."""
    return with_totals(files, "network", "file_name")


def named_files(files: DataFrame) -> DataFrame:
    """The files whose name carries a bin time, chosen before any is parsed."""
    return files.filter(F.col("file_name").rlike(INTRATM_NAME) & name_timestamp("file_name").isNotNull())


def matrix_series(files: DataFrame) -> DataFrame:
    """Total traffic per matrix file whose name carries a bin time.

    Files are selected by name before any parsing. A copy with a suffix keeps
    its own row, so times can repeat.
    """
    named = named_files(files).withColumn("timestamp", name_timestamp("file_name"))
    return with_totals(named, "network", "file_name", "timestamp").select(
        "network", "file_name", "timestamp", "total_bytes_per_sec"
    )
