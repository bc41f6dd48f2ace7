"""Uploaded rate datasets: a folder of CSV files that each bring their own columns.

Every file is read by its own header, so column order and completeness may
differ from file to file, and large files are still read in many splits. Lines
are numbered from a table with one row for each split: how many lines come
before it in its file. The lines themselves are never sorted or shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from netpulse.operators.series import attach
from netpulse.session import cut_lineage
from netpulse.sources.tables import RATE_SAMPLE_SCHEMA, clean_rates

SPLIT = ["_file", "_start"]
FIELDS = [f for f in RATE_SAMPLE_SCHEMA.fields if f.name not in ("dataset", "line_no")]


def parsed(text: Column, kind: T.DataType) -> Column:
    """A field as ``kind``; NULL if it is empty or not of that kind. Whole numbers may end in ``.0``."""
    if isinstance(kind, T.LongType):
        number = text.try_cast("double")
        return F.coalesce(text.try_cast("long"), F.when(number == F.floor(number), text.try_cast("decimal(38,4)")).try_cast("long"))
    return text.try_cast(kind)


def read_uploads(spark: SparkSession, path: str, glob: str = "*.csv") -> DataFrame:
    """One row per data line of every CSV file in ``path``, in the columns of the raw rate table.

    ``dataset`` is the file's name and ``line_no`` the line's number in its
    file, from 1 after the header. Values go to the columns that the file's
    header names; columns a file lacks, empty fields and NaN give NULL, and
    columns the raw table does not know are ignored. Empty lines count but
    give no row. Fields may be quoted, but hold no line breaks.
    """
    name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    lines = spark.read.option("pathGlobFilter", glob).text(path).select(
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_start"),
        name.alias("dataset"),
        "value",
        F.monotonically_increasing_id().alias("_id"),  # consecutive within a split
    )
    # Both passes read the files in the same splits, so a line has the same id in both.
    splits = lines.groupBy(*SPLIT).agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_lines"), F.min_by("value", "_id").alias("_head"))
    in_file = Window.partitionBy("_file").orderBy("_start")
    splits = cut_lineage(
        splits.select(
            *SPLIT,
            "_first",
            F.coalesce(F.sum("_lines").over(in_file.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
            F.regexp_replace(F.first("_head").over(in_file), "^\ufeff", "").alias("_head"),
        )
    )
    width = splits.agg(F.max(F.size(F.split("_head", ",")))).first()[0] or 1
    cells = ", ".join(f"c{i} string" for i in range(width))

    def fields(line: str) -> Column:
        return F.from_csv(line, cells)

    headers = splits.withColumn("_names", fields("_head"))
    names = F.array(*[F.trim(F.col(f"_names.c{i}")) for i in range(width)])
    headers = headers.select(*SPLIT, (F.col("_first") - F.col("_before")).alias("_origin"), names.alias("_names"))
    headers = headers.select(*SPLIT, "_origin", F.array(*[F.coalesce(F.array_position("_names", f.name), F.lit(0)) for f in FIELDS]).alias("_places"))
    rows = attach(lines, headers, SPLIT, "inner").withColumn("line_no", F.col("_id") - F.col("_origin"))
    rows = rows.where((F.col("line_no") > 0) & (F.trim("value") != "")).withColumn("_cells", fields("value"))
    rows = rows.withColumn("_cells", F.array(*[F.col(f"_cells.c{i}") for i in range(width)]))
    found = [parsed(F.get("_cells", (F.col("_places")[i] - 1).cast("int")), f.dataType).alias(f.name) for i, f in enumerate(FIELDS)]
    return clean_rates(rows.select("dataset", "line_no", *found))
