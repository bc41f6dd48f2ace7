"""Jobs over traffic-matrix XML files (``matrix_files``).

Each backbone network's directory of 15-minute matrices becomes one total
traffic series; the 15-minute preset then prepares it for a model.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from netpulse.operators.demands import demand_statistics
from netpulse.operators.features import expm1_restore
from netpulse.plans.preprocess import preprocess_backbone as backbone_preset
from netpulse.operators.blocked import choose_blocks
from netpulse.session import cut_lineage, run_dir
from netpulse.sources import matrix_xml
from netpulse.sources.rate_files import write_csv, TIME_FORMAT
from netpulse.sources.tables import read_matrix_files
from netpulse.spec import MATRIX_SPEC


def filename_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which files follow the IntraTM naming pattern, and their bin time."""
    return matrix_xml.filename_timestamp(read_matrix_files(spark, data_dir))


FILENAME_TIMESTAMP_SQL = """
SELECT file_path, file_name,
  coalesce(regexp_matches(file_name, '^IntraTM-[0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}-[0-9]{2}\\.xml')
           AND try_strptime(substr(file_name, 9, 16), '%Y-%m-%d-%H-%M') IS NOT NULL, false) AS matches,
  CASE WHEN regexp_matches(file_name, '^IntraTM-[0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}-[0-9]{2}\\.xml')
       THEN try_strptime(substr(file_name, 9, 16), '%Y-%m-%d-%H-%M') END AS "timestamp"
FROM matrix_files"""


def matrix_xml_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cell of every matrix file: source, destination, kbps and the file's bin time."""
    return matrix_xml.matrix_cells(read_matrix_files(spark, data_dir))


def matrix_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per matrix file: readable cells and their sum in kbps and bytes per second."""
    return matrix_xml.matrix_totals(read_matrix_files(spark, data_dir))


def matrix_demand_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which node pairs carry each network's traffic: mean, p95, peak and share of every demand."""
    files = matrix_xml.named_files(read_matrix_files(spark, data_dir))
    return demand_statistics(matrix_xml.matrix_cells(files), ["network"], ["file_name"])


SERIES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("total_bytes_per_sec", T.DoubleType()),
        T.StructField("network", T.StringType()),
    ]
)


def matrix_to_series(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each network's matrices as a total-traffic series, written as CSV per network.

    The CSV files (header, microsecond times, sorted by time) go below
    ``out_dir`` (default: a new run folder), one folder per network, and the
    series is read back from them.
    """
    series = matrix_xml.matrix_series(read_matrix_files(spark, data_dir))
    path = out_dir or run_dir(spark, "matrix_to_series")
    ordered = series.repartition("network").sortWithinPartitions("network", "timestamp", "file_name")
    write_csv(ordered.select("file_name", "timestamp", "total_bytes_per_sec", "network"), path, ["network"])
    back = (
        spark.read.option("header", True)
        .option("timestampNTZFormat", TIME_FORMAT)
        .schema(SERIES_SCHEMA)
        .csv(path)
    )
    return back.select("network", "file_name", "timestamp", "total_bytes_per_sec")


def preprocess_backbone(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The 15-minute preset over every network's matrix series, written per network.

    The processed rows go to ``<out_dir>/data`` partitioned by network; a
    ``<out_dir>/meta`` table records that the target is in log1p space.
    """
    series = cut_lineage(matrix_xml.matrix_series(read_matrix_files(spark, data_dir)))
    processed = backbone_preset(series, MATRIX_SPEC, blocks=choose_blocks(series, MATRIX_SPEC))
    path = out_dir or run_dir(spark, "preprocess_backbone")
    processed.write.mode("overwrite").partitionBy("network").parquet(os.path.join(path, "data"))
    meta = processed.select("network").distinct().select(
        "network", F.lit("total_bytes_per_sec").alias("target_column"), F.lit("log1p").alias("target_transform")
    )
    meta.write.mode("overwrite").parquet(os.path.join(path, "meta"))
    back = spark.read.schema(processed.schema).parquet(os.path.join(path, "data"))
    return back.select(*processed.columns)


def log_space_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15-minute preset's log-space target mapped back to bytes per second."""
    series = cut_lineage(matrix_xml.matrix_series(read_matrix_files(spark, data_dir)))
    processed = backbone_preset(series, MATRIX_SPEC, blocks=choose_blocks(series, MATRIX_SPEC))
    out = expm1_restore(processed, "total_bytes_per_sec", "restored")
    return out.select("network", "file_name", "timestamp", "restored")
