"""Explicit schemas of the service's raw inputs and readers for them.

Reading with a schema instead of inference keeps types stable, lets Parquet
prune columns and push filters, and is what a file that changes shape between
uploads needs.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from netpulse.functions import nan_to_null

RATE_COLUMNS = [
    "bytes_sent_per_sec",
    "bytes_recv_per_sec",
    "packets_sent_per_sec",
    "packets_recv_per_sec",
    "total_bytes_per_sec",
]

RATE_SAMPLE_SCHEMA = T.StructType(
    [
        T.StructField("dataset", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        *[T.StructField(c, T.DoubleType()) for c in RATE_COLUMNS],
        T.StructField("errors", T.LongType()),
        T.StructField("drops", T.LongType()),
    ]
)

COUNTER_COLUMNS = [
    "bytes_sent",
    "bytes_recv",
    "packets_sent",
    "packets_recv",
    "errin",
    "errout",
    "dropin",
    "dropout",
]

COUNTER_SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("poll_id", T.LongType()),
        T.StructField("host", T.StringType()),
        T.StructField("interface", T.StringType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
        *[T.StructField(c, T.LongType()) for c in COUNTER_COLUMNS],
    ]
)

MATRIX_FILE_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("network", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("modified_at", T.TimestampNTZType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("content", T.StringType()),
    ]
)

MODEL_FILE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("modified_at", T.TimestampNTZType()),
        T.StructField("content", T.StringType()),
    ]
)

INTERFACE_SPEED_SCHEMA = T.StructType(
    [
        T.StructField("speed_id", T.LongType()),
        T.StructField("host", T.StringType()),
        T.StructField("interface", T.StringType()),
        T.StructField("valid_from", T.TimestampNTZType()),
        T.StructField("speed_bps", T.LongType()),
    ]
)

SCHEMAS = {
    "rate_samples": RATE_SAMPLE_SCHEMA,
    "counter_snapshots": COUNTER_SNAPSHOT_SCHEMA,
    "matrix_files": MATRIX_FILE_SCHEMA,
    "model_files": MODEL_FILE_SCHEMA,
    "interface_speeds": INTERFACE_SPEED_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the raw tables, read with its explicit schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def clean_rates(df: DataFrame) -> DataFrame:
    """Rate samples with NaN turned into NULL in the five rate columns."""
    return df.select(
        *[nan_to_null(c).alias(c) if c in RATE_COLUMNS else F.col(c) for c in df.columns]
    )


def read_rate_samples(spark: SparkSession, data_dir: str, datasets: Sequence[str] | None = None) -> DataFrame:
    """Uploaded rate datasets with NaN read as NULL; all, or those named."""
    df = read_table(spark, data_dir, "rate_samples")
    return clean_rates(df if datasets is None else df.filter(F.col("dataset").isin(list(datasets))))


def read_counter_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "counter_snapshots")


def read_matrix_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "matrix_files")


def read_model_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_files")
