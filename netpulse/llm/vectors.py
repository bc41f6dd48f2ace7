"""Vectors in Arrow batches, for the operators on embeddings."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def all_finite(vector: str) -> Column:
    """True for a vector that is neither null nor empty and holds only finite numbers."""
    return F.col(vector).isNotNull() & (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def as_whole_numbers(vector: str, steps: int, shift: int = 0) -> Column:
    """Each component rounded down to a whole number of ``1 / steps``, plus ``shift``."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * steps) + shift)


def of_usual_length(df: DataFrame, vector: str) -> DataFrame:
    """The rows whose vector has the most common length, the longest of equally common ones."""
    lengths = df.groupBy(F.size(vector).alias("length")).count()
    usual = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    return df.where(F.size(vector) == (usual["length"] if usual else 0))


def to_matrix(column: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """One row for each vector of a non-empty column of equally long lists."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype, copy=False).reshape(len(column), -1)
