"""Statistics of traffic demands between pairs of nodes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAIR = ["src_id", "dst_id"]


def demand_statistics(cells: DataFrame, keys: Sequence[str] = ("network",), file_keys: Sequence[str] = ("file_name",)) -> DataFrame:
    """Per network and node pair: files with a demand, its mean, p95 and maximum, and its share.

    ``cells`` has ``src_id``, ``dst_id`` and ``kbps``; cells without a readable
    number are skipped. A pair's demand in a file is the sum of its cells
    there. Direction counts, a node may send to itself, and missing ids are
    equal to each other. ``share`` is the pair's part of all its network's
    traffic, NULL if that is 0.

    Cells are shuffled once, by pair, and both sums use that partitioning. The
    network totals come from the finished pairs, not from another scan.
    """
    pair = [*keys, *PAIR]
    placed = cells.where(F.col("kbps").isNotNull()).repartition(*[F.col(c) for c in pair])
    demands = placed.groupBy(*pair, *file_keys).agg(F.sum("kbps").alias("demand"))
    found = demands.groupBy(*pair).agg(
        F.count(F.lit(1)).alias("n_files"),
        F.avg("demand").alias("mean_kbps"),
        F.percentile("demand", 0.95).alias("p95_kbps"),
        F.max("demand").alias("max_kbps"),
        F.sum("demand").alias("_sum"),
    )
    share = F.try_divide("_sum", F.sum("_sum").over(Window.partitionBy(*keys)))
    return found.withColumn("share", share).drop("_sum")
