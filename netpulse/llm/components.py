"""Connected components of a large graph by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netpulse.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node with an edge.

    ``edges`` has the columns ``a`` and ``b`` of whole numbers; direction,
    repeats and self-loops do not matter. Each round hangs every node's larger
    neighbours, then its smaller ones, below its smallest neighbour, so long
    chains shrink by a constant factor. Rounds are written to the shared
    folder; per node only minima are aggregated, never neighbour lists.
    """
    links = edges.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).where("high > low").distinct()
    links = stored(links, "links")
    while True:
        both = links.union(links.select("low", "high")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        hung = both.join(least, "node").where("other > node").select(F.col("other").alias("high"), F.least("node", "least").alias("low")).distinct()
        least = hung.groupBy("high").agg(F.min("low").alias("least"))
        smaller = hung.join(least, "high")
        after = smaller.where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low")).union(least).distinct()
        after = stored(after, "links")
        roots = after.select(F.col("low").alias("high")).distinct()
        if after.join(roots, "high", "left_semi").isEmpty() and after.groupBy("high").count().where("count > 1").isEmpty():
            break
        links = after
    pairs = after.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return pairs.union(after.select("low", "low").distinct())
