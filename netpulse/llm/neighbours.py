"""Approximate nearest neighbours by stable projections and a kd-tree.

Vectors are projected to a few dimensions by random Gaussian (2-stable)
directions and indexed by a kd-tree there. A query takes up projected
neighbours in order of distance and verifies them on the original vectors. The
squared ratio of projected to true distance follows a chi-square
distribution, which tells when a still closer vector has become unlikely.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from netpulse.llm.tables import map_arrow, read_table

#: Dimensions of the projection; even, for a closed form of the distribution.
PROJECTED = 8
LEAF = 64
#: Search ends when a nearer vector would have come up earlier with this probability.
SURE = 0.98
#: Vectors in one index.
BLOCK_ROWS = 25_000


def chi_square_cdf(x: float, freedom: int = PROJECTED) -> float:
    """P(chi-square <= x) for an even number of degrees of freedom."""
    half, term, total = x / 2, 1.0, 1.0
    if half > 700:
        return 1.0
    for i in range(1, freedom // 2):
        term *= half / i
        total += term
    return 1.0 - math.exp(-half) * total


class ProjectedIndex:
    """A kd-tree over the projections of one block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.directions = np.random.default_rng(5).standard_normal((vectors.shape[1], PROJECTED))
        norms = np.sqrt((vectors * vectors).sum(axis=1))
        low = (vectors / norms[:, None]) @ self.directions
        leaves, todo = [], [np.arange(len(ids))]
        while todo:
            rows = todo.pop()
            if len(rows) <= LEAF:
                leaves.append(rows)
                continue
            spread = np.ptp(low[rows], axis=0)
            half = len(rows) // 2
            order = np.argpartition(low[rows, int(spread.argmax())], half)
            todo += [rows[order[:half]], rows[order[half:]]]
        order = np.concatenate(leaves)
        self.starts = np.cumsum([0, *map(len, leaves)])
        self.least = np.array([low[rows].min(axis=0) for rows in leaves])
        self.most = np.array([low[rows].max(axis=0) for rows in leaves])
        self.ids, self.vectors, self.norms = ids[order], vectors[order], norms[order]

    def search(self, own_id: int, query: np.ndarray, k: int) -> list[tuple[int, float]]:
        """The ``k`` nearest found by cosine, without ``own_id``; ties to smaller ids."""
        norm = np.sqrt((query * query).sum())
        low = (query / norm) @ self.directions
        away = np.maximum(0, np.maximum(self.least - low, low - self.most))
        reach = (away * away).sum(axis=1)
        order = np.argsort(reach, kind="stable")
        best_ids, best = np.empty(0, dtype=np.int64), np.empty(0)
        at, step = 0, 4
        while at < len(order):
            rows = np.concatenate([np.arange(self.starts[x], self.starts[x + 1]) for x in order[at : at + step]])
            score = (self.vectors[rows] * query).sum(axis=1) / (self.norms[rows] * norm)
            ids = self.ids[rows]
            best_ids, best = np.concatenate((best_ids, ids[ids != own_id])), np.concatenate((best, score[ids != own_id]))
            top = np.lexsort((best_ids, -best))[:k]
            best_ids, best = best_ids[top], best[top]
            at, step = at + step, min(2 * step, 64)
            if len(best) == k and at < len(order):
                apart = max(0.0, 2 - 2 * float(best[-1]))
                nearest_left = float(reach[order[at]])
                if nearest_left > 0 and (apart < 1e-12 or chi_square_cdf(nearest_left / apart) >= SURE):
                    break
        return list(zip(best_ids.tolist(), best.tolist(), strict=True))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Per query: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the cosine.

    Both inputs have ``vec_id`` and ``embedding``; a query is not its own
    neighbour. Vectors that are null, empty, zero or hold null or non-finite
    components take no part, and only vectors of equal length are compared.
    Of equal vectors, those with the ``k`` + 1 smallest ids are indexed: no
    other copy can be among the nearest. Every block of the index sees all
    queries as a stream, so neither side has to fit into memory.
    """

    def usable(df: DataFrame) -> DataFrame:
        finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return df.select("vec_id", "embedding").where("vec_id is not null").where(finite & F.exists("embedding", lambda x: x != 0))

    copies = F.row_number().over(W.partitionBy("embedding").orderBy("vec_id"))
    indexed = usable(vectors).distinct().withColumn("copy", copies).where(F.col("copy") <= k + 1).drop("copy")
    blocks = max(1, -(-vectors.count() // block_rows))
    rows = indexed.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).withColumn("asks", F.lit(False))
    asked = usable(queries).distinct().withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).withColumn("asks", F.lit(True))
    placed = rows.unionByName(asked).withColumn("length", F.size("embedding"))
    together = placed.repartition(blocks, "block", "length").sortWithinPartitions("block", "length", "asks")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, ids, parts, index = None, [], [], None
        for batch in batches:
            places = np.column_stack([batch[c].to_numpy(zero_copy_only=False).astype(np.int64) for c in ("block", "length", "asks")])
            cuts = [0, *(np.flatnonzero((places[1:] != places[:-1]).any(axis=1)) + 1).tolist(), len(batch)]
            for start, end in zip(cuts[:-1], cuts[1:], strict=True):
                if start == end:
                    continue
                block, length, asks = places[start].tolist()
                some = batch.slice(start, end - start)
                matrix = some["embedding"].flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, length)
                if here != (block, length):
                    here, ids, parts, index = (block, length), [], [], None
                if not asks:
                    ids.append(some["vec_id"].to_numpy())
                    parts.append(matrix)
                    continue
                if index is None and ids:
                    index = ProjectedIndex(np.concatenate(ids), np.concatenate(parts))
                if index:
                    found = [(q, *x) for q, v in zip(some["vec_id"].to_pylist(), matrix, strict=True) for x in index.search(q, v, k)]
                    if found:
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found, strict=True)], ["query_id", "vec_id", "score"])

    near = map_arrow(together, search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding, among all others."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))
