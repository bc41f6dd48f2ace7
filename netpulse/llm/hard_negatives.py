"""Hard negatives by inner product, with segment summaries as a filter.

Every vector is cut into segments, and each segment is summed up by its mean
and its deviation, the length of what is left without the mean. The product
of two segments' means, plus or minus the product of their deviations, bounds
their inner product. Rows that these bounds rule out for an anchor are dropped;
finer segments are tried on the rest, and only what still remains is scored.

Anchors and rows meet in blocks of bounded size, one pair of blocks to a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from netpulse.llm.tables import stored
from netpulse.llm.vectors import of_usual_length, to_matrix
from netpulse.session import ship_package

#: Segments in each level of summaries, from coarse to fine.
LEVELS = (4, 16)
BLOCK_ROWS = 8192
BLOCK_ANCHORS = 2048
#: Whole numbers up to this are exact as doubles.
EXACT = 2.0**53


@lru_cache(maxsize=8)
def segment_starts(width: int, segments: int) -> np.ndarray:
    return np.unique(np.linspace(0, width, min(segments, width) + 1).astype(int)[:-1])


def summaries(x: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's segment means, times the root of the segment's length, and deviations."""
    starts = segment_starts(x.shape[1], segments)
    lengths = np.diff(np.append(starts, x.shape[1]))
    means = np.add.reduceat(x, starts, axis=1) / lengths
    apart = x - np.repeat(means, lengths, axis=1)
    return means * np.sqrt(lengths), np.sqrt(np.add.reduceat(apart * apart, starts, axis=1))


class Block:
    """Rows with their summaries on every level."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, x: np.ndarray) -> None:
        self.ids, self.labels, self.whole = ids, labels, x
        self.x = x.astype(np.float64)
        self.levels = [summaries(self.x, segments) for segments in LEVELS]
        #: The length of the longest row.
        self.reach = float(np.sqrt((self.x * self.x).sum(axis=1).max()))

    def scores(self, rows: np.ndarray, anchor: "Block", at: int) -> np.ndarray:
        """Exact inner products of the anchor with some rows."""
        if self.reach * anchor.reach < EXACT:
            return (self.x[rows] @ anchor.x[at]).astype(np.int64)
        exact = [sum(a * b for a, b in zip(row, anchor.whole[at].tolist(), strict=True)) for row in self.whole[rows].tolist()]
        return np.array(exact, dtype=np.int64)  # raises if a score is beyond 64 bits


def best_in_windows(rows: Block, allowed: np.ndarray, anchor: Block, at: int, windows: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each window, the ``k`` best of the ``allowed`` rows with a score inside it, as places and scores.

    ``windows`` has the least and the largest score, in doubles, of each. A
    window's own bounds are known to rounding here; callers test them exactly.
    """
    left = allowed
    for (means, deviations), (own_means, own_deviations) in zip(rows.levels, anchor.levels, strict=True):
        if len(left) <= k:
            break
        middle, around = means[left] @ own_means[at], deviations[left] @ own_deviations[at]
        slack = 1e-9 * (np.abs(middle) + around) + 1e-6
        high, low = middle + around + slack, middle - around - slack
        stay = np.zeros(len(left), dtype=bool)
        for least, most in windows:
            sure = low[(low >= least) & (high <= most)]
            if len(sure) > k:  # k rows inside the window score at least this
                least = np.partition(sure, len(sure) - k)[len(sure) - k]
            stay |= (high >= least) & (low <= most)
        left = left[stay]
    scores = rows.scores(left, anchor, at)
    found = []
    for least, most in windows:
        inside = np.flatnonzero((scores >= least) & (scores <= most))
        if len(inside) > k:
            floor = np.partition(scores[inside], len(inside) - k)[len(inside) - k]
            inside = inside[scores[inside] >= floor]
        order = inside[np.lexsort((rows.ids[left[inside]], -scores[inside]))[:k]]
        found.append((left[order], scores[order]))
    return found


def _block(table: pa.Table) -> Block:
    return Block(table["vec_id"].to_numpy(), table["label"].to_numpy(), to_matrix(table["x"], np.int64))


def _met(rows: DataFrame, anchors: DataFrame, search, schema: str) -> DataFrame:
    """``search(anchors, rows)`` for every pair of a block of anchors and a block of rows."""
    ship_package(rows.sparkSession)
    n_rows, n_anchors = rows.count(), anchors.count()
    row_blocks, anchor_blocks = max(1, -(-n_rows // BLOCK_ROWS)), max(1, -(-n_anchors // BLOCK_ANCHORS))

    def block(count: int, seed: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), "vec_id"), F.lit(count)).cast("int")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    # One number for each pair, so that pairs spread evenly over tasks.
    pair = (F.col("i") * anchor_blocks + F.col("j")).alias("pair")
    left = anchors.withColumn("j", block(anchor_blocks, 2)).withColumn("i", every(row_blocks)).select(pair, *anchors.columns)
    right = rows.withColumn("i", block(row_blocks, 1)).withColumn("j", every(anchor_blocks)).select(pair, *rows.columns)
    return left.groupBy("pair").cogroup(right.groupBy("pair")).applyInArrow(search, schema)


def nearest_positives(rows: DataFrame, anchors: DataFrame, k: int) -> DataFrame:
    """Per anchor: the ``k`` other rows of its label with the largest scores."""

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        out: list[tuple[int, int, int]] = []
        if len(left) and len(right):
            asked, block = _block(left), _block(right)
            any_score = np.array([[-np.inf, np.inf]])
            for at, (own, label) in enumerate(zip(asked.ids, asked.labels, strict=True)):
                allowed = np.flatnonzero((block.labels == label) & (block.ids != own))
                for places, scores in best_in_windows(block, allowed, asked, at, any_score, k):
                    out += zip([own] * len(places), block.ids[places], scores, strict=True)
        ids, others, scores = (np.array(c, dtype=np.int64) for c in (zip(*out, strict=True) if out else ((), (), ())))
        return pa.table({"anchor_id": ids, "positive_id": others, "positive_score": scores})

    found = _met(rows, anchors, search, "anchor_id long, positive_id long, positive_score long")
    rank = F.row_number().over(W.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id"))
    return found.withColumn("place", rank).where(F.col("place") <= k).drop("place")


def mine_hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, least_per_cent: int = 50, most_per_cent: int = 95
) -> DataFrame:
    """Per anchor and positive: ``rank`` from 1, ``negative_id`` and both scores.

    Both inputs have ``vec_id``, ``label`` and ``x``, an array of whole numbers;
    a score is an inner product. An anchor's positives are the ``positives``
    best other rows of its label. The negatives of each are the ``negatives``
    best rows of other labels that score between ``least_per_cent`` and
    ``most_per_cent`` of the positive's score. Larger scores come first, then
    smaller ids; all are returned if there are fewer.

    Rows with a null id, label or vector, an empty vector or one of another
    length than most take no part; repeated rows count once. Empty tables give
    an empty result, and other columns are ignored.
    """

    def whole(df: DataFrame) -> DataFrame:
        given = df.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), F.col("x").cast("array<long>").alias("x"))
        return given.dropna().where("size(x) > 0").distinct()

    rows = stored(of_usual_length(whole(vectors), "x"), "vectors")
    width = rows.select(F.size("x")).first()
    asked = stored(whole(anchors).where(F.size("x") == (width[0] if width else 0)), "anchors")
    best = nearest_positives(rows, asked, positives)
    pairs = best.groupBy("anchor_id").agg(F.collect_list("positive_id").alias("positives"), F.collect_list("positive_score").alias("bests"))
    asked = stored(asked.join(pairs, asked["vec_id"] == pairs["anchor_id"]).drop("anchor_id"), "anchors-with-positives")

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        out: list[tuple[int, int, int, int, int]] = []
        if len(left) and len(right):
            anchors, block = _block(left), _block(right)
            known = zip(anchors.ids.tolist(), anchors.labels, left["positives"].to_pylist(), left["bests"].to_pylist(), strict=True)
            for at, (own, label, ids, bests) in enumerate(known):
                # Exact in whole numbers: 100 * score lies between the two shares of the positive's score.
                ends = [(-(-least_per_cent * best // 100), most_per_cent * best // 100) for best in bests]
                allowed = np.flatnonzero(block.labels != label)
                for other, best, (places, scores) in zip(ids, bests, best_in_windows(block, allowed, anchors, at, np.array(ends, dtype=np.float64), negatives), strict=True):
                    out += [(own, other, best, int(block.ids[place]), int(score)) for place, score in zip(places, scores, strict=True)]
        names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
        return pa.table({name: pa.array([row[i] for row in out], pa.int64()) for i, name in enumerate(names)})

    found = _met(rows, asked, search, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    rank = F.row_number().over(W.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id"))
    ranked = found.withColumn("rank", rank).where(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
