"""Document quality by Bradley-Terry pairwise ranking.

Each pair of a good and a bad document says that the good one should rank
higher. A linear score is learned from all such pairs of labelled documents by
logistic loss on the difference of their features, and a quantile of the
scores marks where documents are rejected. As the loss of a pair depends on two
scores alone, documents of nearly equal score are summed up first, so each
step of the fit reads every labelled document once, not every pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netpulse.llm.tables import held_out, map_arrow, read_table, stored
from netpulse.llm.words import shingle_hashes, word_hashes

#: Score from which a document is kept.
KEEP_FROM = 0.3
#: Features are counted up to so many standard deviations from their mean.
FARTHEST = 8
#: Steps of the score within which documents are summed up.
LEVELS = 2048

_GROUPS = {
    "upper": range(65, 91),
    "digit": range(48, 58),
    "stop": b".,;:",
    "shout": b"!?",
    "symbol": b"#$%&*@^~+=<>\\/_",
    "bar": b"|",
    "quote": b"\"'()[]{}-",
    "line": b"\n",
    "space": b" \t\r",
    "wide": range(128, 256),
}
_MASK = np.array([[byte in group for group in _GROUPS.values()] for byte in range(256)], dtype=np.float64)
N_FEATURES = 2 * len(_GROUPS) + 5


def features(text: str | None) -> np.ndarray:
    """Shares of character groups, word lengths and repetition of one text."""
    data = (text or "").encode("utf-8", "surrogatepass")
    if not data:
        return np.zeros(N_FEATURES)
    shares = np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256) @ _MASK / len(data)
    words = word_hashes(data)
    runs = shingle_hashes(words, 3)
    n = max(1, len(words))
    fresh = len(np.unique(runs)) / max(1, len(runs))
    return np.concatenate((shares, np.sqrt(shares), [np.log1p(n), min(len(data) / n, 40.0), fresh, fresh**4, len(np.unique(words)) / n]))


@dataclass(frozen=True)
class Ranking:
    """A learned linear score; ``cutoff`` is the score where rejection ends."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cutoff: float

    def raw(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.mean) / self.scale, -8, 8) @ self.weights

    def score(self, x: np.ndarray) -> np.ndarray:
        """0 to 1, with ``KEEP_FROM`` at the cutoff."""
        shifted = self.raw(x) - self.cutoff + np.log(KEEP_FROM / (1 - KEEP_FROM))
        return 1 / (1 + np.exp(-np.clip(shifted, -500, 500)))


#: Applies a function to the features and labels of each part of the documents and adds up what it returns.
Totals = Callable[[Callable[[np.ndarray, np.ndarray], np.ndarray]], np.ndarray]


def fit_ranking(x: np.ndarray, good: np.ndarray) -> Ranking:
    """Bradley-Terry weights from features and 0/1 labels held in memory."""
    return fit_totals(lambda function: function(x, good), x.shape[1])


def fit_totals(total: Totals, size: int, ridge: float = 1e-3, steps: int = 25) -> Ranking:
    """Bradley-Terry weights of ``size`` features over all pairs, by Newton steps.

    The cutoff is the quantile of the scores at the share of bad documents.
    Without both labels there is nothing to rank: every score is then equal
    and every document is kept.
    """
    sums = total(lambda x, good: np.concatenate(([len(x), good.sum()], x.sum(axis=0), (x * x).sum(axis=0))))
    n, n_good = sums[:2]
    if n_good in (0, n):
        return Ranking(np.zeros(size), np.ones(size), np.zeros(size), -1.0)
    mean = sums[2 : 2 + size] / n
    scale = np.maximum(np.sqrt(np.maximum(sums[2 + size :] / n - mean**2, 0)), 1e-6)
    pairs = n_good * (n - n_good)

    def level(score: np.ndarray, low: float, high: float) -> np.ndarray:
        return np.clip((score - low) / (high - low) * LEVELS, 0, LEVELS - 1).astype(np.int64)

    weights = np.zeros(size)
    for _ in range(steps):
        most = FARTHEST * np.abs(weights).sum() + 1e-9

        def place(x: np.ndarray, good: np.ndarray, weights=weights, most=most) -> tuple[np.ndarray, np.ndarray]:
            z = np.clip((x - mean) / scale, -FARTHEST, FARTHEST)
            return z, level(z @ weights, -most, most) + LEVELS * good

        def by_level(x: np.ndarray, good: np.ndarray, place=place) -> np.ndarray:
            z, at = place(x, good)
            return np.stack([np.bincount(at, column, 2 * LEVELS) for column in (np.ones(len(z)), *z.T)])

        found = total(by_level)
        (n_bad, bad), (n_fine, fine) = ((part[0], part[1:].T) for part in (found[:, :LEVELS], found[:, LEVELS:]))
        score_bad, score_fine = bad @ weights / np.maximum(n_bad, 1), fine @ weights / np.maximum(n_fine, 1)
        wrong = 1 / (1 + np.exp(np.clip(score_fine[:, None] - score_bad, -500, 500)))
        slope = (fine.T @ (wrong @ n_bad) - bad.T @ (wrong.T @ n_fine)) / pairs - ridge * weights
        unsure = wrong * (1 - wrong)
        share = np.concatenate((unsure.T @ n_fine, unsure @ n_bad))

        def spread(x: np.ndarray, good: np.ndarray, place=place, share=share) -> np.ndarray:
            z, at = place(x, good)
            return (z * share[at][:, None]).T @ z

        across = fine.T @ unsure @ bad
        curve = (total(spread) - across - across.T) / pairs + ridge * np.eye(size)
        step = np.linalg.solve(curve, slope)
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break

    ranking = Ranking(mean, scale, weights, 0.0)
    high = FARTHEST * np.abs(weights).sum() + 1e-9
    low, rank = -high, n - n_good
    for _ in range(3):  # each time the level that holds the quantile is cut into levels

        def heights(x: np.ndarray, good: np.ndarray, low=low, high=high) -> np.ndarray:
            score = ranking.raw(x)
            return np.append(np.bincount(level(score[(score >= low) & (score < high)], low, high), minlength=LEVELS), (score < low).sum())

        counts = total(heights)
        at = min(int(np.searchsorted(counts[-1] + np.cumsum(counts[:-1]), rank, side="right")), LEVELS - 1)
        low, high = low + (high - low) * at / LEVELS, low + (high - low) * (at + 1) / LEVELS
    return Ranking(mean, scale, weights, float(low))


def learn_ranking(docs: DataFrame, labels: DataFrame) -> Ranking:
    """Fit on every labelled document.

    Only sums over their features, some twenty numbers each, reach the driver.
    """
    known = labels.select("doc_id", F.col("quality").cast("int").alias("quality")).where("quality in (0, 1) and doc_id is not null")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [features(text.as_py()).tolist() for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(rows, pa.list_(pa.float64()))], ["doc_id", "x"])

    # Joined after measuring, so that no text is shuffled.
    measured = map_arrow(docs.select("doc_id", "text"), measure, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, x array<double>")
    labelled = stored(measured.join(known, "doc_id").select("x", "quality"), "labelled-features")

    def total(function: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            parts = (function(batch["x"].flatten().to_numpy().reshape(-1, N_FEATURES), batch["quality"].to_numpy() == 1) for batch in batches)
            found = sum(parts, np.zeros(1))
            yield pa.RecordBatch.from_arrays([pa.array([found.ravel()], pa.list_(pa.float64())), pa.array([found.shape], pa.list_(pa.int64()))], ["total", "shape"])

        rows = map_arrow(labelled, add, "total array<double>, shape array<long>").toArrow()
        parts = zip(rows["total"], rows["shape"].to_pylist(), strict=True)
        nothing = function(np.zeros((0, N_FEATURES)), np.zeros(0, dtype=bool))
        return sum((part.values.to_numpy().reshape(shape) for part, shape in parts), nothing)

    return fit_totals(total, N_FEATURES)


def score_quality(docs: DataFrame, ranking: Ranking, column: str = "score") -> DataFrame:
    """All columns of ``docs`` and the score of each row's whole text.

    A null text is scored as an empty one. Repeated rows score alike.
    """
    from pyspark.sql.types import DoubleType, StructField, StructType

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array([features(text.as_py()) for text in batch["text"]]).reshape(-1, N_FEATURES)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ranking.score(x))], [*batch.schema.names, column])

    return map_arrow(docs, apply, StructType([*docs.schema.fields, StructField(column, DoubleType())]))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; ``held_out`` rows took no part in learning."""
    docs, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    ranking = learn_ranking(docs, labels.where(~held_out(F.col("doc_id"))))
    scored = score_quality(docs.select("doc_id", "text"), ranking)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose score reaches ``KEEP_FROM``, with their columns unchanged."""
    name = "quality_score"
    while name in docs.columns:
        name += "_"
    ranking = learn_ranking(docs, labels.where(~held_out(F.col("doc_id"))))
    return score_quality(docs, ranking, name).where(F.col(name) >= KEEP_FROM).drop(name)
