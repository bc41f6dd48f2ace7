"""Whitening of embeddings by spectral divide and conquer.

Spark adds up the covariance of all vectors. Its eigenvectors come from polar
decompositions: the orthogonal polar factor of the covariance, shifted into
its spectrum, has the eigenvalues 1 and -1, which gives the projector onto the
eigenvectors above the shift. Both invariant subspaces are split again in the
same way until single components are left. Only matrices as wide as a vector
are held outside Spark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netpulse.llm.tables import map_arrow, stored
from netpulse.llm.vectors import of_usual_length, to_matrix

EPS = np.finfo(np.float64).eps
RESULT = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of ``a`` by the QR-based dynamically weighted Halley iteration."""
    x = a / np.linalg.norm(a)
    one = np.eye(len(a))
    least = EPS  # lower bound of the singular values of x
    for _ in range(60):
        square = least * least
        root = np.cbrt(4 * (1 - square) / square**2)
        first = np.sqrt(1 + root)
        weight_a = first + np.sqrt(max(0.0, 8 - 4 * root + 8 * (2 - square) / (square * first))) / 2
        weight_b = (weight_a - 1) ** 2 / 4
        weight_c = weight_a + weight_b - 1
        q, _ = np.linalg.qr(np.vstack((np.sqrt(weight_c) * x, one)))
        ratio = weight_b / weight_c
        after = ratio * x + (weight_a - ratio) / np.sqrt(weight_c) * q[: len(a)] @ q[len(a) :].T
        moved = np.linalg.norm(after - x)
        x, least = (after + after.T) / 2, min(1.0, least * (weight_a + weight_b * square) / (1 + weight_c * square))
        # Early steps lift only the smallest values; once all are near 1 the next, cubic step would change nothing.
        if least > 0.9 and moved <= np.cbrt(EPS) * 1e-2:
            break
    return x


def split_spectrum(a: np.ndarray) -> tuple[np.ndarray, int] | None:
    """An orthogonal basis whose first vectors, so many, span the eigenvectors above a shift.

    None if all eigenvalues are equal to rounding.
    """
    size, random = len(a), np.random.default_rng(7)
    middle = float(np.trace(a)) / size
    spread = np.linalg.norm(a - middle * np.eye(size))
    if spread <= EPS * size * np.linalg.norm(a):
        return None
    # The mean lies strictly inside the spectrum; a shift next to an eigenvalue gives no clean split.
    shifts = [float(np.median(np.diag(a))), middle, *(middle + spread * random.uniform(-0.3, 0.3, 20))]
    for shift in shifts:
        moved = a - shift * np.eye(size)
        if not np.any(moved):
            continue
        above = (polar_factor(moved) + np.eye(size)) / 2
        count = round(float(np.trace(above)))
        if not 0 < count < size or np.linalg.norm(above @ above - above) > 1e-10:
            continue
        basis, _ = np.linalg.qr(above @ random.standard_normal((size, size)))
        upper, _ = np.linalg.qr(above @ basis[:, :count])
        basis, _ = np.linalg.qr(np.hstack((upper, basis[:, count:] - upper @ (upper.T @ basis[:, count:]))))
        if np.linalg.norm(basis[:, count:].T @ a @ basis[:, :count]) <= 100 * size * EPS * np.linalg.norm(a):
            return basis, count
    return None


def spectral_components(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and its unit eigenvectors as columns."""
    a = (a + a.T) / 2
    found = split_spectrum(a) if len(a) > 1 else None
    if found is None:
        order = np.argsort(-np.diag(a), kind="stable")
        return np.diag(a)[order], np.eye(len(a))[:, order]
    basis, count = found
    parts = [spectral_components(side.T @ a @ side) for side in (basis[:, :count], basis[:, count:])]
    values = np.concatenate([values for values, _ in parts])
    vectors = np.hstack([side @ own for side, (_, own) in zip((basis[:, :count], basis[:, count:]), parts, strict=True)])
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def _added_up(partial: DataFrame, kind: str) -> np.ndarray:
    """The sum of equally long arrays, one from each task; as many numbers as an array has reach the driver."""
    cells = partial.select(F.posexplode("sums").alias("at", "sum")).groupBy("at").agg(F.sum("sum").cast(kind).alias("sum"))
    return np.array([r["sum"] for r in cells.orderBy("at").collect()])


def column_sums(vectors: DataFrame) -> np.ndarray:
    """Exact sums of each dimension of the whole numbers in ``x``."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield pa.RecordBatch.from_pydict({"sums": [to_matrix(batch["x"], np.int64).sum(axis=0).tolist()]})

    return _added_up(map_arrow(vectors.select("x"), add, "sums array<long>"), "long")


def covariance(vectors: DataFrame, n: int, sums: np.ndarray) -> np.ndarray:
    """Covariance of ``x`` with divisor ``n``; every vector is centred before it is multiplied."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(sums), len(sums)))
        for batch in batches:
            if len(batch):
                centred = (n * to_matrix(batch["x"], np.int64) - sums) / n
                total += centred.T @ centred
        yield pa.RecordBatch.from_pydict({"sums": [total.ravel().tolist()]})

    return _added_up(map_arrow(vectors.select("x"), multiply, "sums array<double>"), "double").reshape(len(sums), -1) / n


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """Every vector along the leading principal components, scaled to unit variance.

    ``vectors`` has ``vec_id`` and ``x``, an array of whole numbers. Per row
    and component, numbered from 1 by falling variance: ``n`` vectors in all,
    ``deviation`` (the sum over dimensions of (n x - sum)^2, null beyond a
    long), ``whitened``, the component's ``explained`` share of the variance
    and ``identity_error``, the largest difference between the covariance of
    the whitened values and the identity.

    Null or empty vectors and those of another length than most take no part.
    Repeated rows each count. A component without variance has the share 0 (null
    if there is no variance at all) and null in ``whitened``. An empty table
    gives an empty one; other columns are ignored.
    """
    spark = vectors.sparkSession
    given = vectors.where("size(x) > 0").select(F.col("vec_id").cast("long").alias("vec_id"), F.col("x").cast("array<long>").alias("x"))
    rows = stored(of_usual_length(given, "x"), "whole-vectors")
    n = rows.count()
    if not n:
        return spark.createDataFrame([], RESULT)
    sums = column_sums(rows)
    matrix = covariance(rows, n, sums)
    values, directions = spectral_components(matrix)
    values, directions = values[:components], directions[:, :components]
    variance = float(np.trace(matrix))
    varied = int((values > len(sums) * EPS * variance).sum())
    scaled = directions[:, :varied] / np.sqrt(values[:varied])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            apart = n * to_matrix(batch["x"], np.int64) - sums
            rough = (apart.astype(np.float64) ** 2).sum(axis=1)
            exact = (apart * apart).sum(axis=1)  # right wherever the true sum fits, even if a step overflowed
            whitened = apart / n @ scaled
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], pa.array(exact, mask=rough >= 2.0**63), pa.array(whitened.tolist(), pa.list_(pa.float64()))],
                ["vec_id", "deviation", "whitened"],
            )

    done = stored(map_arrow(rows, project, "vec_id long, deviation long, whitened array<double>"), "whitened")
    pairs = [(i, j) for i in range(varied) for j in range(i, varied)]
    error = None
    if pairs:
        found = done.agg(*[F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) for i, j in pairs]).first()
        error = max(abs(cell - (i == j)) for cell, (i, j) in zip(found, pairs, strict=True))
    shares = [float(max(0.0, v)) / variance if variance else None for v in values]
    parts = F.array(*[F.struct(F.lit(k + 1).alias("component"), F.get("whitened", F.lit(k)).alias("value"), F.lit(s).cast("double").alias("explained")) for k, s in enumerate(shares)])
    return done.select("vec_id", "deviation", F.inline(parts)).select(
        "vec_id", "component", F.lit(n).cast("long").alias("n"), "deviation", F.col("value").alias("whitened"), "explained", F.lit(error).cast("double").alias("identity_error")
    )
