"""Whitening of embeddings: uncorrelated components of equal variance.

Vectors are put on a fixed grid, so that sums over them are exact at any scale and in any
order.  The covariance of the distinct vectors is gathered in two passes, the second over
centred values.  Its eigenvectors come from spectral divide and conquer: the polar factor of
the covariance minus a shift tells the directions of more variance than the shift from those
of less, and each half is divided further.  Polar factors are found by the QR-based
dynamically weighted Halley iteration (QDWH), which needs no eigenvalue routine.  The driver
works on one matrix of the vectors' dimensions, however many vectors there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomsense.sources.store import scratch_table

#: Grid steps per unit of an embedding's entries, and what is added to make them positive.
STEPS = 64
OFFSET = 1_000_000
MAX_COMPONENTS = 16
#: Components with a smaller share of the variance are rounding errors.
LEAST_SHARE = 1e-13
EPS = float(np.finfo(float).eps)


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of the symmetric matrix ``a``: +1 on eigenvectors with positive
    eigenvalues, -1 on those with negative ones."""
    n = len(a)
    x = a / np.linalg.norm(a)
    r = np.linalg.qr(x, mode="r")
    diagonal = np.abs(np.diag(r))
    low = EPS if diagonal.min() <= EPS else max(EPS, 1 / np.linalg.norm(np.linalg.inv(r)))
    low = min(low, 1.0)
    for _ in range(30):
        square = low * low
        d = np.cbrt(4 * (1 - square) / (square * square))
        root = np.sqrt(1 + d)
        weight = root + np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * root)) / 2
        b = (weight - 1) ** 2 / 4
        c = weight + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(n)]))
        following = b / c * x + (weight - b / c) / np.sqrt(c) * (q[:n] @ q[n:].T)
        following = (following + following.T) / 2
        moved = np.linalg.norm(following - x)
        x = following
        low = min(1.0, low * (weight + b * square) / (1 + c * square))
        if moved <= np.cbrt(EPS) * 1e-3 and 1 - low <= 10 * EPS:
            break
    return x


def split_spectrum(a: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of the invariant subspaces of the symmetric matrix ``a`` with
    eigenvalues above and below their mean; None if all are equal up to rounding.

    A shift that hits an eigenvalue gives no projector; it is then moved a little."""
    n, mean = len(a), np.trace(a) / len(a)
    spread = np.linalg.norm(a - mean * np.eye(n)) / np.sqrt(n)
    if spread <= 10 * EPS * max(np.linalg.norm(a), np.finfo(float).tiny):
        return None
    for move in (0.0, 0.11, -0.13, 0.29, -0.31, 0.53, -0.57):
        upper = (polar_factor(a - (mean + move * spread) * np.eye(n)) + np.eye(n)) / 2
        rank = round(np.trace(upper))
        if 0 < rank < n and np.linalg.norm(upper @ upper - upper) <= 1e-10 * n:
            high = np.linalg.qr(upper @ rng.standard_normal((n, rank)))[0]
            high = np.linalg.qr(upper @ high)[0]
            low = rng.standard_normal((n, n - rank))
            for _ in range(3):
                low = np.linalg.qr(low - high @ (high.T @ low))[0]
            return high, low
    return None


def leading_components(covariance: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest eigenvalues of a covariance, falling, and their unit
    eigenvectors as columns.  Subspaces that hold none of them are not divided."""
    rng = np.random.default_rng(3)
    found: list[np.ndarray] = []
    waiting = [np.eye(len(covariance))]  # bases of subspaces, that of most variance last
    while waiting and sum(b.shape[1] for b in found) < most:
        basis = waiting.pop()
        inner = basis.T @ covariance @ basis
        parts = split_spectrum((inner + inner.T) / 2, rng) if len(inner) > 1 else None
        if parts is None:
            found.append(basis)
        else:
            waiting += [basis @ parts[1], basis @ parts[0]]
    if not found:
        return np.zeros(0), np.zeros((len(covariance), 0))
    vectors = np.linalg.qr(np.hstack(found))[0]
    values = np.einsum("ij,ij->j", vectors, covariance @ vectors)
    order = np.argsort(-values, kind="stable")[:most]
    return values[order], vectors[:, order]


@dataclass(frozen=True)
class Whitening:
    """What is learned from the ``n`` distinct vectors on the grid: their exact ``sums``,
    eigenvalues and unit eigenvectors (as columns) of their covariance, its trace, and the
    largest entry of the whitened covariance's difference from the identity."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    trace: float
    identity_error: float

    def project(self, centred: np.ndarray) -> np.ndarray:
        """Whitened rows of ``n * x - sums``."""
        return centred / self.n @ (self.vectors / np.sqrt(self.values))


def on_grid(vector: Column) -> Column:
    """``vector`` as whole grid steps."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS) + OFFSET)


def usable_vectors(embeddings: DataFrame, vector: str = "embedding") -> DataFrame:
    """``embeddings`` without rows whose vector is null or empty, holds a null or non-finite
    entry, or has another length than most vectors have (of equals, the longer)."""
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))  # NaN is the largest
    whole = embeddings.where((F.size(vector) > 0) & finite)
    length = whole.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return whole.where(F.size(vector) == length.length) if length else whole


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def _sums(fit: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``measure``, an array that each batch of vectors gives, over all batches.
    Each task adds up its own batches; Spark adds up the tasks, place by place."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = measure(_matrix(batch.column(0))).ravel()
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["place", "value"])

    parts = fit.mapInArrow(add, f"place long, value {kind}")
    rows = parts.groupBy("place").agg(F.sum("value").alias("value")).orderBy("place").collect()
    return np.array([row.value for row in rows])


def learn_whitening(embeddings: DataFrame, vector: str = "embedding", most: int = MAX_COMPONENTS) -> Whitening | None:
    """Learns from each distinct vector of ``embeddings`` once; None if there are none.

    Vectors must be usable (:func:`usable_vectors`).  There are fewer than ``most``
    components if the vectors don't vary in as many directions."""
    fit = scratch_table(embeddings.select(on_grid(F.col(vector)).alias("x")).distinct(), "distinct-vectors")
    n = fit.count()
    if not n:
        return None
    sums = _sums(fit, lambda x: x.sum(axis=0), "long").astype(np.int64)

    def products(x: np.ndarray) -> np.ndarray:
        centred = (n * x - sums) / n
        return centred.T @ centred

    covariance = _sums(fit, products, "double").reshape(len(sums), -1) / n
    trace = float(np.trace(covariance))
    values, vectors = leading_components((covariance + covariance.T) / 2, most)
    real = values > LEAST_SHARE * trace
    whitening = Whitening(n, sums, values[real], vectors[:, real], trace, 0.0)
    if not real.any():
        return whitening

    def moments(x: np.ndarray) -> np.ndarray:
        w = whitening.project(n * x - sums)
        return np.vstack([w.sum(axis=0), w.T @ w])

    found = _sums(fit, moments, "double").reshape(-1, int(real.sum())) / n
    error = np.abs(found[1:] - np.outer(found[0], found[0]) - np.eye(len(found) - 1)).max()
    return Whitening(n, sums, values[real], vectors[:, real], trace, float(error))


def whiten(embeddings: DataFrame, whitening: Whitening, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """For each row of ``embeddings`` its ``key``, ``deviation`` and ``whitened``.

    ``deviation`` is the sum over dimensions of ``(n * x - sums)`` squared; null beyond 64
    bits.  ``whitened`` lists the components, that of most variance first.  Rows with equal
    or missing keys are kept."""
    rows = embeddings.select(F.col(key).alias("key"), on_grid(F.col(vector)).alias("x"))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            centred = whitening.n * _matrix(batch.column(1)) - whitening.sums
            fits = np.square(centred.astype(float)).sum(axis=1) < 2.0**63 * (1 - 1e-9)
            deviation = pa.array(np.square(centred).sum(axis=1), mask=~fits)
            whitened = pa.array(list(whitening.project(centred)), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), deviation, whitened], names=["key", "deviation", "whitened"])

    kind = rows.schema["key"].dataType.simpleString()
    found = rows.mapInArrow(project, f"key {kind}, deviation long, whitened array<double>")
    return found.withColumnRenamed("key", key)


def whitening_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitens the ``embeddings`` table: one row per vector and component, with the
    component's share of the variance.  No usable vectors give no rows."""
    table = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    vectors = usable_vectors(table.select("vec_id", "embedding"))
    whitening = learn_whitening(vectors)
    if whitening is None or not len(whitening.values):
        kinds = "component int, n long, deviation long, whitened double, explained double, identity_error double"
        return spark.createDataFrame([], f"vec_id {table.schema['vec_id'].dataType.simpleString()}, {kinds}")
    shares = F.array(*[F.lit(float(v / whitening.trace)) for v in whitening.values])
    return whiten(vectors, whitening).select("vec_id", "deviation", F.posexplode("whitened")).select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        F.lit(whitening.n).cast("long").alias("n"),
        "deviation",
        F.col("col").alias("whitened"),
        F.get(shares, F.col("pos")).alias("explained"),
        F.lit(whitening.identity_error).alias("identity_error"),
    )
