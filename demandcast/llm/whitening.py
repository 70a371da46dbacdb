"""Whitening of embeddings: principal components of all vectors by shifted Cholesky QR.

The centred vectors form a tall matrix A with few columns.  A pass over all rows sums the Gram matrix
of A; its Cholesky factor R makes A R^-1 nearly orthonormal.  Rows are only ever changed by triangular
solves as they stream past, so nothing but Gram matrices leaves the tasks.  The first factor is taken
of a slightly shifted Gram matrix, which always exists; further passes repair what the shift and the
rounding left, until the rows are orthonormal to double precision.  The product of the factors is the
R of A = QR, and its singular values and vectors are those of A: the square roots of the variances and
the components.  Squared condition numbers, which spoil a plain eigenvalue solution of the covariance,
never enter the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm.tables import corpus_table, stored
from demandcast.llm.vectors import is_finite, matrix_of

N_COMPONENTS = 8
#: Steps per unit, and the offset, of the grid on which embeddings are whitened.
GRID_STEPS = 1024
GRID_OFFSET = 100_000
MAX_STEPS = 1 << 40
MAX_PASSES = 8
EPS = float(np.finfo(np.float64).eps)


def summed(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """Sum of ``part(matrix)`` over all batches of the only column of ``rows``, flattened.

    Each task returns one row for each entry of its sum; they are added where they are shuffled.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                here = part(matrix_of(batch.column(0))).ravel()
                total = here if total is None else total + here
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["entry", "value"])

    sums = rows.mapInArrow(run, f"entry long, value {kind}").groupBy("entry").agg(F.sum("value").alias("value"))
    found = sums.toPandas().sort_values("entry")
    return found["value"].to_numpy()


@dataclass
class Whitening:
    """Sums of the fitted vectors, and their components with the variance along each."""
    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def centred(self, matrix: np.ndarray) -> np.ndarray:
        """Rows less the mean; whole numbers lose nothing to the size of the mean."""
        whole, rest = np.divmod(self.sums, self.n)
        return (matrix - whole) - rest / self.n

    def whiten(self, matrix: np.ndarray) -> np.ndarray:
        """Projections on the components, each with variance 1 over the fitted vectors."""
        return self.centred(matrix) @ self.components / np.sqrt(self.variances)


def _factor(gram: np.ndarray, shift: float) -> np.ndarray:
    """Upper Cholesky factor of a Gram matrix, shifted as far as it takes."""
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift = max(10 * shift, EPS * len(gram) * np.trace(gram))


def fit_whitening(vectors: DataFrame, k: int = N_COMPONENTS) -> Whitening | None:
    """Fit the first ``k`` components to the only column of ``vectors``; None if there are no rows.

    All vectors must be finite and of one length.  Directions without any variance give no component.
    """
    kind = vectors.schema[0].dataType.elementType.simpleString()
    totals = summed(vectors, lambda m: np.append(m.sum(axis=0), m.dtype.type(len(m))), kind)
    if not len(totals):
        return None
    n, d = int(totals[-1]), len(totals) - 1
    fit = Whitening(n, totals[:-1], np.zeros((d, 0)), np.zeros(0), 0.0)
    factors: list[np.ndarray] = []

    def gram(matrix: np.ndarray) -> np.ndarray:
        rows = fit.centred(matrix).T
        for factor in factors:
            rows = np.linalg.solve(factor.T, rows)
        return rows @ rows.T

    product = np.eye(d)
    for step in range(MAX_PASSES):
        now = summed(vectors, gram).reshape(d, d)
        if not np.trace(now):
            return fit
        # Orthonormal but for directions without variance: the Gram matrix is a projection.
        if step and np.abs(now @ now - now).max() <= 100 * EPS * d:
            break
        shift = 11 * (n * d + d * (d + 1)) * EPS / 2 * np.trace(now) if step == 0 else 0.0
        factors = [*factors, _factor(now, shift)]
        product = factors[-1] @ product
    _, sizes, directions = np.linalg.svd(product)
    kept = np.flatnonzero(sizes > 100 * d * EPS * sizes[0])[:k]
    directions = directions[kept]
    # Either sign would do; the largest entry of each component is made positive.
    largest = directions[np.arange(len(kept)), np.abs(directions).argmax(axis=1)]
    fit.components = (directions * np.sign(largest)[:, None]).T
    fit.variances, fit.total_variance = sizes[kept] ** 2 / n, float((sizes ** 2).sum() / n)
    return fit


def identity_error(vectors: DataFrame, fit: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, measured on all of them."""
    k = fit.components.shape[1]

    def moments(matrix: np.ndarray) -> np.ndarray:
        white = fit.whiten(matrix)
        return np.concatenate([white.sum(axis=0), (white.T @ white).ravel()])

    sums = summed(vectors, moments) / fit.n
    covariance = sums[k:].reshape(k, k) - np.outer(sums[:k], sums[:k])
    return float(np.abs(covariance - np.eye(k)).max(initial=0))


def grid_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(id, x): usable vectors, their entries rounded down to whole steps.

    Left out are vectors that are null or empty, that hold null, non-finite or entries beyond 2**40
    steps, or that have another length than most.
    """
    vector = F.col(f"`{vector_col}`")
    usable = vectors.where(is_finite(vector)).select(
        F.col(f"`{id_col}`").alias("id"), F.transform(vector, lambda c: c.cast("double") * GRID_STEPS).alias("x"))
    usable = usable.where(F.forall("x", lambda c: F.abs(c) <= MAX_STEPS))
    grid = stored(usable.select("id", F.transform("x", lambda c: F.floor(c) + GRID_OFFSET).alias("x")), "grid-vectors")
    length = grid.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return grid.where(F.size("x") == (length["length"] if length else 0))


def whitened_components(vectors: DataFrame, k: int = N_COMPONENTS) -> DataFrame:
    """One row for each usable vector and component: its whitened projection and quality figures.

    ``deviation`` is the sum of squares of n times the distance from the mean, exact; null where it
    does not fit 64 bits.  Rows that repeat an id are vectors of their own.
    """
    grid = grid_vectors(vectors)
    result = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    fit = fit_whitening(grid.select("x"), k)
    if fit is None:
        return vectors.sparkSession.createDataFrame([], result)
    error, k = identity_error(grid.select("x"), fit), fit.components.shape[1]
    explained = fit.variances / fit.total_variance if k else fit.variances

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = len(batch)
            if not rows or not k:
                continue
            x = matrix_of(batch.column("x"))
            apart = fit.n * x - fit.sums
            fits = (apart.astype(np.float64) ** 2).sum(axis=1) < 9.2e18
            deviation = pa.array((apart ** 2).sum(axis=1), mask=~fits)
            each = pa.array(np.repeat(np.arange(rows), k))
            yield pa.RecordBatch.from_arrays([
                batch.column("id").take(each), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), rows)),
                pa.array(np.full(rows * k, fit.n)), deviation.take(each), pa.array(fit.whiten(x).ravel()),
                pa.array(np.tile(explained, rows)), pa.array(np.full(rows * k, error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return grid.mapInArrow(run, result)


def embedding_whitening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's whitened coordinates along the leading components of them all."""
    return whitened_components(corpus_table(spark, data_dir, "embeddings"))
