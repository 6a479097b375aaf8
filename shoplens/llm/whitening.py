"""Whiten embeddings: project them on the principal components, each scaled to variance one.

The table is read in passes that leave a few numbers each: exact sums of every
dimension, then the scatter of the vectors around their mean, summed within a
task and then over all tasks.  The scatter is one number for each pair of
dimensions, whatever the number of vectors, and is factored on the driver.

Pivoted Cholesky turns it into a triangular factor and shows its rank.  One-sided
Jacobi rotates the columns of that factor until they are orthogonal: their squared
norms are the eigenvalues and the columns themselves, brought to length one, the
components.  The scatter is never multiplied out again, so small eigenvalues keep
their digits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.shared import documents

# Entries become whole numbers, so that sums over any number of rows are exact.
SCALE = 1024
OFFSET = 100_000
# Of the largest variance; what is left below it is rounding.
_RANK_TOLERANCE = 1e-13


def pivoted_cholesky(matrix: np.ndarray, tolerance: float = _RANK_TOLERANCE) -> np.ndarray:
    """``L`` with ``L @ L.T`` equal to a positive semidefinite matrix; as many columns as its rank.

    Each step takes the row with the largest remaining diagonal, so the rows of
    ``L`` in the order of the steps form a triangle.
    """
    rest = np.diag(matrix).astype(float)
    factor = np.zeros((len(matrix), 0))
    least = tolerance * rest.max(initial=0.0)
    while factor.shape[1] < len(matrix):
        pivot = int(np.argmax(rest))
        if rest[pivot] <= least:
            break
        column = (matrix[:, pivot] - factor @ factor[pivot]) / np.sqrt(rest[pivot])
        column[rest == 0] = 0.0
        column[pivot] = np.sqrt(rest[pivot])
        factor = np.column_stack([factor, column])
        rest = np.maximum(rest - column ** 2, 0.0)
        rest[pivot] = 0.0
    return factor


def orthogonal_columns(factor: np.ndarray, max_sweeps: int = 60) -> np.ndarray:
    """The columns rotated among themselves until all are orthogonal.

    A sweep meets every pair of columns once, in rounds of pairs that have no
    column in common and are rotated together.
    """
    columns = np.array(factor, dtype=float)
    size = columns.shape[1]
    seats = np.arange(size + size % 2)
    for _ in range(max_sweeps):
        rotated = False
        for _ in range(len(seats) - 1):
            a, b = seats[:len(seats) // 2], seats[len(seats) // 2:][::-1]
            real = (a < size) & (b < size)
            a, b = a[real], b[real]
            left, right = columns[:, a], columns[:, b]
            aa, bb, ab = (left ** 2).sum(0), (right ** 2).sum(0), (left * right).sum(0)
            turn = np.abs(ab) > 1e-15 * np.sqrt(aa * bb)
            if turn.any():
                rotated = True
                a, b, left, right = a[turn], b[turn], left[:, turn], right[:, turn]
                slope = (bb - aa)[turn] / (2 * ab[turn])
                tangent = np.where(slope < 0, -1.0, 1.0) / (np.abs(slope) + np.hypot(1.0, slope))
                cosine = 1 / np.hypot(1.0, tangent)
                columns[:, a] = cosine * (left - tangent * right)
                columns[:, b] = cosine * (right + tangent * left)
            seats = np.concatenate([seats[:1], np.roll(seats[1:], 1)])
        if not rotated:
            break
    return columns


def principal_components(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues above rounding, falling, and their unit eigenvectors as columns."""
    columns = orthogonal_columns(pivoted_cholesky(matrix))
    norms = np.sqrt((columns ** 2).sum(0))
    order = np.argsort(-norms, kind="stable")
    return norms[order] ** 2, columns[:, order] / norms[order]


def whole_numbers(vectors: pa.ListArray) -> np.ndarray:
    """Vectors of one length as a matrix of ``floor(SCALE * entry) + OFFSET``."""
    entries = pc.list_flatten(vectors).to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(SCALE * entries).astype(np.int64).reshape(len(vectors), -1) + OFFSET


@dataclass(frozen=True)
class Whitening:
    """What is needed to whiten a vector ``x`` of whole numbers."""

    count: int
    sums: np.ndarray        # of each dimension over all vectors
    components: np.ndarray  # as columns
    variances: np.ndarray   # along the components
    total: float            # variance over all dimensions

    def deviations(self, x: np.ndarray) -> np.ndarray:
        """``count`` times the distance from the mean, exactly."""
        return self.count * x - self.sums

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return self.deviations(x) / self.count @ self.components / np.sqrt(self.variances)


def _usable(table: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Ids and vectors without null or non-finite entries, of the length that most have."""
    vector = F.col(vector_column).cast("array<double>")
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = table.where(finite & (F.size(vector_column) > 0)).select(
        F.col(id_column).alias("_id"), vector.alias("_vector"))
    lengths = rows.groupBy(F.size("_vector").alias("length")).count()
    common = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    return rows.where(F.size("_vector") == (common.length if common else 0))


def _summed(rows: DataFrame, totals: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum over all rows of what ``totals`` gives for a batch: as many numbers as cells, one row a task and cell."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if len(batch):
                total = total + totals(whole_numbers(batch["_vector"]))
        values = np.ravel(total) if np.ndim(total) else np.array([], kind)
        yield pa.RecordBatch.from_pydict({"cell": np.arange(len(values), dtype=np.int32), "value": values})

    sums = rows.select("_vector").mapInArrow(run, f"cell int, value {kind}").groupBy("cell").agg(
        F.sum("value").alias("value")).toPandas().sort_values("cell")
    return sums["value"].to_numpy()


def fit_whitening(rows: DataFrame, components: int) -> Whitening | None:
    """The leading components of ``rows(_vector)``; none without rows or without variance."""
    found = _summed(rows, lambda x: np.append(x.sum(0), len(x)), "long")
    if not len(found):
        return None
    *sums, count = found
    size = len(sums)
    start = Whitening(int(count), np.array(sums, np.int64), np.eye(size), np.ones(size), 0.0)

    def scatter(x: np.ndarray) -> np.ndarray:
        centred = start.whiten(x)
        return (centred.T @ centred)[np.triu_indices(size)]

    covariance = np.zeros((size, size))
    covariance[np.triu_indices(size)] = _summed(rows, scatter, "double") / start.count
    covariance = np.triu(covariance) + np.triu(covariance, 1).T
    variances, vectors = principal_components(covariance)
    if not len(variances):
        return None
    return Whitening(start.count, start.sums, vectors[:, :components], variances[:components],
                     float(np.trace(covariance)))


def identity_error(rows: DataFrame, fit: Whitening) -> float:
    """The largest entry by which the covariance of the whitened vectors differs from the identity."""
    size = len(fit.variances)

    def moments(x: np.ndarray) -> np.ndarray:
        white = fit.whiten(x)  # centred already; the mean that rounding leaves is taken off below
        return np.append(white.sum(0), white.T @ white)

    found = _summed(rows, moments, "double") / fit.count
    mean, products = found[:size], found[size:].reshape(size, size)
    return float(np.abs(products - np.outer(mean, mean) - np.eye(size)).max())


def whiten_embeddings(table: DataFrame, components: int = 8, id_column: str = "vec_id",
                      vector_column: str = "embedding") -> DataFrame:
    """One row per vector and component: ``id, component, n, deviation, whitened, explained, identity_error``.

    Null and empty vectors, those with null or non-finite entries, and those of
    another length than most are left out.  Components are numbered from 1 by falling variance; there are fewer
    than asked for if the vectors vary in fewer directions, and no rows if they
    do not vary at all.  ``deviation`` is the squared distance from the mean
    times ``n`` squared, exact, and null beyond the range of a long.  Repeated
    rows count each time; other columns may have any name.
    """
    id_type = table.schema[id_column].dataType.simpleString()
    rows = _usable(table, id_column, vector_column)
    fit = fit_whitening(rows, components)
    schema = (f"_id {id_type}, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    if fit is None:
        return table.sparkSession.createDataFrame([], schema).withColumnRenamed("_id", id_column)
    size, error = len(fit.variances), identity_error(rows, fit)
    shared = table.sparkSession.sparkContext.broadcast(fit)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fit = shared.value
        for batch in batches:
            if not len(batch):
                continue
            x = whole_numbers(batch["_vector"])
            far = fit.deviations(x)
            # Long arithmetic wraps around, so the sum is exact wherever it fits.
            squares = pa.array((far * far).sum(1), mask=(far.astype(float) ** 2).sum(1) >= 2.0 ** 63)
            each = np.repeat(np.arange(len(x)), size)
            yield pa.RecordBatch.from_arrays(
                [batch["_id"].take(pa.array(each)), pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), len(x))),
                 pa.array(np.full(len(each), fit.count)), squares.take(pa.array(each)),
                 pa.array(fit.whiten(x).ravel()), pa.array(np.tile(fit.variances / fit.total, len(x))),
                 pa.array(np.full(len(each), error))],
                ["_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(run, schema).withColumnRenamed("_id", id_column)


def whitened_embeddings(spark, root: str) -> DataFrame:
    """Every usable embedding on the eight leading components."""
    return whiten_embeddings(documents(spark, root, "embeddings"))
