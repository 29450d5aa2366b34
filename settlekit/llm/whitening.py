"""Whitening of embeddings: their covariance, its leading eigenvectors, and every vector projected on them."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlekit.llm.storage import settled
from settlekit.sources.tables import read_table

# Entries are fixed-point numbers: 64 steps to a unit, moved by an offset that makes usual ones positive.
STEPS = 64
OFFSET = 1_000_000
# Larger entries count as this one, so that sums of many stay exact.
LARGEST = 1e12


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Householder's reduction of a symmetric matrix: diagonal, off-diagonal and the reflectors used."""
    a, reflectors = matrix.astype(np.float64), []
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        v /= np.linalg.norm(v) or 1.0
        p = a[k:, k + 1:] @ v
        a[k:, k + 1:] -= 2 * np.outer(p, v)
        a[k + 1:, k:] -= 2 * np.outer(v, v @ a[k + 1:, k:])
        reflectors.append(v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), reflectors


def leading_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues, falling, by bisection on Sturm counts."""
    n = len(diagonal)
    reach = np.abs(np.concatenate([[0.0], beside])) + np.abs(np.concatenate([beside, [0.0]]))
    low, high = np.full(count, (diagonal - reach).min()), np.full(count, (diagonal + reach).max())
    least = np.finfo(np.float64).tiny * max(1.0, float(np.max(beside ** 2, initial=0.0)))
    for _ in range(1100):
        middle = (low + high) / 2
        if np.all((middle <= low) | (middle >= high)):
            break
        below, pivot = np.zeros(count, np.int64), np.ones(count)
        for i in range(n):
            pivot = diagonal[i] - middle - (beside[i - 1] ** 2 / pivot if i else 0.0)
            pivot = np.where(np.abs(pivot) < least, -least, pivot)
            below += pivot < 0
        enough = below >= n - np.arange(count)
        high, low = np.where(enough, middle, high), np.where(enough, low, middle)
    return high


def eigenvectors(diagonal: np.ndarray, beside: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors (rows) for falling ``values`` by inverse iteration.

    Vectors of values that lie close together are kept at right angles to each other in every step.
    """
    n, size = len(diagonal), max(np.abs(diagonal).max(), np.abs(beside).max(initial=0.0))
    matrix = np.diag(diagonal) + np.diag(beside, 1) + np.diag(beside, -1)
    start = np.random.default_rng(7).standard_normal((len(values), n))
    found = np.empty((len(values), n))
    first = 0
    for k, value in enumerate(values):
        if k and values[k - 1] - value > 1e-3 * size:
            first = k
        shifted = matrix - (value + (1 + k - first) * 4 * np.finfo(np.float64).eps * size) * np.eye(n)
        vector = start[k]
        for _ in range(4):
            vector = np.linalg.solve(shifted, vector)
            vector /= np.abs(vector).max()
            for _ in range(2):
                vector -= found[first:k].T @ (found[first:k] @ vector)
            vector /= np.linalg.norm(vector)
        found[k] = vector
    return found


def leading_components(covariance: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as rows."""
    diagonal, beside, reflectors = tridiagonal(covariance)
    values = leading_eigenvalues(diagonal, beside, min(count, len(covariance)))
    vectors = eigenvectors(diagonal, beside, values)
    for k in reversed(range(len(reflectors))):
        v = reflectors[k]
        vectors[:, k + 1:] -= 2 * np.outer(vectors[:, k + 1:] @ v, v)
    return values, vectors


class Whitening(NamedTuple):
    """What turns a fixed-point vector into its whitened components."""

    n: int  # vectors that it was fitted on
    sums: np.ndarray  # of their entries
    axes: np.ndarray  # unit eigenvectors as columns, each divided by the root of its eigenvalue
    explained: np.ndarray  # share of the total variance
    identity_error: float

    def project(self, x: np.ndarray) -> np.ndarray:
        return (x - self.sums / self.n) @ self.axes


def fixed_point(vectors: DataFrame) -> DataFrame:
    """Columns vec_id and x, the entries as whole numbers, of the vectors without null or non-finite entries."""
    sound = F.size("embedding") > 0
    sound &= F.forall("embedding", lambda c: c.isNotNull() & (F.abs(c) < float("inf")) & ~F.isnan(c))
    return vectors.where(F.coalesce(sound, F.lit(False))).select("vec_id", F.transform("embedding", lambda c: F.floor(
        F.greatest(F.least(STEPS * c.cast("double"), F.lit(LARGEST)), F.lit(-LARGEST))) + OFFSET).alias("x"))


def entries(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def total(rows: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum over all vectors x of ``measure``, which maps some of them, as rows, to a matrix of fixed size.

    A task sends one row for each row of its sum, and those of equal place are added up before they
    reach the driver.
    """
    shape = f"place long, x array<{kind}>"

    def matrix_rows(summed: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        if summed:
            sizes = np.cumsum([0, *map(len, summed.values())])
            values = pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.array(np.concatenate(list(summed.values()))))
            yield pa.RecordBatch.from_arrays([pa.array(list(summed), pa.int64()), values], ["place", "x"])

    def measured(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (np.atleast_2d(measure(entries(batch.column("x")))) for batch in found if batch.num_rows)
        summed = sum(parts, 0)
        yield from matrix_rows(dict(enumerate(summed)) if isinstance(summed, np.ndarray) else {})

    def added_up(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summed: dict[int, np.ndarray] = {}
        for batch in found:
            if batch.num_rows:
                for place, row in zip(batch.column("place").to_pylist(), entries(batch.column("x"))):
                    summed[place] = summed.get(place, 0) + row
        yield from matrix_rows(summed)

    sums = rows.select("x").mapInArrow(measured, shape).repartition("place").mapInArrow(added_up, shape).toArrow()
    return np.array(sums.sort_by("place")["x"].to_pylist())


def fit_whitening(rows: DataFrame, components: int = 16) -> Whitening | None:
    """Fit on each distinct x of ``rows`` once; all have the same length. None without any variance.

    Only sums reach the driver: one number for each pair of dimensions at most.
    """
    distinct = settled(rows.groupBy("x").agg(F.count(F.lit(1)).alias("copies")).select("x"))
    n = distinct.count()
    if not n:
        return None
    sums = total(distinct, lambda x: x.sum(0), "bigint")[0]
    mean = sums / n
    covariance = total(distinct, lambda x: (x - mean).T @ (x - mean), "double") / n
    if not np.trace(covariance) > 0:
        return None
    values, vectors = leading_components(covariance, components)
    real = values > 1e-12 * np.trace(covariance)
    fitted = Whitening(n, sums, vectors[real].T / np.sqrt(values[real]), values[real] / np.trace(covariance), 0.0)
    centre = total(distinct, lambda x: fitted.project(x).sum(0), "double")[0] / n
    again = total(distinct, lambda x: (fitted.project(x) - centre).T @ (fitted.project(x) - centre), "double") / n
    return fitted._replace(identity_error=float(np.abs(again - np.eye(len(again))).max()))


def deviations(x: np.ndarray, fitted: Whitening) -> list[int | None]:
    """Exact sums over the dimensions of (n * x - sums) squared; None above the largest 64-bit number."""
    spread = float(fitted.n) * np.abs(x - fitted.sums / fitted.n).max(initial=0.0)
    if max(float(fitted.n) * np.abs(x).max(initial=0), spread * spread * x.shape[1]) < 2.0 ** 62:
        return ((fitted.n * x - fitted.sums) ** 2).sum(1).tolist()
    exact = ((fitted.n * x.astype(object) - fitted.sums.astype(object)) ** 2).sum(1)
    return [v if v < 2 ** 63 else None for v in exact]


RESULT = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def whiten(vectors: DataFrame, components: int = 16) -> DataFrame:
    """Whitened coordinates of ``vectors`` (vec_id, embedding): one row per vector and component.

    The components with most variance are found on the distinct vectors, so copies don't count more.
    Along each, the fitted vectors have mean 0 and variance 1, and different components don't correlate;
    identity_error is the largest departure from that.

    Vectors that are null, empty or hold null or non-finite entries are left out. So are those whose
    length is not the most common one, as they have no place in its space. Components without variance
    are left out too; an empty table, or one distinct vector, gives no rows. Repeated rows and rows
    without vec_id are whitened like any other, and other columns are ignored.
    """
    rows = fixed_point(vectors)
    widths = rows.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), "width").first()
    fitted = None
    if widths:
        rows = rows.where(F.size("x") == widths["width"])
        fitted = fit_whitening(rows, components)
    if fitted is None:
        return rows.sparkSession.createDataFrame([], RESULT)
    shared = rows.sparkSession.sparkContext.broadcast(fitted)  # a few numbers for each dimension

    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        k = len(fitted.explained)
        for batch in found:
            m = batch.num_rows
            x = entries(batch.column("x")) if m else np.empty((0, len(fitted.sums)), np.int64)
            each = pa.array(np.repeat(np.arange(m), k))
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").take(each), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), m)),
                pa.array(np.full(m * k, fitted.n)), pa.array(deviations(x, fitted), pa.int64()).take(each),
                pa.array(fitted.project(x).ravel()), pa.array(np.tile(fitted.explained, m)),
                pa.array(np.full(m * k, fitted.identity_error))], [f.split()[0] for f in RESULT.split(", ")])

    return rows.mapInArrow(batches, RESULT)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 16 leading whitened components of all embeddings."""
    return whiten(read_table(spark, data_dir, "embeddings"))
