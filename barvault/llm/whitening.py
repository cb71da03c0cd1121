"""Whitening of vectors: centred, turned to their principal components and scaled to unit variance.

Tasks add up the vectors and then the products of the centred ones. Of that scatter
matrix, which has one row a dimension, a pivoted Cholesky factor is taken, and Jacobi
rotations of the factor's columns make them orthogonal. Each column's squared length
is then an eigenvalue of the scatter, and its direction the component.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barvault.llm.storage import saved, table
from barvault.llm.vector_search import scaled

COMPONENTS = 8
SCALE = 1024
OFFSET = 100_000
# Components of a vector beyond this are held there, so that sums stay within 64 bits.
LARGEST = 1 << 40

_WHITENED = "vec_id long, component int, n long, deviation long, whitened double, explained double"


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """A factor F with ``F @ F.T == matrix``, triangular but for the order of its rows.

    Each step takes the row with the most variance left. Columns end where only
    rounding is left, so there are as many as the matrix has directions.
    """
    size = len(matrix)
    factor, left = np.zeros((size, size)), matrix.diagonal().copy()
    limit = size * np.finfo(float).eps * left.max(initial=0)
    free = np.ones(size, bool)
    for step in range(size):
        pivot = int(np.argmax(np.where(free, left, -np.inf)))
        if left[pivot] <= limit:
            return factor[:, :step]
        column = (matrix[:, pivot] - factor[:, :step] @ factor[pivot, :step]) / np.sqrt(left[pivot])
        column[~free] = 0
        factor[:, step] = column
        left -= column**2
        free[pivot] = False
    return factor


def _rounds(size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every pair of ``size`` columns once, in rounds of pairs that share no column."""
    seats = np.arange(size + size % 2)
    for _ in range(len(seats) - 1):
        one, other = seats[: len(seats) // 2], seats[len(seats) // 2 :][::-1]
        real = np.maximum(one, other) < size
        yield one[real], other[real]
        seats = np.concatenate((seats[:1], np.roll(seats[1:], 1)))


def principal_components(scatter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues above zero in falling order, and their unit eigenvectors as columns."""
    rows = pivoted_cholesky(scatter).T.copy()
    for _ in range(60):
        turned = 0.0
        for one, other in _rounds(len(rows)):
            a, b = rows[one], rows[other]
            long, short, across = (a * a).sum(axis=1), (b * b).sum(axis=1), (a * b).sum(axis=1)
            scale = np.sqrt(long * short)
            turned = max(turned, float((np.abs(across) / scale).max(initial=0)))
            slope = (short - long) / (2 * np.where(across == 0, 1, across))
            tangent = np.where(across == 0, 0, np.where(slope < 0, -1, 1) / (np.abs(slope) + np.hypot(1, slope)))
            cosine = (1 / np.hypot(1, tangent))[:, None]
            sine = cosine * tangent[:, None]
            rows[one], rows[other] = cosine * a - sine * b, sine * a + cosine * b
        if turned < 1e-15 * len(rows):
            break
    values = (rows * rows).sum(axis=1)
    order = np.argsort(-values, kind="stable")
    return values[order], (rows[order] / np.sqrt(values[order])[:, None]).T


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, -1)


def _sum_over(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: type) -> np.ndarray:
    """The sum of ``measure`` over all vectors, which it is given in blocks.

    Each task sends one partial sum. They are added in three steps of many small
    groups, so neither a task nor the driver holds them all.
    """

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(measure(_matrix(batch)) for batch in batches if batch.num_rows)
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays(
                [pa.array([TaskContext.get().partitionId()], pa.int32()), pa.array([total.astype(kind).tobytes()])], names=["part", "total"]
            )

    def added(group: pd.DataFrame) -> pd.DataFrame:
        # Sorted, so that rounding doesn't depend on which part arrives first.
        parts = [np.frombuffer(total, kind) for total in sorted(group["total"])]
        return pd.DataFrame({"part": group["part"].iloc[:1], "total": [np.sum(parts, axis=0).tobytes()]})

    sums = vectors.select("vector").mapInArrow(part, "part int, total binary")
    for groups in (1024, 32, 1):
        sums = sums.withColumn("part", F.col("part") % groups).groupBy("part").applyInPandas(added, "part int, total binary")
    return np.frombuffer(sums.first()["total"], kind)


def whitened(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Each vector's place on the first ``components`` principal components, in standard deviations.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers. One row per
    vector and component: n (vectors fitted), deviation (the squared length of n times
    the centred vector, exact; null beyond 64 bits), whitened, explained (the
    component's share of all variance) and identity_error (the largest difference
    between the covariance of all whitened vectors and the identity).

    Rows with a null vector take no part. Neither do vectors of another length than
    the most common one (of two as common, the longer). Repeated rows count each
    time. Directions without variance have no component, so an empty table, a
    single vector or equal ones give no rows.
    """
    spark = vectors.sparkSession
    known = vectors.filter(F.col("vector").isNotNull()).select(F.col("vec_id").cast("long").alias("vec_id"), "vector")
    size = F.size("vector")
    common = known.groupBy(size.alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    empty = spark.createDataFrame([], f"{_WHITENED}, identity_error double")
    if common is None or common["size"] == 0:
        return empty
    n, known = common["count"], known.filter(size == common["size"])
    sums = _sum_over(known, lambda rows: rows.sum(axis=0), np.int64)
    mean = sums / n

    def products(rows: np.ndarray) -> np.ndarray:
        centred = rows - mean
        return centred.T @ centred

    scatter = _sum_over(known, products, np.float64).reshape(len(mean), -1) / n
    values, directions = principal_components(scatter)
    if not len(values):
        return empty
    explained = (values / scatter.trace())[:components]
    axes = directions[:, :components] / np.sqrt(values[:components])
    kept = len(explained)

    def unit_products(rows: np.ndarray) -> np.ndarray:
        placed = (rows - mean) @ axes
        return placed.T @ placed

    error = float(np.abs(_sum_over(known, unit_products, np.float64).reshape(kept, kept) / n - np.eye(kept)).max())

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch)
            # Whole-number arithmetic wraps around at 64 bits, so it is exact wherever the result fits.
            apart = n * rows - sums
            deviation = pa.array((apart * apart).sum(axis=1), mask=((n * (rows - mean)) ** 2).sum(axis=1) > 0.999 * 2**63)
            each = np.repeat(np.arange(len(rows)), kept)
            columns = {
                "vec_id": batch.column("vec_id").take(pa.array(each)),
                "component": pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(rows))),
                "n": pa.array(np.full(len(each), n)),
                "deviation": deviation.take(pa.array(each)),
                "whitened": pa.array(((rows - mean) @ axes).reshape(-1)),
                "explained": pa.array(np.tile(explained, len(rows))),
            }
            yield pa.RecordBatch.from_pydict(columns)

    return known.mapInArrow(placed, _WHITENED).withColumn("identity_error", F.lit(error))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The embeddings, in steps of 1/1024, whitened. Those that are null or hold null, NaN or infinite components take no part."""
    held = F.transform(scaled("embedding", SCALE), lambda x: F.greatest(F.least(x, F.lit(LARGEST)), F.lit(-LARGEST)) + OFFSET)
    vectors = table(spark, folder, "embeddings").select("vec_id", held.alias("vector"))
    return whitened(saved(vectors, "scaled-embeddings"))
