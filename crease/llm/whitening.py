"""Whitening of embeddings: uncorrelated components of equal variance.

The covariance is exact. Entries become whole numbers of steps, and every task
sums products of numbers centred on the rounded mean, in blocks so small that
no product sum is ever rounded. Only these sums, one per pair of dimensions,
reach the driver.

The eigenvectors come in mixed precision: a cheap solution in 32-bit numbers
is refined by the iteration of Ogita and Aishima, which takes nothing but
matrix products in extended precision and doubles the right digits each time.
It cannot part eigenvectors whose eigenvalues lie close together; for each such
cluster the matrix is reduced to the cluster's few dimensions, shifted by their
mean eigenvalue, and solved on its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

COMPONENTS = 8
# an entry c becomes the whole number floor(STEPS * c) + SHIFT
STEPS, SHIFT = 1024, 100_000
# larger entries have no such number
LARGEST = 2.0**52
# numbers up to this size are summed and squared as 64-bit integers, others as Python's
PLAIN = 1 << 24
REFINEMENTS = 20
# vectors handled at once
BATCH_ROWS = 4096


def usable_vectors(table: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """(vec_id, vector) without null and empty vectors and those with entries that are null, not finite or beyond ``LARGEST``.

    Vectors of different lengths cannot share components: the most frequent
    length stays, of equally frequent ones the longest.
    """
    vector = F.col(vector_column).cast("array<double>")
    good = F.forall(vector, lambda c: F.coalesce(F.abs(c) <= F.lit(LARGEST), F.lit(False)))  # false for NaN as well
    found = table.select(F.col(id_column).alias("vec_id"), vector.alias("vector")).where(vector.isNotNull() & good)
    common = found.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return found.where(F.size("vector") == (common["length"] if common else 0)).where(F.size("vector") > 0)


def _blocks(batches: Iterator[pa.RecordBatch], column: int, centre: np.ndarray | int = 0) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Parts of the batches, each with its vectors as a matrix of whole numbers counted from ``centre``."""
    for batch in batches:
        for first in range(0, batch.num_rows, BATCH_ROWS):
            part = batch.slice(first, BATCH_ROWS)
            entries = part.column(column).flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, -1)
            rows = np.floor(STEPS * entries).astype(np.int64) + SHIFT - centre
            yield part, rows if np.abs(rows).max() < PLAIN else rows.astype(object)


def _exact_products(rows: np.ndarray) -> np.ndarray:
    """The sum of the outer products of all rows, as Python integers."""
    largest = int(np.abs(rows).max(initial=0))
    exact = (1 << 53) // max(1, largest * largest)  # so many products add up without rounding
    if not exact:
        held = rows.astype(object)
        return held.T @ held
    total = np.zeros((rows.shape[1],) * 2, dtype=object)
    for first in range(0, len(rows), exact):
        part = rows[first : first + exact].astype(float)
        total += (part.T @ part).astype(np.int64)
    return total


def _summed(vectors: DataFrame, sums: Callable[[np.ndarray], np.ndarray], centre: np.ndarray | int = 0) -> list[int]:
    """The total of ``sums``, which returns a flat array of integers for a block of vectors, over all vectors."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for _, rows in _blocks(batches, 0, centre):
            part = sums(rows).astype(object)
            total = part if total is None else total + part
        if total is not None:
            # in two parts, so that no total outgrows the numbers of a column
            high, low = zip(*(divmod(int(x), 1 << 60) for x in total), strict=True)
            yield pa.RecordBatch.from_pydict({"at": pa.array(range(len(low)), pa.int32()), "high": high, "low": low})

    parts = vectors.select("vector").mapInArrow(add, "at int, high bigint, low bigint")
    summed = parts.groupBy("at").agg(*[F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("high", "low")])
    return [(int(row["high"]) << 60) + int(row["low"]) for row in summed.orderBy("at").collect()]


@dataclass
class Moments:
    """Exact statistics of ``n`` whole-number vectors: their mean is ``centre`` + ``rest`` / ``n``."""

    n: int
    centre: np.ndarray
    rest: list[int]
    covariance: np.ndarray


def moments(vectors: DataFrame) -> Moments | None:
    """The mean and the covariance of all vectors; None if there are none."""
    found = _summed(vectors, lambda rows: np.append(rows.sum(axis=0), len(rows)))
    if not found:
        return None
    *sums, n = found
    centre = np.array([(2 * s + n) // (2 * n) for s in sums], dtype=np.int64)
    rest = np.array([s - n * int(c) for s, c in zip(sums, centre, strict=True)], dtype=object)
    products = np.array(_summed(vectors, lambda rows: _exact_products(rows).ravel(), centre), dtype=object)
    exact = n * products.reshape(len(sums), -1) - np.outer(rest, rest)
    covariance = np.array([[_extended(Fraction(int(x), n * n)) for x in row] for row in exact], dtype=np.longdouble)
    return Moments(n, centre, rest.tolist(), covariance)


def _extended(x: Fraction) -> np.longdouble:
    """A fraction as a number of extended precision."""
    return np.longdouble(float(x)) + np.longdouble(float(x - Fraction(float(x))))


def _solve_clusters(a: np.ndarray, x: np.ndarray, values: np.ndarray, gap: float) -> None:
    """Turn the columns of ``x`` whose eigenvalues lie within ``gap`` of a neighbour into eigenvectors, cluster by cluster."""
    order = np.argsort(values)
    for places in np.split(order, np.flatnonzero(np.diff(values[order]) > gap) + 1):
        held = x[:, places]
        # without the eigenvalue that they nearly share, the small differences keep all their digits
        small = held.T @ (a @ held - values[places].mean() * held)
        size = np.abs(small).max()
        if len(places) > 1 and size:
            x[:, places] = held @ np.linalg.eigh(((small + small.T) / (2 * size)).astype(float))[1]


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a symmetric matrix, right to double precision."""
    size, scale = len(matrix), np.abs(matrix).max(initial=0)
    if not scale:
        return np.zeros(size), np.eye(size)
    a, one = np.asarray(matrix, dtype=np.longdouble) / scale, np.eye(size, dtype=np.longdouble)
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.longdouble)
    norm, least = np.linalg.norm(a.astype(float), 2), 8 * size * np.finfo(np.longdouble).eps
    for _ in range(REFINEMENTS):
        r, s = one - x.T @ x, x.T @ a @ x
        s = (s + s.T) / 2
        values = np.diag(s) / (1 - np.diag(r))
        error = np.linalg.norm((s - np.diag(values)).astype(float), 2) + norm * np.linalg.norm(r.astype(float), 2)
        if error < least:
            break
        between = values[None, :] - values[:, None]
        apart = np.abs(between) > 2 * error
        x += x @ np.where(apart, (s + values * r) / np.where(apart, between, 1), r / 2)
        _solve_clusters(a, x, values, 2 * error)
    values = np.diag(x.T @ a @ x)
    order = np.argsort(-values, kind="stable")
    return (values[order] * scale).astype(float), x[:, order].astype(float)


def whiten(
    table: DataFrame, components: int = COMPONENTS, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """A row per usable vector and component, components numbered from 1 by falling variance.

    Returns ``vec_id``, ``component``, ``n`` (vectors), ``deviation`` (the sum
    over all dimensions of (n * x - S)^2, exact, with S the sum of all vectors
    x; null beyond 38 digits), ``whitened`` (the centred vector along the
    component, in units of its standard deviation), ``explained`` (the
    component's share of the variance) and ``identity_error`` (the largest
    difference between the covariance of the whitened vectors and the
    identity). ``usable_vectors`` says which vectors are left out. A component
    without variance has no direction of its own: ``whitened`` is null and
    ``explained`` 0. Repeated vectors count as often as they occur; an empty
    table gives no rows.
    """
    spark = table.sparkSession
    vectors = usable_vectors(table, id_column, vector_column)
    made = "component int, n bigint, deviation decimal(38,0), whitened double, explained double, identity_error double"
    schema = T.StructType([vectors.schema["vec_id"], *T.StructType.fromDDL(made).fields])
    found = moments(vectors)
    if found is None:
        return spark.createDataFrame([], schema)
    n, centre, rest = found.n, found.centre, found.rest
    variance, axes = eigenvectors(found.covariance)
    shares = (variance / variance.sum()).tolist() if variance.sum() else [0.0] * len(variance)
    # rounding leaves a trace of variance where there is none
    varied = [i for i in range(min(components, len(variance))) if shares[i] > 1e-15]
    scaled = axes[:, varied] / np.sqrt(variance[varied])
    offset = np.array([r / n for r in rest])

    def correlate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in _blocks(batches, 0, centre):
            white = (rows.astype(float) - offset) @ scaled
            sums = np.vstack([white.T @ white, white.sum(axis=0)]).ravel()
            yield pa.RecordBatch.from_pydict({"at": pa.array(range(len(sums)), pa.int32()), "total": sums})

    sums = vectors.select("vector").mapInArrow(correlate, "at int, total double").groupBy("at").agg(F.sum("total"))
    *products, means = np.array([row[1] for row in sums.orderBy("at").collect()]).reshape(-1, len(varied)) / n if varied else [0.0]
    error = float(np.abs(np.array(products) - np.outer(means, means) - np.eye(len(varied))).max()) if varied else None

    arrow = to_arrow_schema(schema)
    count = min(components, len(variance))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, rows in _blocks(batches, 1, centre):
            white = np.full((len(rows), count), np.nan)
            white[:, varied] = (rows.astype(float) - offset) @ scaled
            squares, mixed = (rows * rows).sum(axis=1).tolist(), (rows.astype(object) @ np.array(rest, dtype=object)).tolist()
            own = sum(r * r for r in rest)
            deviations = [n * n * s - 2 * n * m + own for s, m in zip(squares, mixed, strict=True)]
            columns = [
                part.column(0).take(pa.array(np.repeat(np.arange(len(rows)), count))),
                np.tile(np.arange(1, count + 1), len(rows)),
                np.full(white.size, n),
                pa.array([Decimal(d) if d < 10**38 else None for d in deviations for _ in range(count)], pa.decimal128(38, 0)),
                pa.array(white.ravel(), from_pandas=True),
                np.tile(shares[:count], len(rows)),
                pa.array([error] * white.size, pa.float64()),
            ]
            yield pa.RecordBatch.from_arrays([pa.array(c).cast(f.type) for c, f in zip(columns, arrow, strict=True)], schema=arrow)

    return vectors.mapInArrow(project, schema)
