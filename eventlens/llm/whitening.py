"""Whitening of embedding vectors from exact second moments.

Components are turned into whole numbers first, so every total is exact and the same on any cluster.  The
products that a covariance needs are never formed: each task adds up the squares of every centred dimension
and of every centred sum of two dimensions, and since (a + b)^2 = a^2 + b^2 + 2ab, the difference of such totals
gives the covariance of the two.  What reaches the driver are these totals, whose number depends on
the dimensions only; their matrix is small enough to be decomposed there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.session import work_path

COMPONENTS = 16
#: A component becomes the whole number floor(SCALE * component) + SHIFT.
SCALE, SHIFT = 64, 1_000_000
#: Variances below this share of the total are rounding errors of the decomposition.
NO_VARIANCE = 1e-12
OUTPUT = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def whole_numbers(vector: Column) -> Column:
    """The vector's components as whole numbers (see ``SCALE`` and ``SHIFT``)."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE) + SHIFT)


def _stacked(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _exact(numbers: np.ndarray, bits: int) -> np.ndarray:
    """Whole numbers of unlimited size where some need more than ``bits``, which would overflow later."""
    return numbers if not numbers.size or int(np.abs(numbers).max()) < 2 ** bits else numbers.astype(object)


def totals(points: DataFrame, measure: Callable[[np.ndarray], np.ndarray], exact: bool = True) -> list:
    """Add up what ``measure`` gives for the stacked vectors ``x`` of each batch; one number per place."""
    kind = pa.decimal128(38, 0) if exact else pa.float64()

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for start in range(0, batch.num_rows, 8192):
                part = measure(_stacked(batch.column("x").slice(start, 8192)))
                part = part.astype(object) if exact else part
                total = part if total is None else total + part
        if total is not None:
            values = [Decimal(int(v)) for v in total] if exact else total
            yield pa.record_batch({"place": pa.array(range(len(total)), pa.int32()), "total": pa.array(values, kind)})

    summed = (points.select("x").mapInArrow(add, f"place int, total {'decimal(38,0)' if exact else 'double'}")
              .groupBy("place").agg(F.sum("total").alias("total")).collect())
    found = {row["place"]: int(row["total"]) if exact else row["total"] for row in summed}
    return [found[place] for place in range(len(found))]


@dataclass
class Whitening:
    """What whitening needs of a table: ``n`` vectors with whole ``centre`` and ``rest`` (mean = centre + rest / n)."""

    n: int
    centre: np.ndarray
    rest: np.ndarray
    variances: np.ndarray
    trace: float
    projection: np.ndarray

    def apply(self, x: np.ndarray) -> np.ndarray:
        """Whitened coordinates of stacked vectors; NaN on components without variance."""
        return ((x - self.centre) - self.rest / self.n) @ self.projection

    def deviation(self, x: np.ndarray) -> np.ndarray:
        """Exact sum over dimensions of ``(n * x - sum of all x)`` squared."""
        near = (x - self.centre).astype(object) if self.n >= 2 ** 31 else x - self.centre
        near = _exact(near, 62 - self.n.bit_length())
        return (_exact(near * self.n - self.rest, (62 - x.shape[1].bit_length()) // 2) ** 2).sum(axis=1)


def covariance(points: DataFrame) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """Number of the vectors ``x``, whole part and rest of their mean, and their covariance matrix (divisor n)."""
    n, *sums = totals(points, lambda x: np.append(len(x), _exact(x, 48).sum(axis=0)))
    centre = np.array([s // n for s in sums], dtype=np.int64)
    rest = [s % n for s in sums]
    size = len(sums)

    def squares(x: np.ndarray) -> np.ndarray:
        near = _exact(x - centre, 23)
        return np.concatenate([((near[:, i:] + near[:, i:i + 1]) ** 2).sum(axis=0) for i in range(size)])

    pairs = zip(*np.triu_indices(size))
    # n times the exact sum of squares around the true mean, of each sum of two dimensions (twice the dimension if equal).
    spread = {(i, j): n * q - (rest[i] + rest[j]) ** 2 for (i, j), q in zip(pairs, totals(points, squares))}
    matrix = np.zeros((size, size))
    for (i, j), both in spread.items():
        matrix[i, j] = matrix[j, i] = (4 * both - spread[i, i] - spread[j, j]) / (8 * n * n)
    return n, centre, np.array(rest, dtype=np.int64), matrix


def fit(points: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Learn the whitening of the vectors ``x`` (arrays of whole numbers, one length, at least one row)."""
    n, centre, rest, matrix = covariance(points)
    variances, axes = np.linalg.eigh(matrix)
    variances, axes = variances[::-1][:components], axes[:, ::-1][:, :components]
    trace = float(np.trace(matrix))
    lengths = np.sqrt(np.where(variances > NO_VARIANCE * trace, variances, np.nan))
    return Whitening(n, centre, rest, variances, trace, axes / lengths)


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whitened coordinates of every vector, one row per vector and component, most variance first.

    ``vectors`` needs ``vec_id`` and ``embedding``; other columns are not carried.  Vectors that are null, empty, not
    of the usual length or hold null or non-finite components are left out.  The whitening is learned from
    each distinct vector once, while repeated rows all get their coordinates.  Returns ``vec_id``, ``component``
    from 1, ``n`` (distinct vectors), ``deviation`` (exact squared distance from the mean, times n squared),
    ``whitened``, ``explained`` (the component's share of the variance) and ``identity_error`` (the largest
    difference between the covariance of the whitened vectors and the identity).  A component without
    variance, as with a single distinct vector, has a null coordinate.  An empty table gives no rows.
    """
    spark = vectors.sparkSession
    vector = F.col("embedding")
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = vectors.select("vec_id", "embedding").filter(finite & (F.size(vector) > 0))
    usual = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if usual is None:
        return spark.createDataFrame([], OUTPUT)
    rows = rows.filter(F.size("embedding") == usual["size"]).select("vec_id", whole_numbers(vector).alias("x"))
    path = work_path(spark, "distinct-vectors")
    rows.select("x").distinct().write.parquet(path)
    points = spark.read.parquet(path)
    model = fit(points, components)
    varied = ~np.isnan(model.projection[0])

    def products(x: np.ndarray) -> np.ndarray:
        white = model.apply(x)[:, varied]
        return (white.T @ white).ravel()

    found = np.array(totals(points, products, exact=False)) / model.n
    error = float(np.abs(found - np.eye(varied.sum()).ravel()).max()) if len(found) else None
    count = len(model.variances)
    explained = model.variances / model.trace if model.trace else np.zeros(count)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _stacked(batch.column("x"))
            m = len(x)
            yield pa.record_batch({
                "vec_id": batch.column("vec_id").take(pa.array(np.repeat(np.arange(m), count))),
                "component": pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), m)),
                "n": pa.array(np.full(m * count, model.n)),
                "deviation": pa.array(np.repeat(model.deviation(x).astype(np.int64), count)),
                "whitened": pa.array(model.apply(x).ravel(), from_pandas=True),
                "explained": pa.array(np.tile(explained, m)),
                "identity_error": pa.array([error] * (m * count), pa.float64())})

    return rows.select(F.col("vec_id").cast("long"), "x").mapInArrow(project, OUTPUT)
