"""Whitening of vectors: projections on their principal components, each scaled to variance 1.

The covariance comes from exact integer sums over all vectors. Its components are found by spectral divide and
conquer (`rivulet.llm.spectral`); the small projection matrix then goes to all tasks with the function that applies it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.spectral import principal_axes
from rivulet.llm.storage import bounded_batches, read_table
from rivulet.llm.vectors import finite_rows, scaled_integers

COMPONENTS = 8
SCALE = 1024
OFFSET = 100_000
# Larger integers count as this much, which keeps the sums over a batch in 64 bits.
LIMIT = 1 << 48
# Components with less than this share of the variance are rounding errors.
LEAST_SHARE = 1e-13


class Whitening(NamedTuple):
    """A fitted transformation. `sums` holds the exact sum of each dimension over `count` vectors."""

    count: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def deviations(self, x: np.ndarray) -> np.ndarray:
        """count * x - sums, exactly: as 64-bit integers where they and their squares fit, else as Python integers."""
        size = max(np.abs(x).max(initial=0) * float(self.count), float(np.abs(self.sums).max()))
        if size < 2.0**62:
            exact = x * self.count - self.sums.astype(np.int64)
            if np.abs(exact).max(initial=0) ** 2.0 * x.shape[1] < 2.0**62:
                return exact
        return x.astype(object) * self.count - self.sums

    def whiten(self, deviations: np.ndarray) -> np.ndarray:
        """Projections with variance 1; 0 on components without variance."""
        seen = self.variances > 0
        scale = np.where(seen, 1 / np.sqrt(np.where(seen, self.variances, 1)), 0)
        return (deviations / self.count).astype(np.float64) @ self.axes * scale


def _integers(batch: pa.RecordBatch, size: int) -> tuple[np.ndarray, np.ndarray]:
    rows, matrix = finite_rows(batch.column("embedding"), size)
    return rows, scaled_integers(matrix, SCALE, LIMIT) + OFFSET


def _totals(vectors: DataFrame, size: int, measure: Callable[[np.ndarray], np.ndarray], exact: bool = True) -> np.ndarray:
    """`measure` of every batch of integer vectors, added up place by place over all vectors."""
    kind, arrow = ("decimal(38,0)", pa.decimal128(38, 0)) if exact else ("double", pa.float64())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            rows, x = _integers(batch, size)
            if len(rows):
                part = measure(x).astype(object if exact else np.float64)
                total = part if total is None else total + part
        if total is not None:
            values = [Decimal(int(v)) for v in total] if exact else total
            yield pa.RecordBatch.from_arrays([pa.array([values], pa.list_(arrow))], ["parts"])

    parts = vectors.mapInArrow(run, f"parts array<{kind}>").select(F.posexplode("parts").alias("place", "part"))
    found = parts.groupBy("place").agg(F.sum("part").alias("total")).orderBy("place").collect()
    return np.array([int(r.total) if exact else r.total for r in found], object if exact else np.float64)


def squares(x: np.ndarray) -> np.ndarray:
    """x.T @ x for integers, exactly."""
    if float(np.abs(x).max(initial=0)) ** 2 * len(x) < 2.0**53:
        wide = x.astype(np.float64)
        return (wide.T @ wide).astype(np.int64)
    return x.astype(object).T @ x.astype(object)


def fit_whitening(vectors: DataFrame, size: int, components: int = COMPONENTS) -> Whitening | None:
    """Principal components of all vectors with `size` finite components; None if there is no such vector.

    Two passes: exact sums, then exact sums of products of what is left after taking off the rounded-down mean.
    """
    first = _totals(vectors, size, lambda x: np.concatenate([[len(x)], x.sum(axis=0)]))
    if not len(first):
        return None
    count, sums = int(first[0]), first[1:]
    centre = (sums // count).astype(np.int64)
    products = _totals(vectors, size, lambda x: squares(x - centre).ravel()).reshape(size, size)
    rest = sums - centre.astype(object) * count
    covariance = ((products * count - np.outer(rest, rest)) / count**2).astype(np.float64)
    variances, axes = principal_axes(covariance)
    trace = np.trace(covariance)
    variances = np.where(variances > LEAST_SHARE * trace, variances, 0.0)
    explained = variances / trace if trace else variances
    return Whitening(count, sums, axes[:, :components], variances[:components], explained[:components])


def identity_error(vectors: DataFrame, fitted: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity: the largest difference of an entry.
    Components without variance are left out."""
    seen = np.flatnonzero(fitted.variances)

    def measure(x: np.ndarray) -> np.ndarray:
        white = fitted.whiten(fitted.deviations(x))[:, seen]
        return np.concatenate([white.sum(axis=0), (white.T @ white).ravel()])

    if not len(seen):
        return 0.0
    totals = _totals(vectors, len(fitted.axes), measure, exact=False) / fitted.count
    means, products = totals[: len(seen)], totals[len(seen) :].reshape(len(seen), -1)
    return float(np.abs(products - np.outer(means, means) - np.eye(len(seen))).max())


def common_size(vectors: DataFrame) -> int:
    """The most frequent number of components, of equally frequent ones the largest; 0 without vectors."""
    sizes = vectors.where("embedding is not null").groupBy(F.size("embedding").alias("size")).count()
    row = sizes.where("size > 0").orderBy(F.desc("count"), F.desc("size")).first()
    return row.size if row else 0


WHITENED = "vec_id long, component int, n long, deviation long, whitened double, explained double"


def whiten_vectors(vectors: DataFrame, components: int = COMPONENTS) -> tuple[DataFrame, float]:
    """Each vector on the first principal components of all vectors, and the error of the whitening.

    `vectors` has (vec_id, embedding). A component c counts as floor(1024 * c) + 100000. One row for each vector and
    component, components numbered from 1 by falling variance: n vectors were fitted, `deviation` is the exact squared
    distance of n * vector from the sum of all vectors (at most the largest BIGINT), `whitened` the projection scaled to
    variance 1 and `explained` the component's share of the variance.

    Null vectors, null or non-finite components and vectors of another size than most drop out. Repeated rows count
    each time. On components without variance, as when all vectors are equal, `whitened` and `explained` are 0.
    An empty table gives an empty result.
    """
    bounded_batches(vectors.sparkSession)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    size = common_size(rows)
    fitted = fit_whitening(rows, size, components) if size else None
    if fitted is None:
        return vectors.sparkSession.createDataFrame([], WHITENED), 0.0
    kept = len(fitted.variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            which, x = _integers(batch, size)
            deviations = fitted.deviations(x)
            squared = np.minimum((deviations * deviations).sum(axis=1), 2**63 - 1).astype(np.int64)
            columns = [
                batch.column("vec_id").take(pa.array(np.repeat(which, kept))),
                pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(which))),
                pa.array(np.full(len(which) * kept, fitted.count)),
                pa.array(np.repeat(squared, kept)),
                pa.array(fitted.whiten(deviations).ravel()),
                pa.array(np.tile(fitted.explained, len(which))),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "component", "n", "deviation", "whitened", "explained"])

    return rows.mapInArrow(run, WHITENED), identity_error(rows, fitted)


def whitened_embeddings(spark: SparkSession, table_dir: str) -> DataFrame:
    """All `embeddings` on their eight first principal components, with the error of the whitening."""
    whitened, error = whiten_vectors(read_table(spark, table_dir, "embeddings"))
    return whitened.withColumn("identity_error", F.lit(error))
